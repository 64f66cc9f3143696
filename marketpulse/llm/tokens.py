"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bytes of text to encode together: the more there are, the fewer words are looked up again.
ENCODED_AT_ONCE = 8 << 20

# What \s matches in the tokenizers' own pattern (Python's \s also has four separators).
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Byte-level pre-tokenizers never join what this pattern parts: a blank
# before a word goes with the word, and other blanks stand alone.
_CHUNK = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]")
# Blanks of several bytes, which byte by byte look like parts of words.
_WIDE_BLANK = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
# A word that is one pre-token.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


_LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_SIGN = np.isin(np.arange(256), [*b"!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~"])


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where parts that can be encoded alone begin in the bytes of joined texts without wide blanks.

    These are the parts that ``_CHUNK`` finds, cut once more between a letter
    and a sign or digit after it, which no pre-token holds together.
    ``texts`` has the first byte of every text that is not empty.
    """
    blank = (data == 32) | (data - np.uint8(9) < 5)
    last = blank[:-1] & ~blank[1:]  # of the blanks before a word
    last[texts[1:] - 1] = False
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
    starts = np.zeros(len(data), bool)
    starts[1:] = (blank[1:] & ~blank[:-1]) | (last & (data[:-1] != 32)) | (letter[:-1] & _SIGN[data[1:]])
    starts[:-1] |= last
    starts[texts] = True
    return np.flatnonzero(starts)


# Spark already runs one worker per core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class ChunkIds(dict[str, bytes]):
    """Packed token ids of chunks, worked out when first asked for.

    Forgets in two generations: chunks go once they were not asked for while
    ``remembered`` others were learnt, so the words in use stay.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.remembered, self.older = remembered, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            if _WORD.fullmatch(chunk):  # the pre-tokenizer would leave it whole
                letters = chunk.replace(" ", _LETTERS[32]) if chunk.isascii() else chunk.encode().decode("latin-1").translate(_LETTERS)
                ids = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids

    def forget(self) -> None:
        """Let go of the older generation if the newer one is full."""
        if len(self) > self.remembered:
            self.older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file and remembers the ids of recent words.

    Words are encoded on their own only where the tokenizer's settings make
    that exact (byte-level, without normalisation or prefix blank); other
    tokenizers get whole texts.  Where a text holds the string of an added
    token, such as an end mark, it gets that token's id, as from the library.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        split = settings.get("pre_tokenizer") or {}
        added = settings.get("added_tokens") or []
        self.by_words = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not settings.get("normalizer") and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
        )
        # Of added tokens that begin at the same place, the longest counts.
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, strings))})") if strings else None
        self.added_strings = strings
        self.known = ChunkIds(self.tokenizer, remembered)

    def _odd(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold added tokens or wide blanks."""
        odd = pc.match_substring_regex(texts, _WIDE_BLANK)
        for string in self.added_strings:
            odd = pc.or_(odd, pc.match_substring(texts, string))
        return odd.to_numpy(zero_copy_only=False)

    def _encode_odd(self, text: str) -> bytes:
        """Ids of the added tokens in a text, and of the chunks of what lies between them."""
        parts = self.added.split(text) if self.added else [text]
        chunks = [chunk for i, part in enumerate(parts) for chunk in ([part] if i % 2 else _CHUNK.findall(part))]
        return b"".join(map(self.known.__getitem__, chunks))

    def _encode_plain(self, texts: pa.Array) -> list[bytes]:
        """Ids of texts without added tokens and wide blanks; each distinct chunk is looked up once."""
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)))
        if not ends[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        starts = chunk_starts(data, ends[:-1][np.diff(ends) > 0])
        offsets = np.append(starts, len(data)).astype(np.int64)
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        ids = [*map(self.known.__getitem__, chunks.dictionary.to_numpy(zero_copy_only=False).tolist())]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lists = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(b"".join(ids), np.uint32))
        tokens = lists.take(chunks.indices).flatten().to_numpy().tobytes()
        before = np.concatenate(([0], np.cumsum(sizes[chunks.indices.to_numpy()]))) * 4
        places = before[np.searchsorted(starts, ends)].tolist()
        return [tokens[a:b] for a, b in zip(places, places[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        if not self.by_words:
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [array("I", e.ids).tobytes() for e in encoded]
        self.known.forget()
        column = pa.array(texts, pa.large_string())
        odd = self._odd(column)
        plain = iter(self._encode_plain(column.filter(pa.array(~odd))))
        return [self._encode_odd(text) if is_odd else next(plain) for text, is_odd in zip(texts, odd.tolist())]


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return TextEncoder(path)
