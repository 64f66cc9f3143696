"""Removal of byte passages that occur earlier in the corpus, by prefix-free parsing.

**Phrases.**  A rolling hash is taken at every byte.  Where it is the
smallest of all in some string of ``length`` bytes, it triggers: the phrase
there is all of the text that strings around the trigger can cover.  So
every string of that length lies whole in a phrase, and equal strings lie
at the same place of phrases with the same trigger.

**Dictionary and parse.**  Equal phrases are one entry of the dictionary;
the parse says where each occurs.  Later occurrences of an entry repeat the
first one from end to end.  Only entries that share a trigger with another
entry can still share a string, and only their text is fetched: a suffix
array of these entries brings equal strings together, and their places in
the parse put them into corpus order, where all but the first are repeats.
Entries of a frequent trigger are sorted in blocks, and the first place of
every string in a block is then compared with those of the other blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts

BASE = 0x9E3779B97F4A7C15 | 1
NEVER = np.uint64(2**64 - 1)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    factors = np.ones((2, size + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = BASE, inverse
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


class RollingHash:
    """Hashes of any substring of one byte array."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        self.powers, self.inverses = _powers(size)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + 1) * self.powers[: len(data)], dtype=np.uint64)))

    def __call__(self, starts, ends) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        count = max(0, len(self.sums) - length)
        return _mixed((self.sums[length:] - self.sums[:count]) * self.inverses[:count])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes ^ hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[: len(values) - step], values[step:])
        done += step
    return values


def triggers(data: np.ndarray, bounds: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, np.ndarray, RollingHash]:
    """Places where a phrase is triggered, with the trigger's hash, for texts laid end to end at ``bounds``."""
    rolling = RollingHash(data)
    hashes, width = rolling.every(trigger), length - trigger + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), rolling
    np.minimum(hashes, NEVER - np.uint64(1), out=hashes)
    least = _sliding(np.minimum, hashes, width)
    # Strings that would cross from one text into the next have no say.
    inner = bounds[1:-1]
    crossing = np.zeros(len(least) + 1, np.int64)
    np.add.at(crossing, np.clip(inner - length + 1, 0, len(least)), 1)
    np.add.at(crossing, np.clip(inner, 0, len(least)), -1)
    least[np.cumsum(crossing[:-1]) > 0] = 0
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), width) == hashes)
    return places, hashes[places], rolling


def phrase_rows(texts: list[bytes], ids: np.ndarray, length: int, trigger: int) -> list[np.ndarray]:
    """The parse of some texts: trigger hash, phrase hash, id and trigger place of each phrase.

    Phrases found again within these texts are left out here and come back
    as ranges to remove: the fifth column is then the end of the range, the
    fourth its start, and the first only spreads the rows.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    places, names, rolling = triggers(data, bounds, length, trigger)
    text = np.searchsorted(bounds, places, side="right") - 1
    start, end = np.maximum(places - (length - trigger), bounds[text]), np.minimum(places + length, bounds[text + 1])
    phrases = _mixed(rolling(start, end) + (places - start).astype(np.uint64) * np.uint64(BASE) + (end - start).astype(np.uint64))
    order = np.lexsort((places - bounds[text], ids[text], phrases, names))
    names, phrases, text, places, start, end = (x[order] for x in (names, phrases, text, places, start, end))
    first = np.ones(len(names), bool)
    first[1:] = (names[1:] != names[:-1]) | (phrases[1:] != phrases[:-1])
    kept = [names[first].view(np.int64), phrases[first].view(np.int64), ids[text[first]], (places - bounds[text])[first], np.zeros(first.sum(), np.int64)]
    again = np.flatnonzero(~first)
    owner, left, right = joined_ranges(text[again], start[again], end[again])
    ranges = [ids[owner], np.zeros(len(owner), np.int64), ids[owner], left - bounds[owner], right - bounds[owner]]
    return [np.concatenate(pair) for pair in zip(kept, ranges)]


def joined_ranges(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching ranges of the same owner as one."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Ends never fall back within an owner once owners are set far apart.
    far = (np.cumsum(np.concatenate(([0], owner[1:] != owner[:-1])))) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + far)
    new = np.concatenate(([True], (start + far)[1:] > reach[:-1]))
    new[1:] |= owner[1:] != owner[:-1]
    firsts = np.flatnonzero(new)
    lasts = np.concatenate((firsts[1:], [len(owner)])) - 1
    return owner[firsts], start[firsts], reach[lasts] - far[lasts]


def dictionary_repeats(
    texts: list[bytes], ids: np.ndarray, starts: np.ndarray, partial: np.ndarray, length: int,
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of dictionary entries whose strings occur earlier, given where each entry first occurs.

    Also returns the id, place and bytes of the first of all equal strings,
    for strings of ``partial`` entries, which may occur in other blocks too.

    All suffixes of the entries are sorted by their first ``length`` bytes,
    and equal ones by their place in the corpus.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[: sizes.sum()]).view(f"S{length}").ravel()
    entry = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = within + length <= sizes[entry]
    windows, entry, within = windows[whole], entry[whole], within[whole]
    doc, place = ids[entry], starts[entry] + within
    corpus = np.lexsort((place, doc))
    windows, doc, place, partial = windows[corpus], doc[corpus], place[corpus], partial[entry[corpus]]
    suffixes = np.argsort(windows, kind="stable")
    windows, doc, place, partial = windows[suffixes], doc[suffixes], place[suffixes], partial[suffixes]
    again = np.flatnonzero(windows[1:] == windows[:-1]) + 1
    # The same place seen in two entries is no repeat of itself.
    head = np.maximum.accumulate(np.where(np.concatenate(([True], windows[1:] != windows[:-1])), np.arange(len(windows)), 0))
    again = again[(doc[again] != doc[head[again]]) | (place[again] != place[head[again]])]
    open_heads = np.unique(head[partial])
    return joined_ranges(doc[again], place[again], place[again] + length), (doc[open_heads], place[open_heads], windows[open_heads])


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)


PARSE = ["trigger", "phrase", "id", "place", "until"]
RANGES = ["id", "start", "until", "trigger", "block"]


def without_repeated_passages(
    docs: DataFrame, *, length: int = 100, trigger: int = 32, block_entries: int = 2000, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier means a smaller id, or an earlier start in the same text.  Strings
    are judged on the texts as given and never cross texts.  Returns the id,
    ``n_bytes``, ``removed`` (array of byte ranges ``start`` to before
    ``until``, merged) and ``kept`` (binary: UTF-8 bytes left over, which may
    begin or end inside a character).

    Null texts are empty.  Ids must be unique and not null; rows that repeat
    an id are judged as if each was the only one.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _rows(phrase_rows(utf8_texts(batch), batch.column("id").to_numpy(zero_copy_only=False), length, trigger), PARSE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of later occurrences; first occurrences that share a trigger, with the trigger's place as start."""
        held, last = np.zeros((0, 5), np.int64), None
        sent, frequent = 0, None  # entries of the last frequent trigger that went out already
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            ready = rows[:, 4] > 0
            yield _rows([*rows[ready][:, 2:].T, *np.zeros((2, ready.sum()))], RANGES)
            rows = rows[~ready]
            if not len(rows):
                continue
            first = np.ones(len(rows), bool)
            first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
            first[0] = last is None or (rows[0, :2] != last).any()
            last = rows[-1, :2]
            later = rows[~first]
            yield _rows([later[:, 2], np.maximum(later[:, 3] - (length - trigger), 0), later[:, 3] + length, *np.zeros((2, len(later)))], RANGES)
            held = np.concatenate((held, rows[first]))
            if not len(held):
                continue
            if held[0, 0] != frequent:
                sent = 0
            open_group = held[:, 0] == rows[-1, 0]
            if not open_group.all():
                yield _rows(shared(held[~open_group], sent), RANGES)
                held, sent = held[open_group], 0
            if len(held) > block_entries:
                yield _rows(shared(held, sent), RANGES)
                held, sent, frequent = held[:0], sent + len(held), held[0, 0]
        yield _rows(shared(held, sent), RANGES)

    def shared(firsts: np.ndarray, sent: int) -> list[np.ndarray]:
        """Entries that share a trigger, in blocks from 1 if it is frequent; ``sent`` of the first trigger came before."""
        starts = np.flatnonzero(np.concatenate(([True], firsts[1:, 0] != firsts[:-1, 0]))[: len(firsts)])
        sizes = np.diff([*starts, len(firsts)])
        number, size = np.arange(len(firsts)) - np.repeat(starts, sizes), np.repeat(sizes, sizes)
        number[: sizes[:1].sum()] += sent
        size[: sizes[:1].sum()] += sent
        block = np.where(size > block_entries, 1 + number // block_entries, 0)
        firsts, block = firsts[size > 1], block[size > 1]
        return [firsts[:, 2], firsts[:, 3], np.zeros(len(firsts)), firsts[:, 0], block]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [
                (p["trigger"], p["block"], doc_id, max(0, p["start"] - (length - trigger)), text[max(0, p["start"] - (length - trigger)) : p["start"] + length])
                for doc_id, text, places in zip(batch.column("id").to_pylist(), utf8_texts(batch), batch.column("places").to_pylist())
                for p in places
            ]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(),) * 4 + (pa.binary(),))], names=["trigger", "block", "id", "start", "text"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def repeats(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            """Ranges, and first places in a block with a hash of the string in the last two columns."""
            _, blocks, ids, starts, texts = zip(*rows)
            found, (doc, place, strings) = dictionary_repeats(list(texts), np.array(ids), np.array(starts), np.array(blocks) > 0, length)
            yield _rows([*found, *np.zeros((2, len(found[0])))], RANGES)
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings.tolist())), np.int64).reshape(-1, 2)
            yield _rows([doc, place, np.zeros(len(doc)), *hashes.T], RANGES)

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if len(held) >= 5000 and held[0][:2] != held[-1][:2]:
                cut = next(i for i in range(len(held) - 1, 0, -1) if held[i - 1][:2] != held[-1][:2])
                yield from repeats(held[:cut])
                held = held[cut:]
        if held:
            yield from repeats(held)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, spans, kept = [], [], []
            for text, ranges in zip(utf8_texts(batch), batch.column("ranges").to_pylist()):
                ends = np.array([(r["start"], min(r["until"], len(text))) for r in ranges or ()], dtype=np.int64).reshape(-1, 2)
                _, starts, untils = joined_ranges(np.zeros(len(ends), np.int64), ends[:, 0], ends[:, 1])
                starts, untils = starts.tolist(), untils.tolist()
                sizes.append(len(text))
                spans.append([{"start": a, "until": b} for a, b in zip(starts, untils)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *untils], [*starts, len(text)])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("until", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "removed", "kept"],
            )

    longs = ", ".join(f"{c} long" for c in PARSE)
    parsed = docs.mapInArrow(parse, longs).repartition("trigger").sortWithinPartitions(*PARSE)
    found = saved(parsed.mapInArrow(compare, ", ".join(f"{c} long" for c in RANGES)), "repeated-phrases")
    wanted = found.where("until = 0").groupBy("id").agg(F.collect_list(F.struct("start", "trigger", "block")).alias("places"))
    dictionary = docs.join(wanted, "id").mapInArrow(entries, "trigger long, block long, id long, start long, text binary")
    by_block = dictionary.repartition("trigger", "block").sortWithinPartitions("trigger", "block")
    strings = saved(by_block.mapInArrow(sort_suffixes, found.schema), "repeated-strings")
    place = F.struct("id", "start")
    across = (
        strings.where("until = 0").withColumn("first", F.min(place).over(Window.partitionBy("trigger", "block")))
        .where(place != F.col("first")).withColumn("until", F.col("start") + length).drop("first")
    )
    ranges = found.union(strings).where("until > 0").union(across).groupBy("id").agg(
        F.collect_list(F.struct("start", "until")).alias("ranges")
    )
    removed = "removed array<struct<start:long,until:long>>"
    return docs.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(cut, f"{id_column} long, n_bytes long, {removed}, kept binary")
