"""Search of all documents for passages of benchmark texts (Wu-Manber over words).

Benchmark texts are cut into windows of consecutive words.  A table tells,
for every pair of neighbouring words, how far the search may skip ahead
because no window ends sooner; most pairs occur in no window and skip
almost a whole window.  Where a window may end, its last two words select a
bucket, its first two words narrow it, and a direct comparison decides.
Benchmarks of any size are searched in passes over bounded blocks of texts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts

# ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest parts words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

Spans = list[tuple[int, int]]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowTable:
    """Finds any of many windows of the same number of words in a list of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(2, length)
        self.skip: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                part = window[end - self.block : end]
                self.skip[part] = min(self.skip.get(part, length), length - end)
            self.buckets[window[-self.block :]][window[: self.block]].append((window, items))

    def search(self, words: list[bytes], spans: Spans, found: set) -> None:
        """Add the word ranges of all occurrences to ``spans`` and their items to ``found``."""
        length, block, skip = self.length, self.block, self.skip
        farthest, count, end = length - block + 1, len(words), length
        while end <= count:
            last = tuple(words[end - block : end])
            ahead = skip.get(last, farthest)
            if ahead:
                end += ahead
                continue
            start = end - length
            for window, items in self.buckets[last].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:end]) == window:
                    spans.append((start, end))
                    found |= items
            end += 1


def window_tables(items: list[tuple[int | None, bytes]], window_words: int) -> list[WindowTable]:
    """One table for full windows and one for each length of shorter texts."""
    windows: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[start : start + length])].add(item)
    return [WindowTable(length, some) for length, some in sorted(windows.items())]


_tables: dict[str, list[WindowTable]] = {}


def _tables_of(block: str, items: Broadcast, window_words: int) -> list[WindowTable]:
    """The tables of a block of texts, built once in each Python worker."""
    if block not in _tables:
        _tables.clear()
        _tables[block] = window_tables(items.value, window_words)
    return _tables[block]


def merged(spans: Spans) -> Spans:
    """Overlapping and touching ranges as one."""
    out: Spans = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The benchmark's (id, text) rows in lists of about ``block_bytes``; one empty list for an empty table."""
    block, size, any_block = [], 0, False
    for item, text in benchmark.toLocalIterator():
        block.append((item, (text or "").encode()))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def with_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = 16 << 20,
) -> DataFrame:
    """Mark the words of every document that lie in a passage shared with a benchmark text.

    A passage is ``window_words`` consecutive words of a benchmark text, or
    the whole text if it has fewer.  Case of ASCII letters, punctuation and
    white space do not matter.  Returns the input's columns plus ``n_words``
    (long), ``passages`` (array of word ranges ``first`` to before ``end``,
    merged) and ``item_ids`` (array, ascending); input columns of those names
    are replaced.

    Null texts have no words, on either side.  A benchmark text without an
    id marks words but is not listed.  Empty tables match nothing.
    """
    docs = docs.drop("n_words", "passages", "item_ids")
    matched = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "passages": F.array().cast("array<struct<first:int,end:int>>"),
        "item_ids": F.array().cast("array<long>"),
    })
    names, schema = matched.columns, matched.schema
    items = benchmark.select(F.col(item_column).cast("long"), item_text_column)
    for number, block in enumerate(item_blocks(items, block_bytes)):
        if number:
            matched = saved(matched, "benchmark-passages")
        shared, name = docs.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex

        def search(
            batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, name: str = name
        ) -> Iterator[pa.RecordBatch]:
            tables = _tables_of(name, shared, window_words)
            for batch in text_slices(batches, text_column):
                counts, passages, ids = [], [], []
                before = zip(batch.column("passages").to_pylist(), batch.column("item_ids").to_pylist())
                for text, (spans, found) in zip(utf8_texts(batch, text_column), before):
                    words = words_of(text)
                    spans, found = [(s["first"], s["end"]) for s in spans], set(found)
                    for table in tables:
                        table.search(words, spans, found)
                    counts.append(len(words))
                    passages.append([{"first": a, "end": b} for a, b in merged(spans)])
                    ids.append(sorted(found - {None}))
                columns = dict(zip(names, batch.columns)) | {
                    "n_words": pa.array(counts, pa.int64()),
                    "passages": pa.array(passages, batch.schema.field("passages").type),
                    "item_ids": pa.array(ids, batch.schema.field("item_ids").type),
                }
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

        matched = matched.mapInArrow(search, schema)
    return matched
