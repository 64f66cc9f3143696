"""Stretches of a text that repeat the same words with a short period, such as looping model output.

A run is a stretch of words that equals itself moved by ``period`` words and
cannot be extended.  Any run of period ``p`` covers several points of the
grid ``0, p, 2p, ...``, so all runs are found by comparing the texts that
begin at neighbouring points of all such grids.

**Comparing two places.**  Only places in a difference cover are sorted: of
any two places, both reach a sorted one after the same few steps.  Those few
words are compared one by one; from there on, the smallest number of words
that neighbours in sorted order share, looked up in a sparse table, tells how
far the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import text_slices, utf8_texts

# Every difference modulo 7 is one of two members of the cover.
CYCLE, COVER = 7, (0, 1, 3)
STEPS = np.array([[min(s for s in range(CYCLE) if {(a + s) % CYCLE, (b + s) % CYCLE} <= {*COVER}) for b in range(CYCLE)] for a in range(CYCLE)])
NUMBER = np.array([COVER.index(r) if r in COVER else -1 for r in range(CYCLE)])
CANDIDATES_AT_ONCE = 1 << 20


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks from 1 of pairs of small numbers, equal pairs alike."""
    return np.unique(first.astype(np.int64) * (int(second.max()) + 1) + second, return_inverse=True)[1] + 1


class SharedLengths:
    """How many words two places of the same text have in common from there on."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        """``words`` are the numbers (from 0) of all words of texts laid end to end."""
        self.ends = np.repeat(np.cumsum(sizes), sizes)
        self.words = np.concatenate((words + 1, np.zeros(3 * CYCLE + -len(words) % CYCLE, words.dtype)))
        places = (np.arange(0, len(self.words) - CYCLE, CYCLE)[:, None] + COVER).ravel()
        text = np.repeat(np.arange(len(sizes)), sizes)
        names = np.concatenate((text, np.full(len(self.words) - len(text), len(sizes))))[places]
        for step in range(CYCLE):
            names = _ranks(names, self.words[places + step])
        levels, span = [names], 1
        while span * CYCLE < sizes.max(initial=0) and names.max() < len(names):
            ahead = np.zeros(len(names), np.int64)
            ahead[: -span * len(COVER)] = names[span * len(COVER) :]
            names = _ranks(names, ahead)
            levels.append(names)
            span *= 2
        order = np.argsort(names, kind="stable")
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.arange(len(order))
        # Whole cycles that neighbours share.
        one, other = order[:-1], order[1:]
        shared = np.zeros(len(one), np.int32)
        for names in reversed(levels):
            names = np.concatenate((names, [0]))
            same = names[np.minimum(one, len(order))] == names[np.minimum(other, len(order))]
            shared += same * span
            one, other = one + same * span * len(COVER), other + same * span * len(COVER)
            span //= 2
        table = [shared]
        while 1 << len(table) <= len(shared):
            half, row = 1 << len(table) - 1, table[-1].copy()
            np.minimum(row[:-half], table[-1][half:], out=row[:-half])
            table.append(row)
        self.table = np.stack(table)

    def _step_on(self, one: np.ndarray, other: np.ndarray, length: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        """Add up to ``steps`` single words to the lengths; tells where all of them agree."""
        agree = np.ones(len(one), bool)
        for step in range(int(np.max(steps, initial=0))):
            due = agree & (step < steps)
            same = self.words[one + length] == self.words[other + length]
            length += due & same
            agree &= same | ~due
        return agree

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Shared words from ``one`` and from the later place ``other`` of the same text on."""
        length = np.zeros(len(one), np.int64)
        far = np.flatnonzero(self._step_on(one, other, length, STEPS[one % CYCLE, other % CYCLE]))
        a, b, own = one[far], other[far], length[far]
        numbers = [self.ranks[(p + own) // CYCLE * len(COVER) + NUMBER[(p + own) % CYCLE]] for p in (a, b)]
        low, high = np.minimum(*numbers), np.maximum(*numbers)
        level = np.frexp((high - low).astype(float))[1] - 1
        own += CYCLE * np.minimum(self.table[level, low], self.table[level, high - (1 << level)])
        room = np.maximum(self.ends[b] - b, 0)
        np.minimum(own, room, out=own)
        self._step_on(a, b, own, CYCLE)
        length[far] = own
        return np.minimum(length, self.ends[other] - other)


def grid_points(words: np.ndarray, sizes: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where ``repeats`` neighbouring points of a period's grid hold the same word of one text.

    A run of ``repeats`` periods has such points, and the first of them lies less than a period behind its start.
    """
    ends, places, periods, held = np.repeat(np.cumsum(sizes), sizes), [], [], 0
    for period in range(1, sizes.max(initial=0) // repeats + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        count = max(0, len(same) - repeats + 2)
        found = np.flatnonzero(np.logical_and.reduce([same[i : i + count] for i in range(repeats - 1)])) * period
        found = found[found + (repeats - 1) * period < ends[found]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= CANDIDATES_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, sizes: np.ndarray, repeats: int, min_words: int) -> np.ndarray:
    """Start, end and smallest period of all runs in texts laid end to end, in order."""
    runs = [np.zeros((0, 3), np.int64)]
    if any(True for _ in grid_points(words, sizes, repeats)):
        ends = np.repeat(np.cumsum(sizes), sizes)
        starts = ends - np.repeat(sizes, sizes)
        ahead, behind = SharedLengths(words, sizes), SharedLengths(words[::-1], sizes[::-1])
        for places, periods in grid_points(words, sizes, repeats):
            shared = ahead(places, places + periods)
            found = shared >= (repeats - 2) * periods
            places, periods, shared = places[found], periods[found], shared[found]
            inner = np.flatnonzero(places > starts[places])
            before = np.zeros(len(places), np.int64)
            before[inner] = behind(len(words) - places[inner] - periods[inner], len(words) - places[inner])
            rows = np.column_stack((places - before, places + periods + shared, periods))
            length = rows[:, 1] - rows[:, 0]
            runs.append(np.unique(rows[(length >= repeats * periods) & (length >= min_words)], axis=0))
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # The same stretch also has every multiple of its period.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], repeats: int, min_words: int) -> list[np.ndarray]:
    """Start, end and period of the runs of every text, given as words."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for word in chain.from_iterable(texts)], np.int32)
    sizes = np.array([len(t) for t in texts], np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Few texts have equal words on a grid; the others need no sorting.
    some = np.unique(np.concatenate([np.zeros(0, np.int64), *(owner[places] for places, _ in grid_points(words, sizes, repeats))]))
    chosen = np.isin(owner, some)
    runs = find_runs(words[chosen], sizes[some], repeats, min_words)
    own_bounds = np.concatenate(([0], np.cumsum(sizes[some])))
    at = np.searchsorted(own_bounds, runs[:, 0], "right") - 1
    runs[:, :2] -= own_bounds[at][:, None]
    cuts = np.searchsorted(some[at], np.arange(len(texts) + 1))
    return [runs[a:b] for a, b in zip(cuts, cuts[1:])]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by blanks: of every run, the first period stays."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))


def with_periodic_runs(
    docs: DataFrame, *, repeats: int = 4, min_words: int = 6, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Find all runs of at least ``repeats`` periods and ``min_words`` words in every text.

    Returns the id, ``runs`` (array of ``start``, ``length`` and smallest
    ``period``, counted in words from 0, by start and period) and
    ``collapsed``: the words joined by single blanks, without those that only
    repeat a run's first period.  Words lie between ASCII blanks.

    Null and empty texts have no runs and an empty ``collapsed``; every row
    gives a row, so repeated rows give equal ones, and rows without an id are
    kept.  Texts are compared with themselves only, whatever their length.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text.split() for text in utf8_texts(batch)]
            found = runs_of_texts(texts, repeats, min_words)
            start, end, period = np.concatenate(found).T
            ends = np.concatenate(([0], np.cumsum([len(r) for r in found]))).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, end - start, period)], fields=[*run])
            left = pa.array([collapsed(words, own) for words, own in zip(texts, found)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), runs), left.cast(pa.string())], names=[id_column, "runs", "collapsed"]
            )

    schema = docs.select(
        F.col("id").alias(id_column), F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
        F.lit("").alias("collapsed"),
    ).schema
    return docs.mapInArrow(search, schema)
