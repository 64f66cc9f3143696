"""Near-duplicate paragraphs by MinHash banding and exact comparison.

Every line begins a paragraph, which runs on into the next lines until it has
enough words to tell it from others.  Paragraphs get MinHash values of their
word shingles, cut into bands.  The number of bands follows from the wanted
recall.  Distinct paragraphs that agree in a band meet, and only those have
their shingles fetched and their Jaccard similarity computed.  Links join
paragraphs into components, and the lines of every paragraph of a component
but the first are marked for removal.

A copy may also begin and end within lines, between words of its own text.
Short passages that begin at words chosen by content find it: the same words are
chosen wherever they stand, and every copy of 50 words holds such a passage.
A passage meets others by a single MinHash value and is then compared like a
paragraph.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts
from marketpulse.llm.components import connected_components, connecting_links

# Places from here on are first words of passages, not lines.
PASSAGES = 1 << 30
# Copies of so many words share a passage, wherever they stand.
COPIED_WORDS = 50
_FACTOR, _MIX = 0xD6E8FEB86659FD93, np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values that let pairs at ``similarity`` meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class HashedWords:
    """Hashes of the lower-case words of some texts, and of runs of them."""

    def __init__(self, texts: list[bytes], shingle_words: int):
        data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        blank = (data == 32) | (data - np.uint8(9) < 5)
        begins = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
        letters = data[~blank]
        offsets = np.append(np.cumsum(~blank)[begins] - 1, len(letters)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        known = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(words.dictionary))
        hashes = known[words.indices.to_numpy()]
        line_ends = np.flatnonzero(data == 10)
        text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        self.line_ends = np.searchsorted(begins, line_ends)  # words up to the end of every line, and lines up to the end of every text
        self.text_lines = np.concatenate(([0], np.searchsorted(line_ends, text_ends) + 1)).tolist()
        self.text_words = np.concatenate(([0], np.searchsorted(begins, text_ends))).tolist()
        self.size = shingle_words
        powers = np.full((2, len(hashes) + 1), 1, np.uint64)
        powers[0, 1:], powers[1, 1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
        powers, self._back = np.cumprod(powers, axis=1, dtype=np.uint64)
        self._before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)))
        at = np.arange(max(0, len(hashes) - shingle_words + 1))
        self.shingles = self.runs(at, at + shingle_words)

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run of words."""
        mixed = (self._before[end] - self._before[first]) * self._back[first] + (end - first).astype(np.uint64)
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX
        return mixed ^ mixed >> np.uint64(29)

    def shingles_of(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of runs of words, one after the other, and where those of each run begin; a shorter run is one shingle."""
        counts = np.maximum(end - first - self.size + 1, 1)
        starts = np.concatenate(([0], np.cumsum(counts)))
        short = end - first < self.size
        at = np.repeat(np.where(short, 0, first) - starts[:-1], counts) + np.arange(starts[-1])
        found = self.shingles[at] if len(self.shingles) else np.zeros(len(at), np.uint64)
        found[starts[:-1][short]] = self.runs(first[short], end[short])
        return found, starts

    def paragraphs(self, text: int, min_words: int) -> Iterator[tuple[int, int, int, int]]:
        """Paragraphs of a text, with places of words among those of all texts."""
        before = self.text_words[text]
        ends = (self.line_ends[self.text_lines[text] : self.text_lines[text + 1]] - before).tolist()
        for number, until, first, end in paragraphs_of(ends, min_words):
            yield number, until, before + first, before + end

    def passages(self, text: int, size: int) -> np.ndarray:
        """First words of the passages of ``size`` words that a text is found by.

        They begin at the smallest shingle of every stretch of so many
        places that a copy of ``COPIED_WORDS`` words has room for it, so
        the words of the copy alone decide.
        """
        first, end = self.text_words[text], self.text_words[text + 1] - size + 1
        if end <= first:
            return np.zeros(0, np.int64)
        hashes = self.shingles[first:end]
        reach = min(max(COPIED_WORDS - size + 1, 1), len(hashes))
        least = np.pad(_over_stretches(np.minimum, hashes, reach), reach - 1)
        return first + np.flatnonzero(_over_stretches(np.maximum, least, reach) == hashes)


def _over_stretches(choose: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """The smallest or largest of every ``length`` neighbouring values."""
    span = 1
    while 2 * span <= length:
        values, span = choose(values[:-span], values[span:]), 2 * span
    rest = length - span
    return choose(values[:-rest], values[rest:]) if rest else values


def band_keys(shingles: np.ndarray, starts: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of MinHash values, for paragraphs whose shingles begin at ``starts``."""
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(starts), len(factors)), 2**32 - 1, np.uint32)
    for i in range(0, len(shingles), 1024):
        mixed = shingles[i : i + 1024, None] * factors
        mixed ^= mixed >> np.uint32(15)
        own = slice(np.searchsorted(starts, i, "right") - 1, np.searchsorted(starts, i + len(mixed)))
        least[own] = np.minimum(least[own], np.minimum.reduceat(mixed, np.maximum(starts[own] - i, 0)))
    bands = np.arange(len(factors) // rows, dtype=np.uint64) << np.uint64(32)  # equal values of different bands do not meet
    keys = np.tile(bands, (len(starts), 1))
    for row in range(rows):
        keys = (keys ^ least[:, row::rows]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def paragraphs_of(ends: list[int], min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """First line, line after the last, first word and word after the last of every paragraph of a text.

    ``ends`` has the number of words up to the end of each line.  Every line
    with a word begins a paragraph.  A line of ``min_words`` words stands
    alone.  A shorter one takes words after it until there are twice as many:
    then a common line with something else behind it is not half like all its
    other uses.  At the end of the text the words before the line make up for
    those that lack, and lines that would get the same words share a paragraph.
    Only whole lines count as covered.
    """
    until, start, last = 0, 0, None
    for number, own_end in enumerate(ends):
        size = own_end - start if own_end - start >= min_words else 2 * min_words
        first = max(0, min(start, ends[-1] - size))
        end = min(first + size, ends[-1])
        if own_end > start and (first, end) != last:
            until = number
            while ends[until] < end:
                until += 1
            yield number, until + (ends[until] == end), first, end
            last = first, end
        start = own_end


class RarestFirst:
    """Finds sets of a group that may be alike: two such sets share one of the few that are rarest in the group."""

    def __init__(self, sets: list[frozenset], similarity: float):
        counts = Counter(chain.from_iterable(sets))
        self.rarest = [
            sorted(own, key=lambda s: (counts[s], s))[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1] for own in sets
        ]
        self.holders: dict[int, list[int]] = {}
        for place, rarest in enumerate(self.rarest):
            for shingle in rarest:
                self.holders.setdefault(shingle, []).append(place)

    def near(self, place: int) -> list[int]:
        """Places of all sets that may be like the one at ``place``, in order."""
        return sorted({other for shingle in self.rarest[place] for other in self.holders[shingle]})


def repeated_paragraphs(
    docs: DataFrame, *, similarity: float = 0.8, recall: float = 0.995, shingle_words: int = 5, min_words: int = 15,
    rows: int = 5, block_members: int = 1000, passage_words: int | None = None, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Find lines of paragraphs that nearly repeat an earlier paragraph.

    A paragraph is a line, with words of the next ones if it has fewer than
    ``min_words`` words (see :func:`paragraphs_of`).  Returns one row for each line to remove: the id,
    ``line`` (from 0), and ``first_id`` and ``first_line``, where the first
    paragraph of the component begins, which stays.  Case of ASCII letters
    and white space do not matter.  Paragraphs of one text that overlap and
    are alike count as one occurrence.

    Paragraphs that agree in a band are compared in blocks of ``block_members``,
    so one notice in a third of the documents, each time with another word,
    neither fills a worker nor leaves the work to one.

    With ``passage_words``, copies within lines are found too, by passages of
    so many words.  ``passages`` then lists them in one more row for each text
    that has any, without a line: ``start`` and ``until`` in words of the text,
    and ``first_id`` and ``first_start`` of the first such passage.

    Null and empty texts have no paragraphs, and short texts are one.  Rows without an id
    are left out; repeated rows have equal places and do not mark each other.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands = bands_for(similarity, recall, rows)
    factors = np.random.default_rng(11).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signatures(ids: np.ndarray, numbers: np.ndarray, untils: np.ndarray, names: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Paragraphs with their band keys; of equal ones only the first has any."""
        names = names.view(np.int64)
        new = np.zeros(len(names), bool)
        new[np.unique(names, return_index=True)[1]] = True
        ends = np.concatenate(([0], np.cumsum(new * keys.shape[1]))).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(untils, pa.int32()), pa.array(names),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[new].ravel())),
        ], names=["id", "line", "until", "name", "bands"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, words = batch.column("id").to_numpy(), HashedWords(utf8_texts(batch), shingle_words)
            found = np.array([(text, *p) for text in range(len(ids)) for p in words.paragraphs(text, min_words)], np.int64).reshape(-1, 5)
            texts, numbers, untils, first, end = found.T
            shingles, starts = words.shingles_of(first, end)
            yield signatures(ids[texts], numbers, untils, words.runs(first, end), band_keys(shingles, starts[:-1], factors, rows))
            if passage_words:
                own = [words.passages(text, passage_words) for text in range(len(ids))]
                texts, first = np.repeat(np.arange(len(ids)), [*map(len, own)]), np.concatenate(own)
                names = words.runs(first, first + passage_words) ^ _MIX  # apart from paragraphs of the same words
                # Of equal passages that overlap, as in a loop of words, the first stands for all.
                new = np.concatenate(([True], (names[1:] != names[:-1]) | (np.diff(first) >= passage_words)))[: len(first)]
                texts, first, names = texts[new], first[new], names[new]
                places = PASSAGES + first - np.array(words.text_words)[texts]
                yield signatures(ids[texts], places, places + passage_words, names, words.shingles[first].view(np.int64)[:, None])

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that share their band with another name, in blocks; batches are sorted by key and name.

        The first row of a band is in every block of it, so that near copies of it are connected across blocks.
        """
        held, before, head = np.zeros((0, 2), np.int64), 0, 0  # the last row, how many of its band came before it, and their first name
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate((held, np.column_stack([c.to_numpy() for c in batch.columns]).astype(np.int64)))
            rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(1)))]
            same = rows[1:, 0] == rows[:-1, 0]
            first = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(rows)), 0))
            number, heads = np.arange(len(rows)) - first, rows[first, 1]
            if before:
                number[first == 0] += before
                heads[first == 0] = head
            ready = np.concatenate((same, [False])) | (number > 0)
            if len(held):
                ready[0] &= not before  # sent with the batch before
            again = np.flatnonzero(ready & (number > 0) & (number % block_members == 0))
            sent = np.concatenate((np.column_stack((rows, number // block_members))[ready], np.column_stack((rows[again, 0], heads[again], number[again] // block_members))))
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in sent.T], names=["key", "name", "block"])
            held, before, head = rows[-1:], int(number[-1]), int(heads[-1])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, found = HashedWords(utf8_texts(batch), shingle_words), []
            for text, wanted in enumerate(batch.column("wanted").to_pylist()):
                wanted = {w["line"]: w["name"] for w in wanted}
                if min(wanted) < PASSAGES:
                    found += [(wanted[n], first, end) for n, _, first, end in words.paragraphs(text, min_words) if n in wanted]
                before = words.text_words[text] - PASSAGES
                found += [(name, before + n, before + n + passage_words) for n, name in wanted.items() if n >= PASSAGES]
            names, first, end = np.array(found, np.int64).reshape(-1, 3).T
            shingles, starts = words.shingles_of(first, end)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(names)), lists], names=["name", "shingles"])

    def near(own: frozenset, other: frozenset) -> bool:
        if min(len(own), len(other)) < similarity * max(len(own), len(other)):
            return False
        shared = len(own & other)
        return shared >= similarity * (len(own) + len(other) - shared)

    def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
        """Rows with equal values in the first ``keys`` columns, from sorted batches; the last column as a set."""

        def rows() -> Iterator[tuple]:
            for batch in batches:
                *columns, lists = batch.columns
                values, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
                sets = (frozenset(values[a:b]) for a, b in zip([0, *ends], ends))
                yield from zip(*(c.to_pylist() for c in columns), sets)

        for _, group in groupby(rows(), itemgetter(*range(keys))):
            yield list(group)

    def links(ends: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that connect what is connected within a block."""
        found: list[tuple[int, int]] = []
        for group in groups(batches, 1):
            names, sets = [r[1] for r in group], [r[2] for r in group]
            if len(group) <= 4:
                found += [(names[a], names[b]) for a, b in combinations(range(len(group)), 2) if near(sets[a], sets[b])]
            else:
                index = RarestFirst(sets, similarity)

                def linked(at: int, others: np.ndarray) -> np.ndarray:
                    open_to = set(others.tolist())
                    return np.flatnonzero(np.isin(others, [o for o in index.near(at) if o in open_to and near(sets[at], sets[o])]))

                found += [(names[a], names[b]) for a, b in connecting_links(len(group), linked)]
            if len(found) > 10_000:
                yield links(found)
                found = []
        yield links(found)

    def link_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the components of a part of the rest and of a block."""
        for group in groups(batches, 3):
            found: dict[tuple[int, int], tuple[int, int]] = {}
            in_rest, names, components, sets = zip(*(r[3:] for r in group))
            index = RarestFirst(sets, similarity)
            for at in np.flatnonzero(in_rest).tolist():
                for other in index.near(at):
                    pair = components[at], components[other]
                    if not in_rest[other] and pair[0] != pair[1] and pair not in found and near(sets[at], sets[other]):
                        found[pair] = names[at], names[other]
            yield links(list(found.values()))

    def with_shingles(members: DataFrame) -> DataFrame:
        """Rows with the shingles of the paragraph that ``name`` stands for."""
        wanted = (
            texts.join(members.select("name").distinct(), "name").groupBy(F.col("place.id").alias("id"))
            .agg(F.collect_list(F.struct(F.col("place.line").alias("line"), "name")).alias("wanted"))
        )
        shingles = docs.join(wanted, "id").mapInArrow(describe, "name long, shingles array<long>").dropDuplicates(["name"])
        return members.join(shingles, "name").select(*members.columns, "shingles")

    def links_across_blocks(wide: DataFrame, found: DataFrame) -> DataFrame:
        """Links that blocks of the same band miss.

        Most members of a band with several blocks are in one component by
        now.  Only the rest can have links that are still missing, so parts of
        the rest meet every block.
        """
        moved = connected_components(found)
        members = saved(
            candidates.join(wide, "key").join(moved, F.col("name") == moved.node, "left")
            .select("key", "block", "blocks", "name", F.coalesce("component", "name").alias("component")),
            "paragraph-blocks",
        )
        sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
        main = sizes.groupBy("key").agg(
            F.max_by("component", F.struct("size", "component")).alias("main"),
            F.ceil((F.sum("size") - F.max("size")) / block_members).cast("int").alias("parts"),
        ).where("parts > 0")
        members = members.join(main, "key")
        part = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
        columns = ["key", "block", "part", "is_rest", "name", "component"]
        rest = members.where("component != main").withColumns({"part": part, "is_rest": F.lit(True)}).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
        blocks = members.withColumns({"part": F.explode(F.expr("sequence(0, parts - 1)")), "is_rest": F.lit(False)})
        meeting_rows = with_shingles(blocks.select(columns).union(rest.select(columns).distinct()))
        return meeting_rows.repartition(*columns[:3]).sortWithinPartitions(*columns[:3]).mapInArrow(link_across, "a long, b long")

    signed = saved(docs.mapInArrow(sign, "id long, line int, until int, name long, bands array<long>"), "paragraph-bands")
    place = F.struct("id", "line")
    texts = saved(
        signed.groupBy("name").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("copies")),
        "paragraph-texts",
    )
    by_band = signed.select(F.explode("bands").alias("key"), "name").repartition("key").sortWithinPartitions("key", "name")
    candidates = saved(by_band.mapInArrow(meeting, "key long, name long, block long"), "paragraph-candidates")
    # Near copies agree in several bands; the same names are compared once.
    names = F.array_sort(F.collect_set("name")).alias("names")
    blocks = candidates.groupBy("key", "block").agg(names).where(F.size("names") > 1).select("names").distinct()
    members = blocks.select(F.xxhash64("names").alias("block"), F.explode("names").alias("name"))
    grouped = with_shingles(members).repartition("block").sortWithinPartitions("block")
    found = saved(grouped.mapInArrow(link, "a long, b long"), "paragraph-links")
    wide = candidates.where("block > 0").groupBy("key").agg((F.max("block") + 1).alias("blocks"))
    if not wide.isEmpty():
        found = found.union(links_across_blocks(wide, found))
    moved = connected_components(found)

    # Most texts stand once and are linked to none; only the others are grouped.
    linked = moved.select(F.col("node").alias("name"), "component").union(moved.select("component", "component").distinct())
    grouped_texts = texts.join(linked, "name", "left").where("copies > 1 OR component IS NOT NULL").select(
        "name", "place", F.coalesce("component", "name").alias("component")
    )
    firsts = grouped_texts.groupBy("component").agg(F.min("place").alias("first"))
    repeated = saved(grouped_texts.join(firsts, "component").select("name", "first"), "paragraph-groups")
    found_members = signed.join(repeated, "name").select("id", "line", "until", "first")
    members = found_members.where(F.col("line") < PASSAGES)
    # The component's paragraphs in one text, by line: those that overlap begin where the first of them does.
    earlier = Window.partitionBy("first", "id").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("first", "id").orderBy("line")
    apart = F.coalesce(F.max("until").over(earlier) <= F.col("line"), F.lit(True))
    begins = F.max(F.when(F.col("apart"), F.col("line"))).over(upto)
    others = members.withColumn("apart", apart).withColumn("begins", begins).where(F.struct("id", F.col("begins").alias("line")) != F.col("first"))
    lines = others.select("id", F.explode(F.sequence("line", F.col("until") - 1)).alias("line"), "first").groupBy("id", "line").agg(F.min("first").alias("first"))
    lines = lines.select(F.col("id").alias(id_column), "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"))
    if not passage_words:
        return lines
    apart_from_first = (F.col("id") != F.col("first.id")) | (F.col("line") >= F.col("first.line") + passage_words)
    passage = F.struct(
        (F.col("line") - PASSAGES).alias("start"), (F.col("until") - PASSAGES).alias("until"),
        F.col("first.id").alias("first_id"), (F.col("first.line") - PASSAGES).alias("first_start"),
    )
    passages = found_members.where((F.col("line") >= PASSAGES) & apart_from_first).groupBy(F.col("id").alias(id_column)).agg(F.sort_array(F.collect_set(passage)).alias("passages"))
    return lines.unionByName(passages, allowMissingColumns=True)
