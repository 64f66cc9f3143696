"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has a bit for each of 64 hash bits, set where more than half
of the text's word shingles have it set.  Two documents are linked when
their fingerprints differ in few bits.

**Finding the links.**  Lay the 64 bits on a ring of ``max_bits + 2``
segments.  If two fingerprints differ in at most ``max_bits`` bits, some
segment starts a chain whose first 1, 2, 3, ... segments together differ in
at most 1, 2, 3, ... shares of ``max_bits / segments``.  The first segment
of such a chain is equal, and so is another one close behind it.  So
fingerprints are grouped by every such pair of segments, and inside a group
two of them are compared in full only if the chain stays within its budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts
from marketpulse.llm.components import connected_components, connecting_links

BITS = 64
ALL_BITS = (1 << BITS) - 1
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one block of a crowded group; two blocks meet in one task.
BLOCK_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: ASCII letters in lower case, words between ASCII blanks, repeats counted.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        some = ends[i : i + SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i:], some)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a long (the same 64 bits, signed)."""
    docs = docs.select(id_column, text_column)
    schema = docs.select(id_column, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch, text_column)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=schema.names)

    return docs.mapInArrow(run, schema)


class Ring:
    """Segments of the fingerprint on a ring, and the bits a chain of them may differ in."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.segments = max_bits + 2
        edges = [BITS * i // self.segments for i in range(self.segments + 1)]
        self.masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        # The shortest chain that must hold two equal segments.
        length = next(n for n in range(2, self.segments + 1) if n - self.budget(n) >= 2)
        #: (first segment of the chain, another equal one) for every group of candidates.
        self.pairs = [(i, (i + step) % self.segments) for i in range(self.segments) for step in range(1, length)]

    def budget(self, length: int) -> int:
        return length * self.max_bits // self.segments

    def chain_masks(self, start: int) -> list[tuple[np.uint64, int]]:
        """Growing chains from ``start``: the bits they cover and how many of those may differ."""
        out, mask = [], 0
        for length in range(1, self.segments + 1):
            mask |= self.masks[(start + length - 1) % self.segments]
            out.append((np.uint64(mask), self.budget(length)))
        return out


def linked_to(one: np.uint64, others: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Places in ``others`` within the bit distance of ``one``, dropping candidates as soon as the chain breaks."""
    places, differing = np.arange(len(others)), others ^ one
    for mask, budget in chain:
        within = np.bitwise_count(differing & mask) <= budget
        places, differing = places[within], differing[within]
    return places


def fingerprint_links(classes: DataFrame, max_bits: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links (``a``, ``b``) between representatives of fingerprints that differ in at most ``max_bits`` bits.

    ``classes`` has distinct ``fingerprint`` values with one ``representative``
    each.  The links connect exactly the fingerprints that all such pairs
    would connect.  A group of more than ``block_size`` candidates is cut into
    blocks, and every two of them are compared in a task of their own.
    """
    ring = Ring(max_bits)
    chains = [ring.chain_masks(start) for start, _ in ring.pairs]

    def signed(mask: int) -> int:
        return mask - (1 << BITS) if mask >> (BITS - 1) else mask

    keys = F.array(*(
        F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(ring.masks[i] | ring.masks[j]))).alias("bits"))
        for n, (i, j) in enumerate(ring.pairs)
    ))
    listed = classes.select(F.explode(keys).alias("key"), "fingerprint", "representative").select("key.*", "fingerprint", "representative")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, prints, names in sorted_groups(batches):
            prints, chain = prints.view(np.uint64), chains[pair]
            links = connecting_links(len(prints), lambda at, others: linked_to(prints[at], prints[others], chain))
            if links:
                ends = names[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    sizes = listed.groupBy("pair", "bits").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), blocks)
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(block, other) * blocks + F.greatest(block, other))
    placed = listed.join(saved(sizes, "crowded-fingerprints"), ["pair", "bits"], "left").select(
        "pair", "bits", F.explode(meetings).alias("meeting"), "fingerprint", "representative"
    )
    grouped = placed.repartition("pair", "bits", "meeting").sortWithinPartitions("pair", "bits", "meeting", "fingerprint")
    return grouped.mapInArrow(search, "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of two or more rows with equal (pair, bits, meeting) from sorted batches, across batch borders."""
    held: list[np.ndarray] = []

    def groups(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(1)])
        ends = np.r_[starts[1:], len(rows)]
        several = ends - starts > 1
        for a, b in zip(starts[several].tolist(), ends[several].tolist()):
            yield int(rows[a, 0]), np.ascontiguousarray(rows[a:b, 3]), rows[a:b, 4]

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        if held and (held[-1][-1, :3] == rows[-1, :3]).all():
            held.append(rows)  # the last group goes on beyond this batch
            continue
        last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(1))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut or held:
            yield from groups(np.concatenate([*held, rows[:cut]]))
        held = [rows[cut:]]
    if held:
        yield from groups(np.concatenate(held))


def near_duplicate_components(
    docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id that links reach.  Texts without words,
    null and empty ones included, have fingerprint 0 and are linked like any
    other.  Rows without an id are left out; repeated ids give repeated rows.

    Documents with equal fingerprints meet once, as one class, so a third of
    the corpus may be copies of one text without slowing the search.
    """
    docs = docs.where(F.col(id_column).isNotNull())
    prints = saved(with_fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("representative")), "fingerprint-classes")
    moved = connected_components(fingerprint_links(classes, max_bits))
    # Written first: the skewed side of the next join can then be split.
    named = saved(
        classes.join(moved, classes.representative == moved.node, "left")
        .select("fingerprint", F.coalesce("component", "representative").alias("component_id")),
        "fingerprint-components",
    )
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
