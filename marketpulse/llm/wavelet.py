"""Token ids of a corpus in compressed shard files that can be searched without unpacking.

A shard holds whole documents in ascending id order as one wavelet matrix:
a bit plane per bit of the token ids, each sorted by the planes above it.
Counting ones along the planes answers which token stands at a place, how
often a token occurs before it, and where its n-th occurrence is.  Every
shard is a Parquet file of one row, so Spark commits it whole or not at all
and any of its file systems can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.batches import partitions_for, saved, text_slices
from marketpulse.llm.tokens import ENCODED_AT_ONCE, text_encoder

SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, ones array<long>, planes array<binary>"
)


class WaveletMatrix:
    """A sequence of token ids as bit planes, highest bit first."""

    def __init__(self, n_tokens: int, ones: list[int], planes: list[bytes]):
        self.n_tokens, self.planes = n_tokens, planes
        self.zeros = [n_tokens - n for n in ones]
        self._counted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        values = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        ones, planes = [], []
        for plane in reversed(range(int(values.max()).bit_length() if len(values) else 0)):
            bits = (values >> plane & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ones.append(int(np.count_nonzero(bits)))
            values = np.concatenate((np.compress(~bits, values), np.compress(bits, values)))
        return cls(len(ids), ones, planes)

    def decode(self) -> np.ndarray:
        """All token ids in order, from the lowest plane up."""
        values = np.zeros(self.n_tokens, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for height, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n_tokens, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | (1 << height)
            values = above
        return values

    def _ones_before(self, level: int, place: int) -> int:
        if level not in self._counted:
            plane = self.planes[level]
            words = np.frombuffer(plane + bytes(8 + -len(plane) % 8), "<u8")
            self._counted[level] = words, np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        words, counts = self._counted[level]
        word, bit = divmod(place, 64)
        return int(counts[word]) + (int(words[word]) & ((1 << bit) - 1)).bit_count()

    def token(self, place: int) -> int:
        """The token id at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._ones_before(level, place)
            bit = self._ones_before(level, place + 1) - before
            place = zeros + before if bit else place - before
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the lowest plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token, or those before place ``end``."""
        start, stop = self._range(token, self.n_tokens if end is None else end)
        return stop - start

    def find(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` (from 0) of a token."""
        start, stop = self._range(token, self.n_tokens)
        if not 0 <= number < stop - start:
            raise IndexError(f"token {token} occurs {stop - start} times")
        place = start + number
        for level in reversed(range(len(self.planes))):
            one = place >= self.zeros[level]
            nth = place - self.zeros[level] if one else place
            low, high = 0, self.n_tokens - 1  # the nth one (or zero) of the plane
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                if (ones if one else middle + 1 - ones) > nth:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place


def matrix_of(shard: Row) -> WaveletMatrix:
    """The wavelet matrix of one row of a token table."""
    return WaveletMatrix(shard["n_tokens"], list(shard["ones"]), [bytes(p) for p in shard["planes"]])


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, *, end_id: int, shard_tokens: int = 4 << 20, rows_per_part: int = 10_000,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Tokenize every text, add ``end_id``, and write all ids in ascending id order to a new folder.

    A shard takes documents until it has ``shard_tokens`` tokens.  Null and
    empty texts are a lone ``end_id``; repeated ids are kept side by side;
    rows without an id come first.
    """
    docs = docs.select(id_column, text_column)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, bytes]] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": number, "doc_ids": [d for d, _ in held], "lengths": [len(ids) // 4 for _, ids in held],
                "n_tokens": matrix.n_tokens, "ones": [matrix.n_tokens - z for z in matrix.zeros], "planes": matrix.planes,
            }], schema=layout)

        size = 0
        for batch in text_slices(batches, text_column, ENCODED_AT_ONCE):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    held, size, number = [], 0, number + 1
        if held:
            yield shard()

    longs = pa.list_(pa.int64())
    layout = pa.schema({
        "part": pa.int32(), "shard": pa.int32(), "doc_ids": longs, "lengths": longs, "n_tokens": pa.int64(), "ones": longs,
        "planes": pa.list_(pa.binary()),
    })
    ordered = docs.repartitionByRange(partitions_for(docs.count(), rows_per_part), id_column).sortWithinPartitions(id_column, text_column)
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (tokens before it) and ``ids`` (little-endian unsigned 32-bit)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Running totals in two steps, so that the totals of many shards never meet in one task.
    sizes = shards.select("part", "shard", "n_tokens", F.floor(F.col("part") / 1000).alias("parts"))
    earlier = Window.orderBy("parts").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.groupBy("parts").agg(F.sum("n_tokens").alias("tokens")).select("parts", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("parts").orderBy("part", "shard")) - F.col("n_tokens")
    starts = saved(sizes.withColumn("within", within).join(before, "parts").select("part", "shard", (F.col("before") + F.col("within")).alias("first")), "shard-starts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                ids = matrix_of(shard).decode().astype("<u4").tobytes()
                ends = np.cumsum(shard["lengths"])
                starts = ends - shard["lengths"]
                for i in range(0, len(ends), 1000):
                    some = [ids[4 * a : 4 * b] for a, b in zip(starts[i : i + 1000].tolist(), ends[i : i + 1000].tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard["doc_ids"][i : i + 1000], pa.int64()),
                        pa.array(starts[i : i + 1000] + shard["first"]), pa.array(some, pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    return shards.join(starts, ["part", "shard"]).mapInArrow(decode, "doc_id long, start long, ids binary")
