"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters rows over buckets small enough for one task's
memory, by a seeded hash of the id.  The second pass shuffles every bucket
in memory (Fisher-Yates) and writes it.  Buckets follow one another, so
together they form one random order of the whole corpus; shard ``s`` is the
``s``-th equal stretch of that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import free_name, partitions_for


def shuffled_shards(
    docs: DataFrame, shards: int, *, seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """Deal every row to one of ``shards`` shards at a random place.

    Returns the input's columns plus ``shard`` (int) and ``slot`` (long,
    gapless from 0 within the shard); input columns of those names are
    replaced.  Row counts of shards differ by one at most.  The same ids,
    seed and bucket size give the same result whatever the file layout.

    Null and empty texts are rows like any other, rows with equal or null
    ids are all kept, and an empty table gives an empty result.  A bucket is
    held in memory by one task, so ids should be (nearly) unique.
    """
    docs = docs.drop("shard", "slot")
    name = free_name("bucket", docs)
    total = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_column))).first()
    rows, size = total[0], total[1] or 0
    buckets = partitions_for(size + 100 * rows, bucket_bytes)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(buckets)).cast("int")

    counts = np.zeros(buckets + 1, dtype=np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"] + 1] = row["count"]
    starts = np.cumsum(counts)
    # Shard s begins at place bounds[s] of the corpus order.
    bounds = np.array([rows * s // shards for s in range(shards + 1)], dtype=np.int64)

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        del held
        # A fixed order first: rows arrive in the order the network brings them.
        table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in (name, id_column, text_column)]))
        own = table.column(name).to_numpy()
        for number in np.unique(own):
            places = np.flatnonzero(own == number)
            places = np.random.default_rng([seed, int(number)]).permutation(places)
            at = starts[number] + np.arange(len(places))
            shard = np.searchsorted(bounds, at, side="right") - 1
            step = max(1, len(places) * (8 << 20) // max(1, table.nbytes))
            for i in range(0, len(places), step):
                part = table.take(pa.array(places[i : i + step])).drop_columns([name])
                part = part.append_column("shard", pa.array(shard[i : i + step], pa.int32()))
                part = part.append_column("slot", pa.array(at[i : i + step] - bounds[shard[i : i + step]], pa.int64()))
                yield from part.combine_chunks().to_batches()

    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return docs.withColumn(name, bucket).repartitionById(buckets, F.col(name)).mapInArrow(shuffle_bucket, schema)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffled_shards` as one folder per shard, rows in shard order within each file."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
