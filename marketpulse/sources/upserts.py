"""Insert-if-absent merges into append-only keyed tables.

Rows that share a key are identical copies, so "upsert by key" is "append
the keys the table does not hold yet".  A merge reads only the target
partitions its batch touches (the batch's partition values are a short
list), anti-joins on the key, and appends the rest.  Merging the same
batch again appends nothing, so a replayed streaming batch or a rerun job
never creates duplicates, and nothing is ever deleted.  Merges into one
table must run one at a time, as a streaming query runs its batches:
without a transaction two concurrent merges could both insert a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.sources.paths import path_exists
from pyspark.sql.types import StructType


def merge_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    key: str,
    partition_column: str,
    schema: StructType | None = None,
) -> None:
    """Append the rows of ``batch`` whose key is not yet in ``table``.

    ``partition_column`` must be a function of the key (copies share it),
    which lets the anti-join read only the touched partitions.
    """
    batch = batch.dropDuplicates([key])
    if path_exists(spark, table):
        values = [r[0] for r in batch.select(partition_column).distinct().collect()]
        reader = spark.read.schema(schema) if schema is not None else spark.read
        touched = F.col(partition_column).isin([v for v in values if v is not None])
        if None in values:
            touched = touched | F.col(partition_column).isNull()
        existing = reader.parquet(table).where(touched).select(key)
        batch = batch.join(existing, key, "left_anti")
    batch.write.mode("append").partitionBy(partition_column).parquet(table)
