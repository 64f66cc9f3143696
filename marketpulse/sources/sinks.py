"""Writers for report tables, exports and databases.

Nothing here deletes data.  Appends add files in new folders; "replace"
is expressed as a newer committed version that readers resolve (see
:mod:`marketpulse.sources.versioned`).  Exports refuse to write into a
folder that already exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def rebalanced(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Right-size output files: group rows by their output partition, splitting oversized groups.

    Without it every write task would open a file in every partition it
    holds (tasks x partitions small files).  The ``rebalance`` hint lets
    adaptive execution shuffle by the partition columns and split or merge
    the shuffle partitions to a target size.
    """
    return df.hint("rebalance", *partition_by)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append rows to a Parquet table; a rerun appends again.  Returns the append's id.

    Every append writes into its own ``append=<id>`` folder of the table, so
    appends running at the same time never share the committer's temporary
    folder, and each append stays traceable.  Readers of the table get an
    ``append`` column besides the rows' own columns.
    """
    append_id = uuid.uuid4().hex
    writer = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/append={append_id}")
    return append_id


def write_new_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table into a folder that must not exist yet."""
    writer = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back, so later steps share them and joins can split hot keys."""
    rows.write.mode("errorifexists").parquet(path)
    return read_parquet(spark, path, rows.schema)


def stage_and_append(spark: SparkSession, rows: DataFrame, schema: str, stage: str, table: str) -> DataFrame:
    """Write report rows once to a new staging folder, append them to the report table, return them.

    Reports from concurrent jobs can append to the same table (see
    :func:`append_parquet`).

    Staging computes the rows a single time and cuts their lineage: the
    append and the caller both read the staged files.
    """
    write_new_parquet(rows, stage)
    staged = read_parquet(spark, stage, schema)
    append_parquet(staged, table)
    return staged


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet table; an explicit schema keeps partition columns at their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write search-index documents as JSON lines into a new export folder."""
    df.write.mode("errorifexists").json(path)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to a database table from the executors, one connection per partition.

    Inserts are batched; any failed insert fails the task and so the job,
    and nothing already in the table is updated or removed, so a second
    run adds the rows again.  ``num_partitions`` caps concurrent
    connections.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    df.write.mode("append").jdbc(url, table, properties=props)
