"""Helpers shared by the corpus jobs: bounded Arrow slices and tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketpulse.session import new_run_path

SLICE_BYTES = 2 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new table in the shared work folder and read them back.

    Several later steps can then read them without computing them again, and
    a lost executor costs only the tasks it was running.  The shuffles behind
    the rows are dropped at once; otherwise they fill the disk until the
    driver collects garbage.
    """
    spark = df.sparkSession
    path = new_run_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; a null text reads as empty."""
    values = batch.column(column).cast(pa.binary())
    return [v or b"" for v in values.to_pylist()]


def to_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch with columns in the order of ``schema``."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def free_name(name: str, df: DataFrame) -> str:
    """The name, with underscores before it if a column has it already."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def partitions_for(rows: int, rows_per_partition: int) -> int:
    """Enough partitions that each holds about ``rows_per_partition`` rows."""
    return max(1, -(-rows // rows_per_partition))
