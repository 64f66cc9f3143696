"""Raw log folders: one folder of text files per day, named yyyy-MM-dd.

The folder day is taken from each file's path (``_metadata.file_path``),
so lines filed under a day keep that day even when their own timestamp
says otherwise.  Only the folders of the requested days are listed and
read.  Compressed files are read through Hadoop codecs; LZO logs need the
codec class named in ``codecs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.sources.paths import path_exists

# Hadoop codec of lzop-compressed logs shipped with Spark's airlift compression library.
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"


def day_folders(root: str, start: dt.date, end: dt.date) -> list[str]:
    """``<root>/<yyyy-MM-dd>`` for every day of [start, end] (parameter-sized list)."""
    days = (end - start).days + 1
    return [f"{root.rstrip('/')}/{(start + dt.timedelta(days=i)).isoformat()}" for i in range(max(days, 0))]


def read_daily_logs(
    spark: SparkSession, root: str, start: dt.date, end: dt.date, codecs: str | None = None
) -> DataFrame:
    """Lines of the day folders in [start, end] as ``(value, log_day)``; missing folders are skipped."""
    reader = spark.read.option("ignoreMissingFiles", "true")
    if codecs:
        reader = reader.option("io.compression.codecs", codecs)
    folders = day_folders(root, start, end)
    if not folders:
        return spark.createDataFrame([], "value string, log_day date")
    existing = [f for f in folders if path_exists(spark, f)]
    if not existing:
        return spark.createDataFrame([], "value string, log_day date")
    lines = reader.text(existing)
    folder_day = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return lines.select("value", F.to_date(folder_day).alias("log_day"))


def write_daily_logs(lines: DataFrame, root: str, compression: str | None = None) -> None:
    """Write ``(value, log_day)`` rows as text into day folders (for loading and tests)."""
    days = [r[0] for r in lines.select("log_day").distinct().collect()]
    for day in days:
        writer = lines.where(F.col("log_day") == F.lit(day)).select("value").write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        writer.text(f"{root.rstrip('/')}/{day.isoformat()}")
