"""Tables in the shared work folder."""

import time

from pyspark.sql import functions as F

from marketpulse.llm.batches import DROP_SHUFFLES, saved


def test_saved_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before, setting = shuffle_files(), spark.conf.get(DROP_SHUFFLES)
    counts = saved(spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count(), "counts")
    until = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert counts.count() == 100 and spark.conf.get(DROP_SHUFFLES) == setting
