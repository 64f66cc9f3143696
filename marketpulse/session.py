"""Session settings and shared work folders.

Jobs write intermediate tables, report tables and streaming checkpoints
under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
library never invents a machine-local folder: if no checkpoint folder is
configured it stops and says so.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution coalesces
# small shuffles, splits skewed join partitions, right-sizes rebalanced
# writes and re-plans joins on measured sizes.  Shuffle partitions start
# high and are coalesced to the advisory size, so one setting serves a
# small day and a large backfill.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

PACKAGE_FOLDER = "marketpulse"


def use_utc(spark: SparkSession) -> None:
    """All marketplace times are UTC; text layouts of timestamps follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint dir>/marketpulse``."""
    return "/".join([checkpoint_root(spark), PACKAGE_FOLDER, *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return shared_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def midnight_after(day: dt.date) -> dt.datetime:
    """UTC midnight that ends ``day``: the clock of a run made once the day's data landed."""
    nxt = day + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


def to_utc_datetime(value) -> dt.datetime:
    """Accept a datetime (naive means UTC), a date, epoch seconds, or ISO / day text."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(value, tz=dt.timezone.utc)
    if isinstance(value, str):
        try:
            return to_utc_datetime(dt.datetime.fromisoformat(value))
        except ValueError:
            return to_utc_datetime(as_day(value))
    raise TypeError(f"cannot read {value!r} as a point in time")


def as_day(value) -> dt.date | None:
    """A day given as a date, a datetime, or text in yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).replace("-", "").replace("/", "")
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"not a day: {value!r}")
    return dt.datetime.strptime(text, "%Y%m%d").date()
