"""Warehouse tables of the marketplace.

Each table is a Parquet dataset named ``<root>/<table>.parquet``.  Readers
return plain DataFrames; callers select and filter, and Catalyst pushes the
filters and the column list into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "rank_log",        # raw ranking-service lines, value + log_day
    "app_events",      # app tracking events
    "users",           # accounts
    "topics",          # listings
    "topic_actions",   # behaviour on listings
    "user_orders",     # orders
    "order_changes",   # status changes of orders
    "access_log",      # API gateway lines
    "tag_categories",  # keyword dictionary of product categories
    "run_requests",    # report run requests
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table_days(
    spark: SparkSession,
    root: str,
    name: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    day_column: str = "day",
) -> DataFrame:
    """Read a table restricted to a closed range of its day partition.

    Integer ``yyyyMMdd`` partitions are compared with integer literals and
    date partitions with date literals, so the predicate reaches the scan.
    """
    df = read_table(spark, root, name)
    kind = dict(df.dtypes)[day_column]
    def bound(d: dt.date):
        return F.lit(int(d.strftime("%Y%m%d"))) if kind in ("int", "bigint") else F.lit(d)
    if start is not None:
        df = df.where(F.col(day_column) >= bound(start))
    if end is not None:
        df = df.where(F.col(day_column) <= bound(end))
    return df
