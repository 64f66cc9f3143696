"""Jobs over the report run requests: parsing, day lists and launching runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session as ss
from marketpulse.operators import requested as rqd
from marketpulse.operators import requests as rq
from marketpulse.plans import clicks, orders
from marketpulse.sources import sinks
from marketpulse.sources.tables import read_table

def _requests(spark: SparkSession, root: str) -> DataFrame:
    ss.use_utc(spark)
    return read_table(spark, root, "run_requests")


def normalized_request_days(spark: SparkSession, root: str) -> DataFrame:
    """Start and end days of every request as dates (null when they do not parse)."""
    return rq.normalized_request_days(_requests(spark, root))


def request_day_spines(spark: SparkSession, root: str) -> DataFrame:
    """Every day of each request's range."""
    return rq.request_day_spines(_requests(spark, root))


def trailing_days(spark: SparkSession, root: str, n: int = 7, include_anchor: bool = True) -> DataFrame:
    """The n days ending at each request's end day, newest first."""
    return rq.trailing_days(_requests(spark, root), n, include_anchor)


def shifted_days(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Each request's start day moved back and forward by n days."""
    return rq.shifted_days(_requests(spark, root), n)


def month_starts(spark: SparkSession, root: str) -> DataFrame:
    """First day of each request's month and of the month before."""
    return rq.month_starts(_requests(spark, root))


def numeric_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The lenient digit check of each given threshold."""
    return rq.numeric_thresholds(_requests(spark, root))


def report_run_plan(spark: SparkSession, root: str, launch: bool = True) -> DataFrame:
    """Resolve every request into validated run parameters and run the report of each valid one.

    Invalid requests are rejected before any report starts.  Without
    ``launch`` only the parameters are worked out.
    """
    plan = rq.report_run_plan(_requests(spark, root))
    if launch:
        requested_reports(spark, root)
    return plan


def requested_reports(spark: SparkSession, root: str, report_tables: str | None = None) -> DataFrame:
    """Run the report of every valid request as of the time it was made, and return all their rows.

    All requests share one plan, so the tables are read as often for a
    thousand requests as for one.  The rows are also appended to the
    table of their report, ``click_rate``, ``repeat_buyers`` or ``activity``
    under ``report_tables``.
    """
    runs = rqd.due_runs(_requests(spark, root)).checkpoint()
    sold = orders.orders_table(spark, root)
    parts = [rqd.repeat_buyers(runs, sold), rqd.declining_users(runs, sold)]
    days = runs.where("job = 'click_rate'").agg(F.min("start_day"), F.max("end_day")).first()
    if days[0] is not None:
        report = clicks.click_report(spark, root, *days, as_of=ss.midnight_after(days[1]))
        parts.append(rqd.click_rates(runs, report))
    rows = reduce(DataFrame.union, parts)
    rows = sinks.staged(spark, rows, ss.new_run_path(spark, "requested-reports")).select(*rqd.COLUMNS)
    _append_reports(spark, rows, report_tables or ss.shared_path(spark, "reports"))
    return rows


def _append_reports(spark: SparkSession, rows: DataFrame, tables: str) -> None:
    """Append each report's rows to its own table, in that table's columns."""
    clicks.append_click_rates(spark, rows.where("job = 'click_rate'").select(
        "day", F.col("subject").alias("user_create_type"), F.col("ratio").alias("launcher_click_ratio"), "create_time"
    ), f"{tables}/click_rate")
    for job, table, ratio in (("return_ratio", "repeat_buyers", "launcher_return_ratio"), ("active_ratio", "activity", "launcher_active_ratio")):
        sinks.append_parquet(rows.where(F.col("job") == job).select(
            "day", F.col("subject").cast("long").alias("user_id"), F.col("ratio").alias(ratio), F.col("threshold").alias("launcher_point_ratio"), "create_time"
        ), f"{tables}/{table}")
