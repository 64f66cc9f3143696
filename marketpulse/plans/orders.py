"""Order-report jobs over the warehouse folder.

The clock of a job (``as_of``) defaults to the UTC midnight after the day
of the newest order, so a run over a given snapshot is reproducible.
Thresholds, days and months are validated before any data is read.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session as ss
from marketpulse.functions.calendar import month_int, seconds_to_date
from marketpulse.operators import backlog, journeys
from marketpulse.operators import orders as od
from marketpulse.sources import sinks
from marketpulse.sources.tables import read_table

REPEAT_REPORT_SCHEMA = (
    "day string, user_id bigint, launcher_return_ratio double, launcher_point_ratio double, create_time bigint"
)
ACTIVITY_REPORT_SCHEMA = (
    "day string, user_id bigint, launcher_active_ratio double, launcher_point_ratio double, create_time bigint"
)

_DECIMAL = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def parse_threshold(value, default: float) -> float:
    """A threshold given as a number or plain decimal text; missing means the default."""
    if value is None or value == "":
        return float(default)
    if isinstance(value, (int, float)):
        return float(value)
    if not _DECIMAL.match(str(value)):
        raise ValueError(f"threshold is not a number: {value!r}")
    return float(value)


def parse_month(value) -> dt.date:
    """First day of a month given as yyyyMM, yyyy-MM, yyyy/MM, a full day, or a date."""
    if isinstance(value, dt.date):
        return value.replace(day=1)
    digits = str(value).replace("-", "").replace("/", "")
    if len(digits) < 6 or not digits[:6].isdigit() or not 1 <= int(digits[4:6]) <= 12:
        raise ValueError(f"month is not numeric: {value!r}")
    return dt.date(int(digits[:4]), int(digits[4:6]), 1)


def orders_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_orders")


def order_clock(spark: SparkSession, root: str) -> dt.datetime:
    """UTC midnight after the day of the newest order."""
    newest = orders_table(spark, root).agg(F.max(seconds_to_date(F.col("order_ctime")))).first()[0]
    return ss.midnight_after(newest)


def _clock(spark, root, as_of) -> dt.datetime:
    return ss.to_utc_datetime(as_of) if as_of is not None else order_clock(spark, root)


def _full_history(spark, root) -> tuple[dt.date, dt.date]:
    """A window whose strict bounds hold every order: the day before the first to the day after the last."""
    row = orders_table(spark, root).agg(
        F.min(seconds_to_date(F.col("order_ctime"))), F.max(seconds_to_date(F.col("order_ctime")))
    ).first()
    return row[0] - dt.timedelta(days=1), row[1] + dt.timedelta(days=1)


def _windowed(spark, root, start, end) -> DataFrame:
    start, end = ss.as_day(start), ss.as_day(end)
    if start is None or end is None:
        first, last = _full_history(spark, root)
        start, end = start or first, end or last
    return od.orders_in_window(orders_table(spark, root), start, end)


# ---------------------------------------------------------------- repeat buyers

def seller_buyer_orders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Order count per (seller, buyer) in the window (whole history by default)."""
    ss.use_utc(spark)
    return od.seller_buyer_orders(_windowed(spark, root, start, end))


def seller_repeat_stats(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Buyers, repeat buyers and their ratio for every seller in the window, no threshold."""
    ss.use_utc(spark)
    return od.seller_repeat_stats(_windowed(spark, root, start, end))


def repeat_buyers_kept(spark: SparkSession, root: str, threshold=None, start=None, end=None, as_of=None):
    """Validated parameters and the kept sellers of the repeat-buyer report."""
    threshold = parse_threshold(threshold, od.REPEAT_THRESHOLD)
    start, end = ss.as_day(start), ss.as_day(end)
    clock = _clock(spark, root, as_of)
    orders = orders_table(spark, root)
    if start is None or end is None:
        lo, hi = od.default_window(clock)
        window = od.orders_between(orders, lo, hi)
    else:
        window = od.orders_in_window(orders, start, end)
    return threshold, clock, od.repeat_buyer_sellers(window, threshold)


def repeat_buyer_report(spark: SparkSession, root: str, threshold=None, start=None, end=None, as_of=None,
                        report_table: str | None = None) -> DataFrame:
    """Sellers whose rounded share of repeat buyers exceeds the threshold, appended to the report table.

    Without both days the window is the 60 days before as_of's date up to
    as_of.  Returns this run's rows.
    """
    ss.use_utc(spark)
    threshold, clock, kept = repeat_buyers_kept(spark, root, threshold, start, end, as_of)
    rows = od.repeat_report_rows(kept, threshold, clock)
    return sinks.stage_and_append(
        spark, rows, REPEAT_REPORT_SCHEMA, ss.new_run_path(spark, "repeat-report"),
        report_table or ss.shared_path(spark, "reports", "repeat_buyers"),
    )


def top_repeat_sellers(spark: SparkSession, root: str, threshold=None, start=None, end=None, as_of=None,
                       k: int = 10) -> DataFrame:
    """The k highest-ratio sellers of the repeat-buyer report, numbered."""
    ss.use_utc(spark)
    threshold, clock, kept = repeat_buyers_kept(spark, root, threshold, start, end, as_of)
    kept = kept.select(F.col("seller_id").alias("user_id"), F.col("ratio").alias("launcher_return_ratio"))
    return od.top_ranked(kept, "launcher_return_ratio", "user_id", descending=True, k=k)


def monthly_repeat_buyer_rates(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-buyer share of every seller for every month of the order history."""
    ss.use_utc(spark)
    return od.monthly_repeat_buyer_rates(orders_table(spark, root)).select(
        "month", "seller_id", "buyers", "repeat_buyers", "ratio"
    )


# --------------------------------------------------------------------- activity

def _month(spark, root, month, as_of) -> dt.date:
    if month is not None and month != "":
        return parse_month(month)
    return _clock(spark, root, as_of).date().replace(day=1)


def month_period_counts(spark: SparkSession, root: str, month=None, as_of=None) -> DataFrame:
    """Per user: orders from the month's first day on and in the month before."""
    ss.use_utc(spark)
    return od.month_period_counts(orders_table(spark, root), _month(spark, root, month, as_of))


def declining_kept(spark, root, month=None, threshold=None, as_of=None):
    threshold = parse_threshold(threshold, od.ACTIVITY_THRESHOLD)
    month_start = parse_month(month) if month is not None and month != "" else None
    clock = _clock(spark, root, as_of)
    month_start = month_start or clock.date().replace(day=1)
    return threshold, clock, od.declining_users(orders_table(spark, root), month_start, threshold)


def activity_decline_report(spark: SparkSession, root: str, month=None, threshold=None, as_of=None,
                            report_table: str | None = None) -> DataFrame:
    """Users whose orders from the month's start over the month before fall below the threshold.

    The month defaults to as_of's month.  Rows are appended to the activity
    report table; this run's rows are returned.
    """
    ss.use_utc(spark)
    threshold, clock, kept = declining_kept(spark, root, month, threshold, as_of)
    rows = od.activity_report_rows(kept, threshold, clock)
    return sinks.stage_and_append(
        spark, rows, ACTIVITY_REPORT_SCHEMA, ss.new_run_path(spark, "activity-report"),
        report_table or ss.shared_path(spark, "reports", "activity"),
    )


def top_declining_users(spark: SparkSession, root: str, month=None, threshold=None, as_of=None,
                        k: int = 10) -> DataFrame:
    """The k users with the lowest activity ratio of the report, numbered."""
    ss.use_utc(spark)
    _, _, kept = declining_kept(spark, root, month, threshold, as_of)
    kept = kept.select("user_id", F.col("ratio").alias("launcher_active_ratio"))
    return od.top_ranked(kept, "launcher_active_ratio", "user_id", descending=False, k=k)


def monthly_activity_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Orders per user and month over the month before, for every active month."""
    ss.use_utc(spark)
    orders = orders_table(spark, root)
    last_month = orders.agg(F.max(month_int("day"))).first()[0]
    return od.monthly_activity_ratios(orders, last_month).select(
        "user_id", "month", "orders", "previous_orders", "ratio"
    )


def order_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of orders per buyer per month."""
    ss.use_utc(spark)
    return od.order_count_quantiles(orders_table(spark, root))


# --------------------------------------------------------------------- calendar

def weekly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per week ending Sunday, labelled Monday~Sunday."""
    ss.use_utc(spark)
    return od.weekly_order_counts(orders_table(spark, root))


def day_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """UTC midnight of each partition day of the orders."""
    ss.use_utc(spark)
    return od.day_epoch_seconds(orders_table(spark, root))


def seller_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, mean and median time from a buyer's first chat about a listing to the order of it."""
    ss.use_utc(spark)
    return journeys.seller_response_time(read_table(spark, root, "topic_actions"), orders_table(spark, root))


def seller_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, sold amount, refunds and cancellations per seller and day."""
    ss.use_utc(spark)
    return od.seller_daily_sales(orders_table(spark, root))


def activity_report_to_database(spark: SparkSession, root: str, url: str, table: str,
                                properties: dict[str, str] | None = None, month=None, threshold=None,
                                as_of=None, num_partitions: int | None = None) -> DataFrame:
    """Append the activity report's rows to a database table from the executors; return the table after.

    Inserts are batched per partition and any failed insert fails the job.
    Nothing in the table is updated or removed, so running twice adds the
    rows twice.  ``num_partitions`` caps the concurrent connections.
    """
    ss.use_utc(spark)
    threshold, clock, kept = declining_kept(spark, root, month, threshold, as_of)
    rows = od.activity_report_rows(kept, threshold, clock)
    staged_path = ss.new_run_path(spark, "activity-jdbc")
    sinks.write_new_parquet(rows, staged_path)
    staged = sinks.read_parquet(spark, staged_path, ACTIVITY_REPORT_SCHEMA)
    sinks.append_jdbc(staged, url, table, properties, num_partitions=num_partitions)
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per day and status, the orders that took the status and those standing in it at the day's end."""
    ss.use_utc(spark)
    found = backlog.order_backlog(read_table(spark, root, "order_changes"), orders_table(spark, root))
    return found.select("day", "status", "entered", "entered_cents", "standing", "standing_cents")
