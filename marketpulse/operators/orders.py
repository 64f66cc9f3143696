"""Order reports: repeat buyers per seller and month-over-month activity.

Both reports are single aggregations over one scan of the orders: the
per-pair counts feed a second ``groupBy`` with ``count_if``, where the
original job self-joined three derived tables.  Map-side partial
aggregation keeps a hot seller or buyer from ever reaching one task as raw
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.calendar import (
    day_int_to_date,
    is_monday,
    is_sunday,
    lit_midnight_seconds,
    midnight_seconds,
    month_int,
    next_month_int,
    seconds_to_date,
    week_ending_sunday,
    week_label,
)
from marketpulse.functions.ratios import ratio4

REPEAT_THRESHOLD = 0.7     # default share of repeat buyers above which a seller is reported
ACTIVITY_THRESHOLD = 0.2   # default activity ratio below which a user is reported
DEFAULT_WINDOW_DAYS = 60   # default order window of the repeat-buyer report


def _day_int(d: dt.date) -> int:
    return int(d.strftime("%Y%m%d"))


# ----------------------------------------------------------------- windows

def orders_between(orders: DataFrame, lo_seconds: int, hi_seconds: int) -> DataFrame:
    """Orders with lo < order_ctime < hi (epoch seconds, both bounds strict)."""
    return orders.where((F.col("order_ctime") > F.lit(int(lo_seconds))) & (F.col("order_ctime") < F.lit(int(hi_seconds))))


def orders_in_window(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Orders strictly between UTC midnight of start and UTC midnight of end."""
    return orders_between(orders, lit_midnight_seconds(start), lit_midnight_seconds(end))


def default_window(as_of: dt.datetime, days: int = DEFAULT_WINDOW_DAYS) -> tuple[int, int]:
    """Midnight ``days`` days before as_of's date, up to as_of itself (epoch seconds)."""
    lo = lit_midnight_seconds(as_of.date() - dt.timedelta(days=days))
    return lo, int(as_of.timestamp())


# ------------------------------------------------------------ repeat buyers

def seller_buyer_orders(orders: DataFrame) -> DataFrame:
    """Order rows per (seller, buyer); a null buyer is its own pair value, repeats count."""
    return orders.groupBy(
        F.col("topic_user_id").alias("seller_id"), F.col("user_id").alias("buyer_id")
    ).agg(F.count(F.lit(1)).alias("orders"))


def seller_repeat_stats(orders: DataFrame) -> DataFrame:
    """Per non-null seller: buyers, buyers with more than one order, and their rounded ratio."""
    pairs = seller_buyer_orders(orders.where(F.col("topic_user_id").isNotNull()))
    stats = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeat_buyers"),
    )
    return stats.withColumn("ratio", ratio4(F.col("repeat_buyers"), F.col("buyers")))


def repeat_buyer_sellers(orders: DataFrame, threshold: float = REPEAT_THRESHOLD) -> DataFrame:
    """Sellers with at least two repeat buyers and a rounded share strictly above threshold."""
    stats = seller_repeat_stats(orders)
    return stats.where((F.col("repeat_buyers") > 1) & (F.col("ratio") > F.lit(float(threshold))))


def repeat_report_rows(kept: DataFrame, threshold: float, as_of: dt.datetime) -> DataFrame:
    return kept.select(
        F.lit(as_of.strftime("%Y%m%d")).alias("day"),
        F.col("seller_id").alias("user_id"),
        F.col("ratio").alias("launcher_return_ratio"),
        F.lit(float(threshold)).alias("launcher_point_ratio"),
        F.lit(int(as_of.timestamp())).cast("long").alias("create_time"),
    )


def monthly_repeat_buyer_rates(orders: DataFrame) -> DataFrame:
    """Repeat-buyer share of every seller in every calendar month (UTC), no threshold.

    A month's window is strictly between the midnights that open it and the
    next month, so an order at exactly a month's first midnight belongs to
    no month.
    """
    d = seconds_to_date(F.col("order_ctime"))
    first = F.trunc(d, "month")
    on_boundary = F.col("order_ctime") == midnight_seconds(first)
    rows = orders.where(F.col("topic_user_id").isNotNull()).select(
        (F.year(d) * 100 + F.month(d)).cast("int").alias("month"),
        F.col("topic_user_id").alias("seller_id"),
        F.col("user_id").alias("buyer_id"),
        on_boundary.alias("on_boundary"),
    ).where(~F.col("on_boundary"))
    pairs = rows.groupBy("month", "seller_id", "buyer_id").agg(F.count(F.lit(1)).alias("orders"))
    stats = pairs.groupBy("month", "seller_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers")
    )
    return stats.withColumn("ratio", ratio4(F.col("repeat_buyers"), F.col("buyers")))


# ---------------------------------------------------------------- activity

def month_bounds(month_start: dt.date) -> tuple[int, int]:
    """(P, F): first day of the month before and of the month, as yyyyMMdd integers."""
    prev = (month_start.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    return _day_int(prev), _day_int(month_start.replace(day=1))


def month_period_counts(orders: DataFrame, month_start: dt.date) -> DataFrame:
    """Per user (null included): rows with day >= F and rows with P <= day < F.

    Only rows with day >= P are read; the predicate reaches the scan.
    """
    p, f = month_bounds(month_start)
    recent = orders.where(F.col("day") >= F.lit(p))
    return recent.groupBy("user_id").agg(
        F.count_if(F.col("day") >= F.lit(f)).alias("current_orders"),
        F.count_if(F.col("day") < F.lit(f)).alias("previous_orders"),
    )


def declining_users(orders: DataFrame, month_start: dt.date, threshold: float = ACTIVITY_THRESHOLD) -> DataFrame:
    """Users ordering in both periods whose rounded current/previous ratio is below threshold."""
    counts = month_period_counts(orders, month_start)
    return (
        counts.where(F.col("user_id").isNotNull() & (F.col("current_orders") > 0) & (F.col("previous_orders") > 0))
        .withColumn("ratio", ratio4(F.col("current_orders"), F.col("previous_orders")))
        .where(F.col("ratio") < F.lit(float(threshold)))
    )


def activity_report_rows(kept: DataFrame, threshold: float, as_of: dt.datetime) -> DataFrame:
    return kept.select(
        F.lit(as_of.strftime("%Y%m%d")).alias("day"),
        "user_id",
        F.col("ratio").alias("launcher_active_ratio"),
        F.lit(float(threshold)).alias("launcher_point_ratio"),
        F.lit(int(as_of.timestamp())).cast("long").alias("create_time"),
    )


def monthly_activity_ratios(orders: DataFrame, last_month: int) -> DataFrame:
    """Orders per user and month over the month before, for every month with activity.

    Each (user, month) count is emitted for its own month and, as the
    "previous" count, for the following month (when that is not after
    ``last_month``), then summed per (user, month): no self-join.
    """
    per_month = (
        orders.where(F.col("user_id").isNotNull())
        .select("user_id", month_int("day").alias("month"))
        .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n"))
    )
    nxt = next_month_int("month")
    both = per_month.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.col("month").alias("month"), F.col("n").alias("orders"), F.lit(0).cast("long").alias("previous_orders")),
                F.when(
                    nxt <= F.lit(int(last_month)),
                    F.struct(nxt.alias("month"), F.lit(0).cast("long").alias("orders"), F.col("n").alias("previous_orders")),
                ),
            )
        ).alias("r"),
    ).where(F.col("r").isNotNull()).select("user_id", "r.*")
    summed = both.groupBy("user_id", "month").agg(
        F.sum("orders").alias("orders"), F.sum("previous_orders").alias("previous_orders")
    )
    return summed.withColumn("ratio", ratio4(F.col("orders"), F.col("previous_orders")))


def order_count_quantiles(orders: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of orders per buyer for each month, with the exact buyer count.

    ``percentile_approx`` with accuracy 10000 keeps the rank error under
    0.01% of the buyers, far inside the 1% allowed.
    """
    per_buyer = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy(month_int("day").alias("month"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_month = per_buyer.groupBy("month").agg(
        F.percentile_approx("n", list(probabilities), accuracy).alias("q"),
        F.count(F.lit(1)).alias("buyers"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return per_month.select(
        "month",
        F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))),
        "buyers",
    ).select("month", "p", F.col("value").cast("long").alias("value"), "buyers")


# ----------------------------------------------------------------- ranking

def top_ranked(kept: DataFrame, ratio_col: str, id_col: str, descending: bool, k: int = 10) -> DataFrame:
    """First k rows by ratio (numerically) then id, numbered from 1.

    ``orderBy().limit()`` plans as a top-k per partition; the numbering
    window then runs over at most k rows.
    """
    order = [F.desc(ratio_col) if descending else F.asc(ratio_col), F.asc(id_col)]
    top = kept.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), id_col, ratio_col)


# ------------------------------------------------------------------ calendar

def weekly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per week ending Sunday, with the Sunday and Monday counts."""
    d = day_int_to_date("day")
    rows = orders.select(d.alias("d")).where(F.col("d").isNotNull())
    per_day = rows.groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_day.groupBy(week_label(week_ending_sunday("d")).alias("week_label"))
        .agg(
            F.sum("n").alias("orders"),
            F.sum(F.when(is_sunday("d"), F.col("n")).otherwise(0)).alias("sunday_orders"),
            F.sum(F.when(is_monday("d"), F.col("n")).otherwise(0)).alias("monday_orders"),
        )
    )


def day_epoch_seconds(orders: DataFrame) -> DataFrame:
    """UTC midnight of each distinct partition day, in seconds and milliseconds."""
    days = orders.select("day").distinct()
    s = midnight_seconds(day_int_to_date("day"))
    return days.select("day", s.alias("midnight_s"), (s * 1000).alias("midnight_ms"))


# Order states whose amount counts as sold.
SOLD_STATES = ("paid", "shipped", "finished")


def seller_daily_sales(orders: DataFrame) -> DataFrame:
    """Per seller and day partition: orders, sold orders and their amount, refunded and cancelled orders.

    Copies of an order count once: orders are reduced to one row per
    ``order_id`` first (a shuffle on a unique key, so no hot spot), then
    summed per (seller, day) with map-side partial aggregation.
    """
    one = orders.where(F.col("topic_user_id").isNotNull()).dropDuplicates(["order_id"])
    sold = F.col("status").isin(list(SOLD_STATES))
    return one.groupBy(F.col("topic_user_id").alias("seller_id"), "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(sold).alias("sold_orders"),
        F.coalesce(F.sum(F.when(sold, F.col("amount_cents"))), F.lit(0)).cast("long").alias("sold_cents"),
        F.count_if(F.col("status") == "refunded").alias("refunded_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
    )
