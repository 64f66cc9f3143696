"""Reports of many requests at once: every request's rows come from one shared plan.

Requests with the same days, window or month share their counts, and each
table is read a fixed number of times however many requests there are.
All functions take ``runs`` as made by :func:`due_runs` and return one row per
request and report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.calendar import SECONDS_PER_DAY, midnight_seconds
from marketpulse.functions.ratios import ratio4
from marketpulse.operators import requests as rq

COLUMNS = ("request_id", "job", "day", "subject", "ratio", "threshold", "create_time")


def due_runs(requests: DataFrame) -> DataFrame:
    """Valid requests with their parameters, their clock in epoch seconds and the open order window (after, before)."""
    own_days = ~(rq.is_missing("startday") | rq.is_missing("endday"))
    given = requests.select("request_id", F.unix_timestamp("requested_at").alias("create_time"), own_days.alias("own_days"))
    runs = rq.report_run_plan(requests).where("valid").join(given, "request_id")
    before = F.when(F.col("own_days"), midnight_seconds("end_day")).otherwise(F.col("create_time"))
    return runs.withColumn("after", midnight_seconds("start_day")).withColumn("before", before)


def _rows(found: DataFrame, day, subject) -> DataFrame:
    return found.select("request_id", "job", day.alias("day"), subject.cast("string").alias("subject"), "ratio", "threshold", "create_time")


def _clock_day():
    return F.date_format(F.timestamp_seconds("create_time"), "yyyyMMdd")


def click_rates(runs: DataFrame, report: DataFrame) -> DataFrame:
    """Rows of a click-rate report that covers all requested days, given to each request that asks for their day."""
    asked = runs.where("job = 'click_rate'").withColumn("day", F.explode(F.sequence("start_day", "end_day").cast("array<string>")))
    rates = report.select("day", F.col("user_create_type").alias("subject"), F.col("launcher_click_ratio").alias("ratio"))
    return _rows(asked.join(rates, "day"), F.col("day"), F.col("subject"))


def repeat_buyers(runs: DataFrame, orders: DataFrame) -> DataFrame:
    """Sellers that each request's own window and threshold report as having many repeat buyers.

    Orders are counted once per day, seller and buyer, and each distinct
    window adds up the days that lie wholly inside it.  Only on a window's first and last
    day are single orders compared with its bounds.
    """
    asked = runs.where("job = 'return_ratio'")
    after, before = F.col("after"), F.col("before")
    opens = F.col("date") * SECONDS_PER_DAY
    days = asked.where(after < before).select("after", "before").distinct().withColumn(
        "date", F.explode(F.sequence(F.floor(after / SECONDS_PER_DAY), F.floor(before / SECONDS_PER_DAY)))
    ).withColumn("whole", (opens > after) & (opens + SECONDS_PER_DAY <= before))
    sold = orders.where(F.col("topic_user_id").isNotNull()).select(
        F.col("topic_user_id").alias("seller"), F.col("user_id").alias("buyer"), "order_ctime", F.floor(F.col("order_ctime") / SECONDS_PER_DAY).alias("date"),
    )
    per_day = sold.groupBy("date", "seller", "buyer").agg(F.count(F.lit(1)).alias("orders"))
    inside = per_day.join(days.where("whole"), "date").select("after", "before", "seller", "buyer", "orders")
    edges = sold.join(days.where("not whole"), "date").where((F.col("order_ctime") > after) & (F.col("order_ctime") < before))
    pairs = inside.union(edges.select("after", "before", "seller", "buyer", F.lit(1).cast("long"))).groupBy("after", "before", "seller", "buyer").agg(
        F.sum("orders").alias("orders")
    )
    stats = pairs.groupBy("after", "before", "seller").agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
    rated = stats.where("repeat_buyers > 1").withColumn("ratio", ratio4(F.col("repeat_buyers"), F.col("buyers")))
    return _rows(asked.join(rated, ["after", "before"]).where("ratio > threshold"), _clock_day(), F.col("seller"))


def declining_users(runs: DataFrame, orders: DataFrame) -> DataFrame:
    """Users whose orders fell below each request's threshold since its month began, against the month before.

    Orders are counted once per user and month; each distinct requested month
    adds up the months from it on.
    """
    asked = runs.where("job = 'active_ratio'").withColumn("month", (F.year("month_start") * 12 + F.month("month_start")).cast("long"))
    of_day = (F.floor(F.col("day") / 10000) * 12 + F.floor(F.col("day") / 100) % 100).alias("counted")
    per_month = orders.where(F.col("user_id").isNotNull()).groupBy("user_id", of_day).agg(F.count(F.lit(1)).alias("orders"))
    last = orders.agg(F.max(of_day)).first()[0] or 0
    months = asked.select("month").distinct().where(F.col("month") - 1 <= last).withColumn(
        "counted", F.explode(F.sequence(F.col("month") - 1, F.lit(last).cast("long")))
    )
    current = F.col("counted") >= F.col("month")
    counts = per_month.join(months, "counted").groupBy("month", "user_id").agg(
        F.sum(F.when(current, F.col("orders"))).alias("current"), F.sum(F.when(~current, F.col("orders"))).alias("previous")
    )
    rated = counts.where("current > 0 and previous > 0").withColumn("ratio", ratio4(F.col("current"), F.col("previous")))
    return _rows(asked.join(rated, "month").where("ratio < threshold"), _clock_day(), F.col("user_id"))
