"""What users do over time: visits, returns after registration, orders after a recommendation or a chat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.calendar import SECONDS_PER_DAY, seconds_to_date, timestamp_to_date
from marketpulse.functions.ratios import ratio4

VIEW_EVENTS = ("ViewTopic", "commodityDetail")
VISIT_GAP = 1800  # seconds without an event after which a visit is over


def app_visits(events: DataFrame, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """Cut each visitor's events into visits: a new one starts more than ``gap_seconds`` after the event before.

    Rows equal in all columns count once.
    """
    return joined_visits(visit_parts(events, gap_seconds), "distinct_id", gap_seconds=gap_seconds)


def visit_parts(events: DataFrame, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """Events summed up per visitor, day and stretch of ``gap_seconds`` on the clock.

    Events in the same stretch always belong to one visit.  With partial
    aggregation and only these few rows per visitor to be put in order later,
    a visitor with a third of all events burdens no task.
    """
    stretch = F.floor(F.unix_micros("time") / F.lit(gap_seconds * 1_000_000)).alias("stretch")
    return events.distinct().groupBy("distinct_id", timestamp_to_date("time").alias("day"), stretch).agg(
        F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event").isin(*VIEW_EVENTS)).alias("topic_views"), F.bool_or(F.col("event") == "PayOrder").alias("paid"),
    ).drop("stretch")


def joined_visits(parts: DataFrame, *keys: str, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """Parts of visits with equal ``keys`` and at most ``gap_seconds`` between them as one."""
    by_time = Window.partitionBy(*keys).orderBy("visit_start")
    wait = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(by_time))
    starts = parts.withColumn("starts", F.coalesce(wait > gap_seconds * 1_000_000, F.lit(True)))
    numbered = starts.withColumn("visit", F.count_if("starts").over(by_time))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"),
        F.sum("topic_views").alias("topic_views"), F.bool_or("paid").alias("paid"),
    ).drop("visit")


def new_user_retention(users: DataFrame, events: DataFrame, horizons: Sequence[int] = (1, 5, 7, 30)) -> DataFrame:
    """Share of each day's new accounts that have an event exactly N days later, for each N of ``horizons``.

    Accounts are spread over the days on which they could return and met with
    the distinct days of every user, so repeated and hot users count once a day.
    Days beyond the first or last event day give no row.
    """
    active = events.select("distinct_id", timestamp_to_date("time").alias("returned_on")).distinct()
    bounds = active.agg(F.min("returned_on"), F.max("returned_on")).first()
    accounts = users.where(F.col("user_ctime").isNotNull()).select("user_id", seconds_to_date(F.col("user_ctime")).alias("day")).distinct()
    due = accounts.select(
        F.col("user_id").cast("string").alias("distinct_id"), "day", F.explode(F.array(*(F.lit(int(n)) for n in horizons))).alias("horizon"),
    ).withColumn("returned_on", F.date_add("day", F.col("horizon"))).where(F.col("returned_on").between(F.lit(bounds[0]), F.lit(bounds[1])))
    met = due.join(active.withColumn("seen", F.lit(True)), ["distinct_id", "returned_on"], "left")
    counts = met.groupBy("day", "horizon").agg(F.count(F.lit(1)).alias("users"), F.count_if("seen").alias("returned"))
    return counts.withColumn("rate", ratio4(F.col("returned"), F.col("users")))


def recommended_orders(exposures: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per log day, the exposures and the orders that follow them: each order goes to the latest one before it.

    An order counts for an exposure of its buyer and listing at the same
    second or up to ``days`` days before.  Both sides are laid in one order of
    time per user and listing, where the last exposure so far is carried on:
    no pairs are formed, and a hot user is spread over the listings.
    User 0 stands for unknown users and matches nothing; copies of an order count once.
    """
    keys = ["user_id", "topic_id"]
    shown = exposures.where("user_id != 0").select(*keys, F.col("request_time").alias("time"), "log_day").distinct()
    bought = orders.where("user_id is not null and user_id != 0").dropDuplicates(["order_id"])
    union = shown.unionByName(bought.select(*keys, F.col("order_ctime").alias("time"), "order_id", "amount_cents"), allowMissingColumns=True)
    # At the same second the exposure comes first.
    so_far = Window.partitionBy(*keys).orderBy("time", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exposure = F.when(F.col("order_id").isNull(), F.struct("time", "log_day"))
    credited = union.withColumn("shown", F.last(exposure, ignorenulls=True).over(so_far)).where(
        F.col("order_id").isNotNull() & (F.col("shown.time") >= F.col("time") - days * SECONDS_PER_DAY)
    )
    sold = credited.groupBy(F.col("shown.log_day").alias("log_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("amount_cents").alias("amount_cents"),
    )
    per_day = exposures.groupBy("log_day").agg(F.count(F.lit(1)).alias("exposures"))
    return per_day.join(sold, "log_day", "left").select(
        "log_day", "exposures", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "buyers", "amount_cents"))
    )


def grouped_medians(values: DataFrame, group: str, value: str, bin_width: int = 3600) -> DataFrame:
    """Count, mean and exact median of a non-null integer column per group, as ``n``, ``mean`` and ``median``.

    Values are counted in bins first.  Running counts of the bins tell which
    one or two bins hold the middle, and only their values are ranked, so the
    largest group is never sorted as a whole.
    """
    values = values.select(F.col(group).alias("group"), F.col(value).alias("value"), F.floor(F.col(value) / bin_width).alias("bin"))
    counted = values.groupBy("group", "bin", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    whole = Window.partitionBy("group")
    upto = whole.orderBy("bin")
    bins = counted.groupBy("group", "bin").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("sum"))
    bins = bins.select(
        "group", "bin", F.sum("n").over(whole).alias("total"), F.sum("sum").over(whole).alias("sum"), (F.sum("n").over(upto) - F.col("n")).alias("before"), "n",
    )
    # Places of the middle value or values, from 1.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = bins.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).select("group", "bin", "total", "sum", "before")
    in_bin = Window.partitionBy("group", "bin").orderBy("value")
    ranked = counted.join(middle, ["group", "bin"]).withColumn("upto", F.col("before") + F.sum("n").over(in_bin))

    def holds(place):
        return (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)

    return ranked.groupBy("group", "total", "sum").agg(
        ((F.max(F.when(holds(low), F.col("value"))) + F.max(F.when(holds(high), F.col("value")))) / 2).alias("median")
    ).select(F.col("group").alias(group), F.col("total").alias("n"), (F.col("sum") / F.col("total")).alias("mean"), "median")


def seller_response_time(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, the time from a buyer's first chat about a listing to that buyer's next order of it."""
    chats = actions.where((F.col("action_type") == "chat") & F.col("topic_id").isNotNull())
    first_chats = chats.groupBy("user_id", "topic_id").agg(F.min(F.floor(F.unix_micros("action_time") / 1_000_000)).alias("chat"))
    after = orders.join(first_chats, ["user_id", "topic_id"]).where(F.col("order_ctime") >= F.col("chat"))
    first = after.groupBy("user_id", "topic_id").agg(
        F.min(F.struct("order_ctime", "order_id", F.col("topic_user_id").alias("seller_id"), (F.col("order_ctime") - F.col("chat")).alias("wait"))).alias("o")
    )
    waits = grouped_medians(first.select("o.seller_id", "o.wait"), "seller_id", "wait")
    return waits.select("seller_id", F.col("n").alias("orders"), F.col("mean").alias("mean_seconds"), F.col("median").alias("median_seconds"))
