"""Where orders stand: what entered each status per day, and what stands in it at the day's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.calendar import timestamp_to_date


def order_backlog(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that took each status on a day and those standing in it at the day's end, with their amounts.

    Changes are first reduced to one row per order and day.  An order then adds
    one to the status it ends a day in and takes it back on the day of its
    next change, so the standing orders are running sums over one row per
    status and day, and no order is repeated for the days it waits.
    Copies of a change or of an order count once; an order without a known amount counts 0 cents.
    """
    daily = changes.dropDuplicates(["change_id"]).groupBy("order_id", timestamp_to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "change_id", "status"))["status"].alias("last"), F.collect_set("status").alias("taken"),
    )
    left_on = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    amounts = orders.groupBy("order_id").agg(F.max("amount_cents").alias("cents"))
    known = daily.withColumn("left_on", left_on).join(amounts, "order_id", "left").withColumn("cents", F.coalesce("cents", F.lit(0)))

    def step(day, status, entered, standing):
        return F.struct(F.col(day).alias("day"), status.alias("status"), F.lit(entered).alias("entered"), F.lit(standing).alias("standing"))

    moves = F.concat(
        F.transform("taken", lambda status: step("day", status, 1, 0)),
        F.array(step("day", F.col("last"), 0, 1), step("left_on", F.col("last"), 0, -1)),
    )
    per_day = known.select("cents", F.inline(moves)).where(F.col("day").isNotNull()).groupBy("day", "status").agg(
        *(F.sum(F.col(c)).alias(c) for c in ("entered", "standing")),
        *(F.sum(F.col(c) * F.col("cents")).alias(f"{c}_cents") for c in ("entered", "standing")),
    ).checkpoint()
    # One row per status and day of the calendar.
    first, last = (F.lit(day).cast("date") for day in per_day.agg(F.min("day"), F.max("day")).first())
    grid = per_day.select("status").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("status").orderBy("day")
    filled = grid.join(per_day, ["day", "status"], "left").select(
        "day", "status", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("entered", "entered_cents")),
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("standing", "standing_cents")),
    )
    return filled.where("entered > 0 or standing > 0")
