"""Report run requests: parsing, validation and day lists.

Requests arrive as text (days compact, dashed or slashed; months; decimal
thresholds).  Everything here is a column expression over the request
table, so a backlog of any size is resolved in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.calendar import (
    compact,
    dashed,
    is_digits,
    is_plain_decimal,
    parse_day,
    parse_month_start,
    timestamp_to_date,
)

# Defaults of the report parameters when a request leaves them out.
DEFAULT_THRESHOLDS = {"return_ratio": 0.7, "active_ratio": 0.2}
RETURN_WINDOW_DAYS = 60


def normalized_request_days(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", parse_day("startday").alias("start_day"), parse_day("endday").alias("end_day")
    )


def request_day_spines(requests: DataFrame) -> DataFrame:
    """One row per day from start to end, both included; nothing for reversed or unparsed ranges."""
    days = normalized_request_days(requests)
    ok = days.where(F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
    spine = ok.select(
        "request_id",
        F.explode(F.when(F.col("start_day") <= F.col("end_day"), F.sequence("start_day", "end_day"))).alias("day"),
    )
    return spine.select("request_id", "day", compact("day").alias("day_text"))


def trailing_days(requests: DataFrame, n: int = 7, include_anchor: bool = True) -> DataFrame:
    """The n days ending at the request's end day (or the day before it), newest first.

    ``position`` runs from 1 to n; n of 0 or less gives no rows.
    """
    rows = requests.select("request_id", parse_day("endday").alias("anchor")).where(F.col("anchor").isNotNull())
    if n <= 0:
        return rows.where(F.lit(False)).select(
            "request_id", F.lit(0).alias("position"), F.col("anchor").alias("day")
        )
    first = 0 if include_anchor else 1
    offsets = F.sequence(F.lit(first), F.lit(first + n - 1))
    return rows.select("request_id", "anchor", F.posexplode(offsets).alias("pos", "offset")).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.date_sub("anchor", F.col("offset")).alias("day"),
    )


def shifted_days(requests: DataFrame, n: int = 7) -> DataFrame:
    """The start day moved back and forward by n days, as dashed text."""
    start = parse_day("startday")
    return requests.select(
        "request_id",
        dashed(F.date_sub(start, n)).alias("before"),
        dashed(F.date_add(start, n)).alias("after"),
    )


def month_starts(requests: DataFrame) -> DataFrame:
    """First day of the request's month and of the month before, as compact text."""
    first = parse_month_start("month")
    return requests.where(F.col("month").isNotNull()).select(
        "request_id",
        compact(first).alias("this_month"),
        compact(F.add_months(first, -1)).alias("last_month"),
    )


def numeric_thresholds(requests: DataFrame) -> DataFrame:
    """Lenient digit check of each given threshold."""
    return requests.where(F.col("threshold").isNotNull()).select(
        "request_id", "threshold", is_digits("threshold").alias("is_digits")
    )


def is_missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def report_run_plan(requests: DataFrame) -> DataFrame:
    """Resolve each request into validated run parameters.

    * ``click_rate``: no days means the day before the request's UTC date;
      otherwise both days must parse and start <= end.
    * ``return_ratio``: threshold defaults to 0.7; missing either day means
      the 60 days before the request date up to the request date;
      otherwise both must parse.
    * ``active_ratio``: threshold defaults to 0.2; the month defaults to
      the request date's month and must parse when given.

    A given day or month that a job uses must parse, and a given threshold
    must be a plain decimal; values that the job does not use are ignored.
    An invalid request has all parameter columns null; columns a job does
    not use are null.
    """
    r = timestamp_to_date("requested_at")
    start, end = parse_day("startday"), parse_day("endday")
    start_missing, end_missing = is_missing("startday"), is_missing("endday")
    start_bad = ~start_missing & start.isNull()
    end_bad = ~end_missing & end.isNull()
    thr_missing = is_missing("threshold")
    thr_ok = thr_missing | is_plain_decimal("threshold")
    month_missing = is_missing("month")
    month_first = parse_month_start("month")
    job = F.col("job")

    click_default = start_missing & end_missing
    click_valid = click_default | (start.isNotNull() & end.isNotNull() & (start <= end))
    return_default = start_missing | end_missing

    valid = (
        F.when(job == "click_rate", click_valid)
        .when(job == "return_ratio", ~start_bad & ~end_bad & thr_ok)
        .when(job == "active_ratio", thr_ok & (month_missing | month_first.isNotNull()))
        .otherwise(F.lit(False))
    )
    threshold = F.when(thr_missing, F.lit(None).cast("double")).otherwise(F.col("threshold").try_cast("double"))
    start_day = (
        F.when(job == "click_rate", F.when(click_default, F.date_sub(r, 1)).otherwise(start))
        .when(job == "return_ratio", F.when(return_default, F.date_sub(r, RETURN_WINDOW_DAYS)).otherwise(start))
    )
    end_day = (
        F.when(job == "click_rate", F.when(click_default, F.date_sub(r, 1)).otherwise(end))
        .when(job == "return_ratio", F.when(return_default, r).otherwise(end))
    )
    month_start = F.when(job == "active_ratio", F.coalesce(month_first, F.trunc(r, "month")))
    thr = (
        F.when(job == "return_ratio", F.coalesce(threshold, F.lit(DEFAULT_THRESHOLDS["return_ratio"])))
        .when(job == "active_ratio", F.coalesce(threshold, F.lit(DEFAULT_THRESHOLDS["active_ratio"])))
    )
    v = F.col("valid")
    return requests.select("request_id", "job", F.coalesce(valid, F.lit(False)).alias("valid"), start_day.alias("s"), end_day.alias("e"),
                           month_start.alias("m"), thr.alias("t")).select(
        "request_id",
        "job",
        "valid",
        F.when(v, F.col("s")).alias("start_day"),
        F.when(v, F.col("e")).alias("end_day"),
        F.when(v, F.col("m")).alias("month_start"),
        F.when(v, F.col("t")).cast("double").alias("threshold"),
    )
