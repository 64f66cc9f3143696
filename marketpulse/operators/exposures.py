"""From ranking-log lines to exposures.

An *exposure* is one recommended topic shown to one user: ``(log_day,
user_id, topic_id, request_time)``.  Lines are parsed with native column
expressions only, and each line is parsed once: the same parsed relation
feeds the exposures, the quarantine of failing lines and the daily
summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import logparse as lp
from marketpulse.functions.calendar import SECONDS_PER_DAY, midnight_seconds

EXPOSURE_COLUMNS = ("log_day", "user_id", "topic_id", "request_time")

# Reasons a marked line yields no exposure, in the order they are checked.
QUARANTINE_REASONS = (
    "no_time", "no_payload", "bad_json", "no_form", "no_topics", "bad_user", "out_of_day", "empty",
)


def in_day_range(lines: DataFrame, start: dt.date | None, end: dt.date | None, column: str = "log_day") -> DataFrame:
    if start is not None:
        lines = lines.where(F.col(column) >= F.lit(start))
    if end is not None:
        lines = lines.where(F.col(column) <= F.lit(end))
    return lines


def marker_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry the recommendation-detail marker, repeats kept."""
    return lines.where(lp.has_marker("value")).select("value", "log_day")


def log_line_fields(lines: DataFrame) -> DataFrame:
    """Marked lines split into request time (epoch seconds) and JSON payload text."""
    return marker_lines(lines).select(
        "log_day",
        lp.first_valid_log_time("value").alias("log_time"),
        lp.log_payload("value").alias("payload"),
        "value",
    )


def _parse_all(lines: DataFrame) -> DataFrame:
    """Every line with a ``marked`` flag; parsing is only evaluated for marked lines.

    Each stage is its own projection, so an expensive intermediate (the
    parsed payload, the id array) is computed once per line and not once
    per reference.  A clean line (every topic an object with an integer
    ``tid``) is handled with native array expressions only; the few other
    lines are re-read element by element to find where their list stops.
    """
    marked = lp.has_marker("value")
    fields = lines.select(
        "value",
        "log_day",
        marked.alias("marked"),
        F.when(marked, lp.log_time("value")).alias("request_time"),
        F.when(marked, lp.log_payload("value")).alias("payload"),
    )
    fast = fields.withColumn("j", lp.parse_payload_tids("payload"))
    parsed_ok = (
        lp.is_one_json_value("payload") & F.col("j").isNotNull() & F.col("j._malformed").isNull()
        & F.col("j.reqForm").isNotNull() & F.col("j.respTopics").isNotNull()
    )
    ids, clean = lp.clean_ids(F.col("j.respTopics.tid"))
    judged = fast.select(
        "value", "log_day", "marked", "request_time", "payload", "j",
        (parsed_ok & clean).alias("clean"), ids.alias("clean_ids"),
    )
    slow = judged.withColumn(
        "k", F.when(F.col("payload").isNotNull() & ~F.col("clean"), lp.parse_payload("payload"))
    )
    unified = slow.select(
        "value", "log_day", "marked", "request_time", "payload", "clean", "clean_ids",
        F.when(F.col("clean"), F.col("j.reqForm")).otherwise(F.col("k.reqForm")).alias("form"),
        (F.col("payload").isNotNull() & ~F.col("clean") & (F.col("k").isNull() | F.col("k._malformed").isNotNull())).alias(
            "schema_failed"),
        (~F.col("clean") & F.col("k.respTopics").isNull()).alias("no_elements"),
        F.when(~F.col("clean"), lp.element_ids(lp.element_objects("k.respTopics"))).alias("slow_ids"),
    )
    # A payload the schema cannot read is either not JSON at all, or JSON whose
    # reqForm or respTopics has the wrong type; only the first is bad JSON.
    shaped = unified.withColumns({
        "malformed": F.col("payload").isNotNull() & ~F.col("clean") & (
            ~lp.is_one_json_value("payload") | (F.col("schema_failed") & F.try_parse_json("payload").isNull())),
        "form_text": F.when(F.col("schema_failed"), F.get_json_object("payload", "$.reqForm")),
        "topics_text": F.when(F.col("schema_failed"), F.get_json_object("payload", "$.respTopics")),
    })
    shaped = shaped.withColumns({
        "form": F.when(F.col("schema_failed") & ~F.coalesce(F.col("form_text").startswith("{"), F.lit(False)),
                       F.lit(None)).otherwise(F.col("form")),
        "no_elements": F.col("no_elements") | (
            F.col("schema_failed") & ~F.coalesce(F.col("topics_text").startswith("["), F.lit(False))),
    })
    with_user = shaped.select(
        "value", "log_day", "marked", "request_time", "payload", "clean", "clean_ids", "form", "malformed",
        "no_elements", "slow_ids",
        lp.map_id(F.col("form"), "userId").alias("user_id"),
        F.when(~F.col("clean"), lp.first_bad_position("slow_ids")).alias("first_bad"),
    )
    with_topics = with_user.withColumn(
        "topics",
        F.when(F.col("clean"), F.col("clean_ids")).otherwise(lp.prefix_before("slow_ids", "first_bad")),
    )
    t = F.col("request_time")
    lo = midnight_seconds("log_day")
    hi = lo + F.lit(SECONDS_PER_DAY)
    reason = (
        F.when(~F.col("marked"), F.lit(None).cast("string"))
        .when(t.isNull(), "no_time")
        .when(F.col("payload").isNull(), "no_payload")
        .when(F.col("malformed"), "bad_json")
        .when(F.col("form").isNull(), "no_form")
        .when(F.col("no_elements"), "no_topics")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(~F.coalesce((t > lo) & (t < hi), F.lit(False)), "out_of_day")
        .when(F.coalesce(F.size("topics"), F.lit(0)) <= 0, "empty")
    )
    return with_topics.select(
        "value", "log_day", "marked", "request_time", "user_id", "topics", reason.alias("reason"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every marked line with its parsed fields, kept topic ids and failure reason.

    Columns: value, log_day, request_time, user_id, topics (array<bigint>),
    reason (null when the line yields exposures).
    """
    return _parse_all(lines).where("marked").drop("marked")


def exposures_from_parsed(parsed: DataFrame) -> DataFrame:
    """Explode valid lines into exposures.

    The rows come out of a generator instead of a filter: a predicate on
    parsed columns would otherwise be pushed below the parsing projections
    with the whole parse inlined, and every line would be parsed twice.
    Predicates on the generated columns stay above it; ``log_day`` is
    passed through, so day ranges still reach the scan.
    """
    n = F.size("topics")
    rows = F.when(
        F.col("reason").isNull(),
        F.arrays_zip(
            F.array_repeat("user_id", n).alias("user_id"),
            F.col("topics").alias("topic_id"),
            F.array_repeat("request_time", n).alias("request_time"),
        ),
    )
    return parsed.select("log_day", F.inline(rows)).select(*EXPOSURE_COLUMNS)


def positioned_exposures(lines: DataFrame) -> DataFrame:
    """Exposures with ``position``: the 0-based place of the topic in the recommended list."""
    parsed = parse_lines(lines)
    rows = F.when(
        F.col("reason").isNull(),
        F.transform(
            "topics",
            lambda t, i: F.struct(F.col("user_id").alias("user_id"), t.alias("topic_id"),
                                  F.col("request_time").alias("request_time"), i.alias("position")),
        ),
    )
    return parsed.select("log_day", F.inline(rows))


def extract_exposures(lines: DataFrame) -> DataFrame:
    """One row per recommended topic of each valid marked line.

    Lines without time or payload, with invalid JSON, without ``reqForm`` or
    ``respTopics``, with a null or non-integer ``userId``, or with a time not
    strictly inside their folder day yield nothing.  Topics stop before the
    first element that is not an object or has a null or non-integer
    ``tid``.  Absent ids read as 0.  Repeated lines give repeated rows.
    """
    return exposures_from_parsed(parse_lines(lines))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """Lines with a failure reason, emitted by a generator for the same reason as the exposures."""
    rows = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct(F.col("value").alias("value"), F.col("reason").alias("reason"))),
    )
    return parsed.select("log_day", F.inline(rows)).select("value", "log_day", "reason")


def quarantine(lines: DataFrame) -> DataFrame:
    """Marked lines that yield no exposure, with the first reason each fails."""
    return quarantine_from_parsed(parse_lines(lines))


def daily_exposure_summary(lines: DataFrame) -> DataFrame:
    """Per log_day present: marked lines, exposures, distinct exposed users and topics.

    One scan and one aggregation: valid lines are exploded into their
    topics with positions, other lines keep a single row, and a marked line
    is counted once at its first position.  Days whose lines are all
    unmarked or invalid report zeros.
    """
    parsed = _parse_all(lines)
    valid = F.col("marked") & F.col("reason").isNull()
    rows = parsed.select(
        "log_day",
        "marked",
        "user_id",
        F.posexplode_outer(F.when(valid, F.col("topics"))).alias("pos", "topic_id"),
    )
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("log_day").agg(
        F.count_if(F.col("marked") & first_row).alias("marked_lines"),
        F.count("topic_id").alias("exposures"),
        F.count_distinct(F.when(F.col("topic_id").isNotNull(), F.col("user_id"))).alias("users"),
        F.count_distinct("topic_id").alias("topics"),
    )


def top_exposed_topics(exposures: DataFrame, k: int = 100) -> DataFrame:
    """The k topics with the most exposures (ties by smaller id), with distinct exposed users."""
    from pyspark.sql import Window

    per_topic = exposures.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_distinct("user_id").alias("users")
    )
    top = per_topic.orderBy(F.desc("exposures"), F.asc("topic_id")).limit(k)
    w = Window.orderBy(F.desc("exposures"), F.asc("topic_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "topic_id", "exposures", "users")


def approx_daily_reach(exposures: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct exposed users and topics per log day, from mergeable HLL sketches.

    With ``lg_config_k`` 14 the relative standard error is about 0.8%, so
    estimates stay well inside 5%.  :func:`daily_reach_sketches` keeps the
    sketches so any set of days can be combined with ``hll_union_agg``.
    """
    sketches = daily_reach_sketches(exposures, lg_config_k)
    return sketches.select(
        "log_day",
        F.hll_sketch_estimate("user_sketch").alias("users"),
        F.hll_sketch_estimate("topic_sketch").alias("topics"),
    )


def daily_reach_sketches(exposures: DataFrame, lg_config_k: int = 14) -> DataFrame:
    return exposures.groupBy("log_day").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("user_sketch"),
        F.hll_sketch_agg("topic_id", lg_config_k).alias("topic_sketch"),
    )


def combined_reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users and topics over all days of a sketch table."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("topic_sketch")).alias("topics"),
    )
