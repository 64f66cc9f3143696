"""Streaming jobs over arriving table files.

Every job reads its input folder as a file stream, keeps its progress in
a checkpoint folder and writes in a way that a restart cannot duplicate:

* exposures and views go through the built-in file sink, whose commit log
  makes each batch visible exactly once;
* orders and actions are merged insert-if-absent by key, so a replayed
  batch adds nothing;
* click-rate counts are recomputed per touched day from the committed
  exposures and views and published as a new committed version of those
  days (see :mod:`marketpulse.sources.versioned`), and so are app visits.

``trigger_once=True`` processes what is available and stops (a scheduled
run); ``False`` keeps the query running and returns it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from marketpulse.functions.calendar import day_int_to_date, timestamp_to_date
from marketpulse.operators import clicks, exposures as ex, journeys, views as vw
from marketpulse.sources import sinks, upserts, versioned
from marketpulse.sources.paths import is_file

EXPOSURE_SCHEMA = "user_id bigint, topic_id bigint, request_time bigint, log_day date"
VIEW_SCHEMA = "user_id string, topic_id bigint, day date"
COMPONENT_SCHEMA = (
    "horizon int, exp_in bigint, view_in bigint, exp_out bigint, view_out bigint, day date"
)
VISIT_SCHEMA = (
    "distinct_id string, visit_start timestamp, visit_end timestamp, events bigint, topic_views bigint, paid boolean, day date"
)


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder or a glob; a single table file becomes a one-name glob."""
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path`` (schema taken from the files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def exposure_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Parse arriving ranking-log lines into exposures appended to a table partitioned by log_day."""
    exposures = ex.extract_exposures(file_stream(spark, source, max_files_per_trigger))
    writer = (
        exposures.writeStream.format("parquet").partitionBy("log_day")
        .option("checkpointLocation", checkpoint).option("path", out).outputMode("append")
    )
    return _run(writer, trigger_once)


def view_event_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Select topic views from arriving app events into a table partitioned by (partition) day."""
    views = vw.view_events(file_stream(spark, source, max_files_per_trigger))
    writer = (
        views.writeStream.format("parquet").partitionBy("day")
        .option("checkpointLocation", checkpoint).option("path", out).outputMode("append")
    )
    return _run(writer, trigger_once)


def order_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Merge arriving orders into the deduplicated order table keyed by order_id."""
    orders = file_stream(spark, source, max_files_per_trigger)
    schema = orders.schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        upserts.merge_new_keys(spark, batch, table, "order_id", "day", schema)

    writer = orders.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def action_count_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep the distinct actions (by action_id) of the action stream, partitioned by UTC day.

    A redelivered action is recognised however late it arrives, because
    the store is checked on its day partition; counts are read with
    :func:`action_counts`.
    """
    actions = file_stream(spark, source, max_files_per_trigger).select(
        "action_id", "action_type", timestamp_to_date("action_time").alias("day")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upserts.merge_new_keys(spark, batch, store, "action_id", "day", actions.schema)

    writer = actions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def action_counts(spark: SparkSession, store: str) -> DataFrame:
    """Distinct actions per UTC day and type, from the action store."""
    rows = spark.read.schema("action_id bigint, action_type string, day date").parquet(store)
    return rows.groupBy("day", "action_type").agg(F.count(F.lit(1)).alias("actions"))


def _union_inputs(lines: DataFrame, events: DataFrame) -> DataFrame:
    """One stream of both inputs so a single query orders all work on a day."""
    null = F.lit(None)
    a = lines.select(
        F.lit("line").alias("kind"), "value", "log_day",
        null.cast("string").alias("distinct_id"), null.cast("string").alias("event"), null.cast("int").alias("day"),
        null.cast("struct<topic_id:bigint,commodityid:bigint>").alias("properties"),
    )
    b = events.select(
        F.lit("event").alias("kind"), null.cast("string").alias("value"), null.cast("date").alias("log_day"),
        "distinct_id", "event", "day",
        F.struct(F.col("properties.topic_id").alias("topic_id"), F.col("properties.commodityid").alias("commodityid")).alias(
            "properties"
        ),
    )
    return a.unionByName(b)


def click_rate_stream(spark: SparkSession, log_source: str, event_source: str, users, folder: str,
                      checkpoint: str, horizons=clicks.DEFAULT_HORIZONS, max_files_per_trigger: int | None = None,
                      trigger_once: bool = True) -> StreamingQuery:
    """Keep per-day click-rate counts current as log lines and app events arrive.

    Each batch appends its exposures and views to stores keyed by day and
    batch id (a replayed batch commits a newer attempt that replaces its
    earlier one), then recomputes the components of every day the batch
    touched from the stores and commits them as the current rows of those
    days.  The recomputation opens only what batches of the touched days
    wrote.  Late lines of an old folder day simply touch
    that day again.  ``users`` is a DataFrame or a function returning one;
    a function is called for every batch, so accounts registered while the
    stream runs are seen.
    """
    stream = _union_inputs(
        file_stream(spark, log_source, max_files_per_trigger), file_stream(spark, event_source, max_files_per_trigger)
    )
    exposure_store, view_store, result = f"{folder}/exposures", f"{folder}/views", f"{folder}/components"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = sinks.staged(spark, batch, f"{folder}/batches/{batch_id}-{uuid.uuid4().hex}")
        lines = batch.where(F.col("kind") == "line").select("value", "log_day")
        events = batch.where(F.col("kind") == "event").select("distinct_id", "event", "day", "properties")
        touched = sorted(
            {r[0] for r in lines.select("log_day").distinct().collect() if r[0] is not None}
            | {r[0] for r in events.select(day_int_to_date("day")).distinct().collect() if r[0] is not None}
        )
        if not touched:
            return
        attempt = versioned.new_attempt()

        def part(day: str) -> Column:
            return F.concat_ws(" ", F.col(day).cast("string"), F.lit(str(batch_id))).alias("part")

        versioned.write_attempt(ex.extract_exposures(lines).select("*", part("log_day")), exposure_store, attempt,
                                partition_by=("log_day",))
        versioned.write_attempt(vw.view_events(events).select("*", part("day")), view_store, attempt,
                                partition_by=("day",))
        parts = [f"{day.isoformat()} {batch_id}" for day in touched]
        versioned.commit(spark, exposure_store, parts, attempt)
        versioned.commit(spark, view_store, parts, attempt)
        of_days = F.substring_index("key", " ", 1).isin([day.isoformat() for day in touched])
        exposures = versioned.read_matching(spark, exposure_store, "part", EXPOSURE_SCHEMA + ", part string", of_days)
        views = versioned.read_matching(spark, view_store, "part", VIEW_SCHEMA + ", part string", of_days)
        days = F.col("day").isin(touched)
        accounts = users() if callable(users) else users
        comps = clicks.click_components(
            exposures.where(F.col("log_day").isin(touched)), views.where(days), accounts, touched[0], touched[-1],
            horizons,
        ).where(days)
        versioned.write_attempt(comps, result, attempt, partition_by=("day",))
        versioned.commit(spark, result, [d.isoformat() for d in touched], attempt)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def click_rate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-day click-rate counts and rates of a click-rate stream folder."""
    comps = versioned.read_current(spark, f"{folder}/components", "day", COMPONENT_SCHEMA)
    rates = clicks.click_rates(comps)
    return rates.select("day", "horizon", "exp_in", "view_in", "exp_out", "view_out", "launcher_in", "launcher_out")


def visit_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, max_files_per_trigger: int | None = None,
                 trigger_once: bool = True) -> StreamingQuery:
    """Keep a table of app visits current while events arrive, however late.

    Each batch adds its events to a store keyed by day and batch id, and sums
    up the visits within each day it touched again from all events of that
    day, so events delivered twice change nothing.  These parts are joined across midnight, and every
    start day on which a visit may have changed, merged or vanished gets a new
    committed version.  Events of other days are not read again, only
    the far fewer parts.  :func:`visits` reads the table.
    """
    events = file_stream(spark, source, max_files_per_trigger)
    stored = [*events.schema.fields, StructField("on_day", DateType()), StructField("part", StringType())]
    event_store, part_store, result = f"{folder}/events", f"{folder}/parts", f"{folder}/visits"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = sinks.staged(spark, batch.withColumn("on_day", timestamp_to_date("time")), f"{folder}/batches/{batch_id}-{uuid.uuid4().hex}")
        touched = sorted(r[0] for r in batch.select("on_day").distinct().collect())
        if not touched:
            return
        attempt = versioned.new_attempt()
        part = F.concat_ws(" ", F.col("on_day").cast("string"), F.lit(str(batch_id)))
        versioned.write_attempt(batch.withColumn("part", part), event_store, attempt, partition_by=("on_day",))
        versioned.commit(spark, event_store, [f"{day.isoformat()} {batch_id}" for day in touched], attempt)

        of_days = F.substring_index("key", " ", 1).isin([day.isoformat() for day in touched])
        seen = versioned.read_matching(spark, event_store, "part", StructType(list(stored)), of_days).where(F.col("on_day").isin(touched))
        within_days = journeys.joined_visits(journeys.visit_parts(seen.drop("on_day", "part")), "distinct_id", "day")
        versioned.write_attempt(within_days, part_store, attempt, partition_by=("day",))
        versioned.commit(spark, part_store, [day.isoformat() for day in touched], attempt)

        parts = versioned.read_current(spark, part_store, "day", VISIT_SCHEMA)
        joined = journeys.joined_visits(parts, "distinct_id").withColumn("day", timestamp_to_date("visit_start"))
        meets = F.exists(F.lit(touched), lambda day: day.between(F.col("day"), timestamp_to_date("visit_end")))
        changed = {r[0] for r in joined.where(meets).select("day").distinct().collect()}
        # A visit that an event now leads into began at most one day after it.
        changed |= {day + dt.timedelta(days=n) for day in touched for n in (0, 1)}
        versioned.write_attempt(joined.where(F.col("day").isin(sorted(changed))), result, attempt, partition_by=("day",))
        versioned.commit(spark, result, [day.isoformat() for day in sorted(changed)], attempt)

    return _run(events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger_once)


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits that a visit stream's folder holds now."""
    return versioned.read_current(spark, f"{folder}/visits", "day", VISIT_SCHEMA).drop("day")
