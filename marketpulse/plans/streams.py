"""Streaming and incremental-merge jobs over the warehouse folder.

Each job streams a table's files, processes everything available and
stops (a scheduled micro-batch run), then returns the resulting table.
Outputs and checkpoints go to fresh folders under the shared checkpoint
folder unless given; pointing a rerun at the same folders resumes from the
checkpoint without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketpulse import session as ss
from marketpulse.sources import upserts
from marketpulse.sources.tables import read_table, table_path
from marketpulse.streaming import jobs

ORDER_COLUMNS = ("order_id", "user_id", "topic_user_id", "topic_id", "quantity", "amount_cents", "status",
                 "order_ctime", "day")
ORDER_SCHEMA = ("order_id bigint, user_id bigint, topic_user_id bigint, topic_id bigint, quantity int, "
                "amount_cents bigint, status string, order_ctime bigint, day int")


def _folders(spark, name, out, checkpoint):
    run = ss.new_run_path(spark, name)
    return out or f"{run}/table", checkpoint or f"{run}/checkpoint"


def exposure_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ranking log into the exposure table partitioned by log_day."""
    ss.use_utc(spark)
    out, checkpoint = _folders(spark, "exposure-stream", out, checkpoint)
    jobs.exposure_stream(spark, table_path(root, "rank_log"), out, checkpoint, max_files_per_trigger)
    return spark.read.schema(jobs.EXPOSURE_SCHEMA).parquet(out).select("log_day", "user_id", "topic_id", "request_time")


def view_event_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream app events into the view table partitioned by day."""
    ss.use_utc(spark)
    out, checkpoint = _folders(spark, "view-stream", out, checkpoint)
    jobs.view_event_stream(spark, table_path(root, "app_events"), out, checkpoint, max_files_per_trigger)
    return spark.read.schema(jobs.VIEW_SCHEMA).parquet(out).select("day", "user_id", "topic_id")


def order_upsert_stream(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders into the deduplicated order table keyed by order_id."""
    ss.use_utc(spark)
    table, checkpoint = _folders(spark, "order-stream", table, checkpoint)
    jobs.order_upsert_stream(spark, table_path(root, "user_orders"), table, checkpoint, max_files_per_trigger)
    return spark.read.schema(ORDER_SCHEMA).parquet(table).select(*ORDER_COLUMNS)


def merge_orders(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert order rows (one or several day partitions) into the order table by order_id."""
    upserts.merge_new_keys(spark, batch.select(*ORDER_COLUMNS), table, "order_id", "day",
                           StructType.fromDDL(ORDER_SCHEMA))


def orders_snapshot(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge every order partition into the deduplicated order table."""
    ss.use_utc(spark)
    table = table or f"{ss.new_run_path(spark, 'orders-snapshot')}/table"
    merge_orders(spark, read_table(spark, root, "user_orders"), table)
    return spark.read.schema(ORDER_SCHEMA).parquet(table).select(*ORDER_COLUMNS)


def action_count_stream(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream actions, keep each action_id once, and return counts per UTC day and type."""
    ss.use_utc(spark)
    store, checkpoint = _folders(spark, "action-stream", store, checkpoint)
    jobs.action_count_stream(spark, table_path(root, "topic_actions"), store, checkpoint, max_files_per_trigger)
    return jobs.action_counts(spark, store)


def click_rate_stream(spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ranking logs and app events and keep per-day click-rate counts current."""
    ss.use_utc(spark)
    folder, checkpoint = _folders(spark, "click-stream", folder, checkpoint)
    def users():
        return read_table(spark, root, "users").select("user_id", "user_ctime")

    jobs.click_rate_stream(spark, table_path(root, "rank_log"), table_path(root, "app_events"), users, folder,
                           checkpoint, max_files_per_trigger=max_files_per_trigger)
    return jobs.click_rate_counts(spark, folder)


def visit_stream(spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream app events and keep the table of app visits current."""
    ss.use_utc(spark)
    folder, checkpoint = _folders(spark, "visit-stream", folder, checkpoint)
    jobs.visit_stream(spark, table_path(root, "app_events"), folder, checkpoint, max_files_per_trigger)
    return jobs.visits(spark, folder)
