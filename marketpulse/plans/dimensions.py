"""Dimension-table jobs: surrogate keys, ordered indexes and validity stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session as ss
from marketpulse.operators import keys
from marketpulse.sources import sinks
from marketpulse.sources.tables import read_table

USER_DIMENSION_SCHEMA = (
    "sk bigint, user_id bigint, user_ctime bigint, nickname string, gender string, city string, "
    "register_channel string, dim_valid_time timestamp, dim_invalid_time timestamp"
)


def surrogate_keys(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Every listing with a gap-free surrogate key ``sk`` from offset + 1, placed first."""
    ss.use_utc(spark)
    return keys.with_surrogate_key(read_table(spark, root, "topics"), "sk", offset)


def ordered_index(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Account rows numbered from offset + 1 by registration time, null times first."""
    ss.use_utc(spark)
    users = read_table(spark, root, "users")
    return keys.with_ordered_index(users, "idx", [F.asc_nulls_first("user_ctime")], offset)


def validity_stamps(spark: SparkSession, root: str, valid_from=None, valid_to=None) -> DataFrame:
    """Listings with constant validity start and end timestamps (null when not given)."""
    ss.use_utc(spark)
    vf = ss.to_utc_datetime(valid_from) if valid_from is not None else None
    vt = ss.to_utc_datetime(valid_to) if valid_to is not None else None
    return keys.with_validity(read_table(spark, root, "topics"), vf, vt)


def user_dimension(spark: SparkSession, root: str, offset: int = 0, load_time=None, out: str | None = None) -> DataFrame:
    """Load the user dimension: one row per account, a surrogate key, open validity from load_time.

    Copies of an account are identical, so one per user_id is kept.
    ``load_time`` defaults to the UTC midnight after the newest
    registration day.  The table is written to ``out`` (a new folder) and
    returned as written.
    """
    ss.use_utc(spark)
    users = read_table(spark, root, "users")
    if load_time is None:
        newest = users.agg(F.max("user_ctime")).first()[0]
        load_time = ss.midnight_after(ss.to_utc_datetime(newest).date())
    return load_user_dimension(spark, users, load_time, offset, out)


def load_user_dimension(spark: SparkSession, users: DataFrame, load_time, offset: int = 0, out: str | None = None) -> DataFrame:
    """Write a new user dimension from a copy of the accounts."""
    accounts = users.dropDuplicates(["user_id"])
    dim = keys.with_validity(keys.with_surrogate_key(accounts, "sk", offset), ss.to_utc_datetime(load_time), None)
    out = out or ss.new_run_path(spark, "user-dimension")
    sinks.write_new_parquet(dim, out)
    return sinks.read_parquet(spark, out, USER_DIMENSION_SCHEMA)


def refresh_user_dimension(spark: SparkSession, dimension: DataFrame, users: DataFrame, load_time, out: str | None = None) -> DataFrame:
    """Write the user dimension as it is after loading a newer copy of the accounts at ``load_time``.

    Rows that ended keep their values and validity times.  The refreshed table
    goes to ``out`` (a new folder), so readers of the old one are not disturbed.
    """
    ss.use_utc(spark)
    refreshed = keys.refreshed_dimension(dimension, users.dropDuplicates(["user_id"]), ss.to_utc_datetime(load_time), "user_id")
    out = out or ss.new_run_path(spark, "user-dimension")
    sinks.write_new_parquet(refreshed, out)
    return sinks.read_parquet(spark, out, USER_DIMENSION_SCHEMA)
