"""Click-rate jobs over the warehouse folder.

Each job takes the Spark session and the folder holding the tables.  Day
ranges are closed; when a job is given no range it covers every day present
in its log, and its clock (``as_of``) defaults to the UTC midnight after the
newest log day, so reruns over the same data give the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session as ss
from marketpulse.operators import clicks, exposures as ex, journeys, views as vw
from marketpulse.sources import sinks, versioned
from marketpulse.sources.logs import read_daily_logs
from marketpulse.sources.tables import read_table

CLICK_REPORT_SCHEMA = "day string, user_create_type string, launcher_click_ratio double, create_time bigint"
EXPOSURE_SCHEMA = "user_id bigint, topic_id bigint, request_time bigint, log_day date"
QUARANTINE_SCHEMA = "value string, reason string, log_day date"


def rank_lines(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Ranking-log lines of the folder days in [start, end]; the range reaches the scan."""
    return ex.in_day_range(read_table(spark, root, "rank_log"), ss.as_day(start), ss.as_day(end))


def parse_input(spark: SparkSession, root: str, start=None, end=None, log_folder: str | None = None,
                codecs: str | None = None) -> DataFrame:
    """Log lines about to be parsed.

    Lines come from the ``rank_log`` table, or, with ``log_folder``, from
    raw text day folders ``<log_folder>/<yyyy-MM-dd>`` (``codecs`` names
    extra Hadoop codecs such as the lzop one).
    """
    if log_folder is not None:
        if start is None or end is None:
            raise ValueError("reading day folders needs a start and an end day")
        lines = read_daily_logs(spark, log_folder, ss.as_day(start), ss.as_day(end), codecs)
    else:
        lines = rank_lines(spark, root, start, end)
    return lines


def log_window(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    """First and last folder day of the ranking log."""
    row = read_table(spark, root, "rank_log").agg(F.min("log_day"), F.max("log_day")).first()
    return row[0], row[1]


def _window(spark, root, start, end) -> tuple[dt.date, dt.date]:
    start, end = ss.as_day(start), ss.as_day(end)
    if start is None or end is None:
        first, last = log_window(spark, root)
        start = start or first
        end = end or last
    return start, end


def _window_and_clock(spark, root, start, end, as_of) -> tuple[dt.date, dt.date, dt.datetime]:
    """Resolve missing days and clock from one look at the log's day range."""
    start, end = ss.as_day(start), ss.as_day(end)
    if start is None or end is None or as_of is None:
        first, last = log_window(spark, root)
        start, end = start or first, end or last
        clock = ss.to_utc_datetime(as_of) if as_of is not None else ss.midnight_after(last)
    else:
        clock = ss.to_utc_datetime(as_of)
    return start, end, clock


def _check_folder_mode(log_folder, start, end, as_of) -> None:
    """Day folders carry no table to take missing days or the clock from."""
    if log_folder is not None and (start is None or end is None or as_of is None):
        raise ValueError("reading day folders needs start, end and as_of")


def _inputs(spark, root, start, end, log_folder=None, codecs=None):
    lines = parse_input(spark, root, start, end, log_folder, codecs)
    exposures = ex.extract_exposures(lines)
    views = vw.view_events(read_table(spark, root, "app_events"), start, end)
    users = read_table(spark, root, "users").select("user_id", "user_ctime")
    return exposures, views, users


# ------------------------------------------------------------------ logs

def daily_log_lines(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Ranking-log lines filed under each day of [start, end], unchanged, with their folder day."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    if start > end:
        return rank_lines(spark, root).where(F.lit(False)).select("value", "log_day")
    return rank_lines(spark, root, start, end).select("value", "log_day")


def marker_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines carrying the recommendation-detail marker phrase."""
    ss.use_utc(spark)
    return ex.marker_lines(read_table(spark, root, "rank_log"))


def log_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Marked lines with their request time and JSON payload text."""
    ss.use_utc(spark)
    return ex.log_line_fields(read_table(spark, root, "rank_log"))


def exposure_extraction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every ranking-log line into exposures, written partitioned by log_day.

    Returns the written table.  ``out`` must be a new folder; by default a
    fresh folder under the shared checkpoint folder is used.
    """
    ss.use_utc(spark)
    out = out or ss.new_run_path(spark, "exposures")
    exposures = ex.extract_exposures(parse_input(spark, root))
    sinks.write_new_parquet(exposures, out, partition_by=("log_day",))
    return sinks.read_parquet(spark, out, EXPOSURE_SCHEMA).select(*ex.EXPOSURE_COLUMNS)


def log_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the log into exposures and quarantined lines, written side by side.

    Lines are parsed once and written to the run folder, from where both
    parts are taken.  Returns the quarantined lines with the reason each fails.
    """
    ss.use_utc(spark)
    out = out or ss.new_run_path(spark, "log-split")
    parsed = sinks.staged(spark, ex.parse_lines(parse_input(spark, root)), ss.new_run_path(spark, "parsed-lines"))
    sinks.write_new_parquet(ex.exposures_from_parsed(parsed), f"{out}/exposures", partition_by=("log_day",))
    bad = ex.quarantine_from_parsed(parsed).select("value", "reason", "log_day")
    sinks.write_new_parquet(bad, f"{out}/quarantine", partition_by=("log_day",))
    return sinks.read_parquet(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).select("value", "log_day", "reason")


def daily_exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: marked lines, exposures, distinct exposed users and topics."""
    ss.use_utc(spark)
    return ex.daily_exposure_summary(parse_input(spark, root))


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct exposed users and topics per log day (mergeable sketches)."""
    ss.use_utc(spark)
    return ex.approx_daily_reach(ex.extract_exposures(parse_input(spark, root)))


def top_exposed_topics(spark: SparkSession, root: str, start=None, end=None, k: int = 100) -> DataFrame:
    """The k most exposed topics of [start, end] with their distinct exposed users."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    return ex.top_exposed_topics(ex.extract_exposures(parse_input(spark, root, start, end)), k)


# ----------------------------------------------------------------- views

def view_events(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Topic and commodity-detail views of logged-in ids for the days in [start, end]."""
    ss.use_utc(spark)
    return vw.view_events(read_table(spark, root, "app_events"), ss.as_day(start), ss.as_day(end))


def approx_topic_viewers(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Estimated distinct viewers per topic over [start, end] (all days by default)."""
    ss.use_utc(spark)
    return vw.approx_topic_viewers(vw.view_events(read_table(spark, root, "app_events"), ss.as_day(start), ss.as_day(end)))


# ---------------------------------------------------------------- clicks

def new_user_cohorts(spark: SparkSession, root: str, start=None, end=None,
                     horizons: Sequence[int] = clicks.DEFAULT_HORIZONS) -> DataFrame:
    """Cohort size per report day and horizon."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    return clicks.cohort_sizes(read_table(spark, root, "users"), start, end, horizons)


def cohort_exposures(spark: SparkSession, root: str, start=None, end=None,
                     horizons: Sequence[int] = clicks.DEFAULT_HORIZONS) -> DataFrame:
    """Exposures of each day restricted to that day's new-user cohort, per horizon."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    exposures, _, users = _inputs(spark, root, start, end)
    return clicks.cohort_exposures(exposures, users, start, end, horizons)


def click_rate_components(spark: SparkSession, root: str, start=None, end=None,
                          horizons: Sequence[int] = clicks.DEFAULT_HORIZONS) -> DataFrame:
    """exp_in, view_in, exp_out and view_out per day and horizon."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    return clicks.click_components(*_inputs(spark, root, start, end), start, end, horizons)


def click_stage_audit(spark: SparkSession, root: str, start=None, end=None,
                      horizons: Sequence[int] = clicks.DEFAULT_HORIZONS) -> DataFrame:
    """Stage counts (views, cohort users, cohort exposures, joined rows) per day and horizon."""
    ss.use_utc(spark)
    start, end = _window(spark, root, start, end)
    return clicks.click_stage_audit(*_inputs(spark, root, start, end), start, end, horizons)


def topic_click_rates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per day and topic: exposures, clicked exposures and their rounded ratio."""
    ss.use_utc(spark)
    exposures = ex.extract_exposures(parse_input(spark, root, start, end))
    views = vw.view_events(read_table(spark, root, "app_events"), ss.as_day(start), ss.as_day(end))
    return clicks.topic_click_rates(exposures, views)


def click_report(spark: SparkSession, root: str, start: dt.date, end: dt.date, as_of: dt.datetime,
                 horizons: Sequence[int] = clicks.DEFAULT_HORIZONS, log_folder: str | None = None,
                 codecs: str | None = None) -> DataFrame:
    """The report rows of [start, end] with ``create_time`` = as_of, not yet written."""
    if start > end:
        raise ValueError(f"start day {start} is after end day {end}")
    inputs = _inputs(spark, root, start, end, log_folder, codecs)
    components = clicks.click_components(*inputs, start, end, horizons)
    return clicks.click_report_rows(components, int(as_of.timestamp()))


def click_rate_report(spark: SparkSession, root: str, start=None, end=None, as_of=None,
                      horizons: Sequence[int] = clicks.DEFAULT_HORIZONS,
                      report_table: str | None = None, log_folder: str | None = None,
                      codecs: str | None = None) -> DataFrame:
    """Compute the daily click-rate report and append it to the report table.

    Without days it covers the day before ``as_of``, which defaults to the
    midnight after the newest log day.  A rerun appends again.  Returns this
    run's rows.
    """
    ss.use_utc(spark)
    _check_folder_mode(log_folder, start, end, as_of)
    start, end, clock = _report_days(spark, root, start, end, as_of)
    rows = click_report(spark, root, start, end, clock, horizons, log_folder, codecs)
    table = report_table or ss.shared_path(spark, "reports", "click_rate")
    attempt = _publish_days(spark, rows, table, start, end, replace=False)
    return sinks.read_parquet(spark, f"{table}/data/attempt={attempt}", CLICK_REPORT_SCHEMA)


def _report_days(spark, root, start, end, as_of) -> tuple[dt.date, dt.date, dt.datetime]:
    """The days of a report and its clock; without any day, the day before the clock."""
    if start is None and end is None:
        clock = ss.to_utc_datetime(as_of) if as_of is not None else ss.midnight_after(log_window(spark, root)[1])
        yesterday = clock.date() - dt.timedelta(days=1)
        return yesterday, yesterday, clock
    return _window_and_clock(spark, root, start, end, as_of)


def _publish_days(spark, rows: DataFrame, table: str, start: dt.date, end: dt.date, replace: bool) -> str:
    """Write report rows as one attempt and commit it for every day of the range."""
    attempt = versioned.new_attempt()
    versioned.write_attempt(rows, table, attempt)
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    versioned.commit(spark, table, days, attempt, replace)
    return attempt


def append_click_rates(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Add report rows to the days they are for, beside the rows that those days already have."""
    attempt = versioned.new_attempt()
    versioned.write_attempt(rows, table, attempt)
    versioned.commit(spark, table, [r.day for r in rows.select("day").distinct().collect()], attempt, replace=False)


def click_rate_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the click-rate report table holds."""
    current = versioned.read_current(spark, table, "day", CLICK_REPORT_SCHEMA)
    return current.select("day", "user_create_type", "launcher_click_ratio", "create_time")


def click_rate_backfill(spark: SparkSession, root: str, start=None, end=None, as_of=None,
                        horizons: Sequence[int] = clicks.DEFAULT_HORIZONS,
                        report_table: str | None = None, log_folder: str | None = None,
                        codecs: str | None = None) -> DataFrame:
    """Recompute the report for [start, end] so each day ends with one current set of rows.

    The days' new rows are written to the table of :func:`click_rate_report`
    and then committed per day; older rows of those days stop being current
    and rows of other days are untouched.  A run stopped before its
    commit leaves nothing visible, so rerunning is always safe.  Returns the
    table's current rows for the range.
    """
    ss.use_utc(spark)
    _check_folder_mode(log_folder, start, end, as_of)
    start, end, clock = _window_and_clock(spark, root, start, end, as_of)
    table = report_table or ss.shared_path(spark, "reports", "click_rate")
    rows = click_report(spark, root, start, end, clock, horizons, log_folder, codecs)
    _publish_days(spark, rows, table, start, end, replace=True)
    return click_rate_rows(spark, table).where(F.col("day").between(start.isoformat(), end.isoformat()))


def position_click_rates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Click rate by place in the recommended list, over the days of [start, end] (all by default)."""
    ss.use_utc(spark)
    positioned = ex.positioned_exposures(parse_input(spark, root, start, end))
    views = vw.view_events(read_table(spark, root, "app_events"), ss.as_day(start), ss.as_day(end))
    return clicks.position_click_rates(positioned, views)


def recommended_orders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per log day, what was ordered within ``days`` days of being recommended to the buyer, and for how much."""
    ss.use_utc(spark)
    return journeys.recommended_orders(exposure_extraction(spark, root), read_table(spark, root, "user_orders"), days)
