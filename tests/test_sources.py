"""Day-folder logs, calendar helpers and versioned tables: round trips on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.functions import calendar as cal
from marketpulse.operators import exposures as ex
from marketpulse.sources import logs

D1, D2 = dt.date(2018, 6, 20), dt.date(2018, 6, 21)
MARK = "query index recommend topic time detail"


def _lines(spark):
    # Made-up ranking-log lines; the second is filed under the day after its time.
    rows = [(f'INFO 2018-06-20 10:00:00 [s] {MARK} {{"reqForm":{{"userId":1}},"respTopics":[{{"tid":5}}]}}', D1),
            (f'INFO 2018-06-20 23:00:00 [s] {MARK} {{"reqForm":{{"userId":2}},"respTopics":[{{"tid":6}}]}}', D2),
            ("WARN 2018-06-21 01:00:00 [s] health ok", D2)]
    return spark.createDataFrame(rows, "value string, log_day date")


@pytest.mark.parametrize("compression", [None, "gzip", logs.LZOP_CODEC])
def test_day_folder_round_trip(spark, tmp_path, compression):
    root = str(tmp_path / "logs")
    lines = _lines(spark)
    logs.write_daily_logs(lines, root, compression)
    codecs = logs.LZOP_CODEC if compression == logs.LZOP_CODEC else None
    back = logs.read_daily_logs(spark, root, D1, dt.date(2018, 6, 23), codecs)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lines.collect())
    only_first = logs.read_daily_logs(spark, root, D1, D1, codecs)
    assert [r.log_day for r in only_first.collect()] == [D1]
    # The late line keeps its folder day and is dropped by the in-day rule.
    assert [(r.user_id, r.topic_id) for r in ex.extract_exposures(back).collect()] == [(1, 5)]
    assert logs.read_daily_logs(spark, root, D2, D1).count() == 0


def test_day_helpers(spark):
    df = spark.createDataFrame([("20180620", "10:11:12")], "d string, t string")
    r = df.select(
        cal.shift_day("d", -7).alias("a"),
        cal.shift_day("d", 7, "yyyyMMdd").alias("b"),
        cal.relative_day(F.lit(dt.datetime(2018, 6, 20, 23, 0, tzinfo=dt.timezone.utc)), -1).alias("c"),
        cal.merge_date_time(F.lit("2018-06-20"), "t").alias("m"),
        cal.epoch_millis(F.lit("2018-06-13"), "yyyy-MM-dd").alias("ms"),
    ).first()
    assert (r.a, r.b, r.c, r.m) == ("2018-06-13", "20180627", "2018-06-19", "2018-06-20 10:11:12")
    assert r.ms == 1528848000000


def test_read_table_days_prunes_partition_days(spark, data_dir):
    from marketpulse.sources.tables import read_table_days

    folder = f"{data_dir}/sf0.01"
    df = read_table_days(spark, folder, "user_orders", dt.date(2026, 10, 1), dt.date(2026, 10, 31))
    days = [r[0] for r in df.select("day").distinct().collect()]
    assert days and min(days) >= 20261001 and max(days) <= 20261031
    logs = read_table_days(spark, folder, "rank_log", dt.date(2026, 10, 1), dt.date(2026, 10, 1), day_column="log_day")
    assert {r[0] for r in logs.select("log_day").distinct().collect()} == {dt.date(2026, 10, 1)}


def test_month_and_day_integers(spark):
    df = spark.createDataFrame([(202601,), (202612,)], "m int")
    assert [r[0] for r in df.select(cal.previous_month_int("m")).collect()] == [202512, 202611]
    assert [r[0] for r in df.select(cal.next_month_int("m")).collect()] == [202602, 202701]
    d = spark.createDataFrame([(dt.date(2026, 2, 3),)], "d date")
    assert d.select(cal.date_to_day_int("d")).first()[0] == 20260203


def test_jdbc_append_is_batched_from_executors(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from marketpulse.sources import sinks

    calls = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.append((url, table, self._jwrite.toString(), properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    df = spark.createDataFrame([("20261201", 1, 0.1, 0.2, 1)], "day string, user_id long, a double, b double, c long")
    # The address and user name are made up for the test; nothing connects.
    sinks.append_jdbc(df, "jdbc:example://db/reports", "launcher_active_ratio", {"user": "u"}, num_partitions=4,
                      batch_size=500)
    assert len(calls) == 1
    url, table, _, props = calls[0]
    assert (url, table) == ("jdbc:example://db/reports", "launcher_active_ratio")
    assert props == {"user": "u", "batchsize": "500", "numPartitions": "4"}


def test_report_sink_keeps_duplicate_rows(spark, tmp_path):
    from marketpulse.plans.clicks import CLICK_REPORT_SCHEMA
    from marketpulse.sources import sinks

    rows = [("2018-06-05", "5_in", 0.0, 1), ("2018-06-05", "5_out", 0.0, 1), ("2018-06-05", "5_out", 0.0, 1)]
    df = spark.createDataFrame(rows, CLICK_REPORT_SCHEMA)
    table = str(tmp_path / "report")
    staged = sinks.stage_and_append(spark, df, CLICK_REPORT_SCHEMA, str(tmp_path / "stage"), table)
    assert sorted(map(tuple, staged.collect())) == sorted(rows)
    back = spark.read.parquet(table).select("day", "user_create_type", "launcher_click_ratio", "create_time")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_concurrent_appends_to_one_table(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from marketpulse.sources import sinks

    table = str(tmp_path / "report")
    frames = [spark.createDataFrame([(i, j) for j in range(50)], "run long, n long") for i in range(6)]
    with ThreadPoolExecutor(max_workers=6) as pool:
        ids = list(pool.map(lambda df: sinks.append_parquet(df, table), frames))
    back = spark.read.parquet(table)
    assert len(set(ids)) == 6 and back.count() == 300
    assert back.select("append").distinct().count() == 6
