"""Physical plans: filters and column lists reach the scans, no Python runs per row."""

import datetime as dt

from marketpulse.operators import exposures as ex, orders as od
from marketpulse.plans import clicks as click_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_windows_reach_the_scan(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.01/user_orders.parquet")
    p = plan(od.month_period_counts(orders, dt.date(2026, 11, 1)))
    assert "GreaterThanOrEqual(day,20261001)" in p
    assert "ReadSchema: struct<user_id:bigint,day:int>" in p
    p = plan(od.seller_repeat_stats(od.orders_in_window(orders, dt.date(2026, 10, 1), dt.date(2026, 11, 1))))
    assert "GreaterThan(order_ctime,1790812800)" in p and "LessThan(order_ctime,1793491200)" in p
    assert "ReadSchema: struct<user_id:bigint,topic_user_id:bigint,order_ctime:bigint>" in p


def test_click_plan_is_native_and_scans_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    df = click_jobs.click_rate_components(spark, folder, "2026-10-05", "2026-10-20")
    p = plan(df)
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "Window" not in p
    assert p.count("Scan parquet") == 3
    assert "StringContains(value,query index recommend topic time detail)" in p
    assert "GreaterThanOrEqual(log_day,2026-10-05)" in p


def test_parse_is_not_repeated_under_filters(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/rank_log.parquet")
    p = plan(ex.extract_exposures(lines).where("user_id = 77"))
    assert p.count("from_json(StructField(reqForm") == 2


def test_order_reports_scan_once_without_joins(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.01/user_orders.parquet")
    for df in (od.repeat_buyer_sellers(orders, 0.5), od.declining_users(orders, dt.date(2026, 11, 1), 0.2)):
        p = plan(df)
        assert p.count("FileScan parquet") == 1
        assert "Join" not in p


def test_click_days_and_horizons_do_not_add_scans(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    one = plan(click_jobs.click_rate_components(spark, folder, "2026-10-05", "2026-10-05", horizons=(5,)))
    many = plan(click_jobs.click_rate_components(spark, folder, "2026-10-01", "2026-11-29", horizons=(1, 3, 5, 7, 14)))
    assert one.count("FileScan parquet") == many.count("FileScan parquet") == 3


def test_reversed_click_range_raises(spark, data_dir):
    import pytest

    with pytest.raises(ValueError):
        click_jobs.click_report(spark, f"{data_dir}/sf0.001", dt.date(2026, 10, 6), dt.date(2026, 10, 5),
                                dt.datetime(2026, 10, 7, tzinfo=dt.timezone.utc))
