"""Repeat-buyer and activity reports: worked examples and edge rules."""

import datetime as dt

import pytest

from marketpulse.operators import orders as od
from marketpulse.plans import orders as jobs

SCHEMA = "order_id bigint, user_id bigint, topic_user_id bigint, order_ctime bigint, day int"


def midnight(d):
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


START, END = dt.date(2018, 6, 1), dt.date(2018, 6, 30)
LO, HI = midnight(START), midnight(END)


def _orders(spark, spec):
    rows, oid = [], 0
    for seller, buyer, n, t in spec:
        for _ in range(n):
            oid += 1
            rows.append((oid, buyer, seller, t, 20180610))
    return spark.createDataFrame(rows, SCHEMA)


def test_repeat_buyer_example(spark):
    inside = LO + 86400
    spec = [
        (100, 1, 2, inside), (100, 2, 3, inside), (100, 3, 1, inside),
        (200, 1, 5, inside),
        (300, 1, 2, inside), (300, 2, 2, inside),
        (400, 1, 2, inside), (400, 2, 1, inside), (400, 2, 1, LO), (400, 2, 1, HI),
        (500, 1, 2, inside), (500, 2, 1, inside), (500, 3, 1, inside), (500, None, 2, inside),
        (None, 9, 3, inside),
    ]
    window = od.orders_in_window(_orders(spark, spec), START, END)
    stats = {r.seller_id: (r.buyers, r.repeat_buyers, r.ratio) for r in od.seller_repeat_stats(window).collect()}
    assert stats[100] == (3, 2, 0.6667)
    assert stats[200] == (1, 1, 1.0)
    assert stats[400] == (2, 1, 0.5)
    assert stats[500] == (4, 2, 0.5)
    assert None not in stats
    kept = od.repeat_buyer_sellers(window, 0.5)
    top = od.top_ranked(kept.select(kept.seller_id.alias("user_id"), kept.ratio.alias("r")), "r", "user_id", True)
    assert [(r.position, r.user_id, r.r) for r in top.collect()] == [(1, 300, 1.0), (2, 100, 0.6667)]


def test_activity_example(spark):
    spec = {1: (10, 1, 0), 2: (5, 1, 0), 3: (4, 0, 0), 4: (0, 3, 0), 5: (10, 1, 2), 6: (32, 1, 0), 7: (160, 1, 0),
            None: (10, 1, 0)}
    rows, oid = [], 0
    for user, counts in spec.items():
        for day, n in zip((20180515, 20180615, 20180715), counts):
            for _ in range(n):
                oid += 1
                rows.append((oid, user, 99, 0, day))
    orders = spark.createDataFrame(rows, SCHEMA)
    kept = od.declining_users(orders, dt.date(2018, 6, 1), 0.2)
    top = od.top_ranked(kept, "ratio", "user_id", descending=False)
    assert [(r.position, r.user_id, r.ratio) for r in top.collect()] == [(1, 7, 0.0063), (2, 6, 0.0312), (3, 1, 0.1)]
    counts = {r.user_id: (r.current_orders, r.previous_orders) for r in od.month_period_counts(orders, dt.date(2018, 6, 1)).collect()}
    assert counts[5] == (3, 10) and counts[3] == (0, 4) and counts[None] == (1, 10)


def test_report_rows_and_validation(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError):
        jobs.repeat_buyer_report(spark, folder, threshold="1.2.3")
    with pytest.raises(ValueError):
        jobs.activity_decline_report(spark, folder, month="abc")
    with pytest.raises(ValueError):
        jobs.repeat_buyer_report(spark, folder, threshold="0.1", start="2026-02-30", end="2026-10-01")
    table = str(tmp_path / "activity")
    rows = jobs.activity_decline_report(spark, folder, month="2026-11", threshold="0.9", as_of="2026-12-01",
                                        report_table=table).collect()
    assert rows and all(r.day == "20261201" and r.launcher_point_ratio == 0.9 for r in rows)
    assert all(r.create_time == 1796083200 for r in rows)
    jobs.activity_decline_report(spark, folder, month="2026-11", threshold="0.9", as_of="2026-12-01", report_table=table)
    assert spark.read.parquet(table).count() == 2 * len(rows)


def test_monthly_rates_skip_month_boundaries(spark):
    first = midnight(dt.date(2018, 7, 1))
    rows = [(1, 1, 100, first, 20180701), (2, 1, 100, first + 1, 20180701), (3, 1, 100, first + 2, 20180701),
            (4, 2, 100, first - 1, 20180630)]
    got = {(r.month, r.seller_id): (r.buyers, r.repeat_buyers, r.ratio)
           for r in od.monthly_repeat_buyer_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(201807, 100): (1, 1, 1.0), (201806, 100): (1, 0, 0.0)}


def test_monthly_activity_ratios_carry_into_next_month(spark):
    rows = [(1, 1, 9, 0, 20181205), (2, 1, 9, 0, 20181206), (3, 2, 9, 0, 20190115)]
    got = {(r.user_id, r.month): (r.orders, r.previous_orders, r.ratio)
           for r in od.monthly_activity_ratios(spark.createDataFrame(rows, SCHEMA), 201901).collect()}
    assert got == {(1, 201812): (2, 0, None), (1, 201901): (0, 2, 0.0), (2, 201901): (1, 0, None)}


def test_quantiles_within_rank_error(spark, data_dir):
    import pandas as pd

    folder = f"{data_dir}/sf0.01"
    orders = pd.read_parquet(f"{folder}/user_orders.parquet")
    orders = orders[orders.user_id.notna()]
    orders["month"] = orders.day // 100
    per = orders.groupby(["month", "user_id"]).size()
    for r in jobs.order_count_quantiles(spark, folder).collect():
        dist = sorted(per.loc[r.month].tolist())
        n = len(dist)
        assert r.buyers == n
        ranks = [i for i, v in enumerate(dist, 1) if v == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= max(1, 0.01 * n)
