"""Properties: rounding on exact binary values, day-by-day additivity, ratio ranges."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketpulse.functions.ratios import ratio4
from marketpulse.operators import orders as od
from marketpulse.plans import clicks as jobs


def half_even4(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)) + 0.0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**6)), min_size=1, max_size=300))
def test_ratio4_rounds_exact_binary_half_even(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio4(F.col("a"), F.col("b"))).collect()]
    assert got == [half_even4(a / b) for a, b in pairs]


def test_ratio4_ties():
    # Binary values just below or above the printed tie decide the direction.
    assert half_even4(1 / 32) == 0.0312 and half_even4(1 / 160) == 0.0063 and half_even4(3 / 160) == 0.0187


def test_multi_day_run_is_union_of_single_days(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    start, end = dt.date(2026, 10, 10), dt.date(2026, 10, 14)
    whole = {tuple(r) for r in jobs.click_rate_components(spark, folder, start, end).collect()}
    parts = set()
    for i in range((end - start).days + 1):
        d = start + dt.timedelta(days=i)
        parts |= {tuple(r) for r in jobs.click_rate_components(spark, folder, d, d).collect()}
    assert whole == parts and len(whole) == 10


def test_repeat_ratios_in_unit_interval(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.01/user_orders.parquet")
    kept = od.repeat_buyer_sellers(orders, 0.0).collect()
    assert kept and all(0.0 < r.ratio <= 1.0 and r.repeat_buyers > 1 for r in kept)
