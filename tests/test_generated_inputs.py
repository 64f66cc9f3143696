"""Generated tables (all made up for the test) run through the jobs and their reference SQL.

The inputs are built to hit the edges: copies of orders, null buyers,
self-trades, a seller with a large share of orders, orders at exactly
midnight and late partitions; request texts in every layout, impossible
days and odd thresholds; gateway lines with unknown months, missing
fields and truncation.
"""

import datetime as dt
import importlib
import random

import duckdb
import pytest

from marketpulse.plans.sql import reference_sql
from tests.conftest import as_rows

ORDER_SCHEMA = ("order_id long, user_id long, topic_user_id long, topic_id long, quantity int, amount_cents long, "
                "status string, order_ctime long, day int")
TOPIC_SCHEMA = ("topic_id long, user_id long, title string, tags array<string>, price_cents long, topic_ctime long, "
                "status string")


def _orders(rnd):
    base = int(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = []
    for oid in range(1, 2001):
        buyer = rnd.choice([None] + list(range(1, 50)))
        seller = rnd.choice([1, 2, 88, 88, 88] + list(range(3, 30)))
        t = base + rnd.choice([0, 86400 * 30, 86400 * 61]) if rnd.random() < 0.05 else base + rnd.randint(0, 86400 * 100)
        stamp = dt.datetime.fromtimestamp(t, dt.timezone.utc) + dt.timedelta(days=2 if rnd.random() < 0.02 else 0)
        row = (1000 + oid, buyer, seller, 500 + rnd.randint(0, 60), rnd.randint(1, 3), rnd.randint(100, 9999),
               rnd.choice(["paid", "shipped", "finished", "refunded", "cancelled"]), t, int(stamp.strftime("%Y%m%d")))
        rows.append(row)
        if rnd.random() < 0.03:
            rows.append(row)
    topics = [(500 + i, rnd.choice([1, 2, 88] + list(range(3, 30))), f"t{i}", ["x"], 100, base, "on_sale")
              for i in range(61)]
    return rows, topics


def _compare(spark, folder, tables, names, modules):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    mods = [importlib.import_module(f"marketpulse.plans.{m}") for m in modules]
    for name in names:
        fn = next(getattr(m, name) for m in mods if hasattr(m, name))
        got = as_rows(fn(spark, folder).collect())
        want = as_rows(con.execute(reference_sql()[name]).fetchall())
        assert got == want, name


def _day(rnd):
    y, m, d = rnd.choice([2024, 2026, 1999]), rnd.randint(0, 13), rnd.randint(0, 32)
    compact = f"{y:04d}{m:02d}{d:02d}"
    return rnd.choice([None, "", compact, f"{y:04d}-{m:02d}-{d:02d}", f"{y:04d}/{m:02d}/{d:02d}", compact[:5],
                       " " + compact, f"{y}-{m}-{d}", "2026-02-29", "2024-02-29", "2026/11/31", "abcdefgh"])


@pytest.mark.parametrize("seed", [11, 12])
def test_generated_requests(spark, tmp_path, seed, monkeypatch):
    # Only the parameters are compared: there are no tables to report on.
    monkeypatch.setattr("marketpulse.plans.requests.requested_reports", lambda *_: None)
    rnd = random.Random(seed)
    rows = []
    for i in range(1500):
        rows.append((
            i, rnd.choice(["click_rate", "return_ratio", "active_ratio", "other"]), _day(rnd), _day(rnd),
            rnd.choice([None, "", "202611", "2026-11", "2026/11", "20261115", "202613", "2026-1", "abc", "2026/00"]),
            rnd.choice([None, "", "0.7", "1.2.3", "-1", "12", ".5", "5.", "abc", " 1", "-0.25", "1e3", "--1"]),
            dt.datetime(2026, 12, rnd.randint(1, 28), rnd.randint(0, 23), tzinfo=dt.timezone.utc),
        ))
    folder = str(tmp_path)
    schema = ("request_id long, job string, startday string, endday string, month string, threshold string, "
              "requested_at timestamp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/run_requests.parquet")
    names = ["report_run_plan", "normalized_request_days", "request_day_spines", "trailing_days", "shifted_days",
             "month_starts", "numeric_thresholds"]
    _compare(spark, folder, ["run_requests"], names, ["requests"])
