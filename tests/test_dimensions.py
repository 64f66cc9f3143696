"""Surrogate keys and ordered indexes are gap-free under any partitioning."""

import datetime as dt

import pytest
from marketpulse.plans import dimensions


def test_job_keys_cover_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    topics = spark.read.parquet(f"{folder}/topics.parquet")
    sk = dimensions.surrogate_keys(spark, folder, 5).collect()
    assert sorted(r.sk for r in sk) == list(range(6, 6 + topics.count()))
    idx = dimensions.ordered_index(spark, folder).collect()
    assert sorted(r.idx for r in idx) == list(range(1, spark.read.parquet(f"{folder}/users.parquet").count() + 1))
    times = [r.user_ctime for r in sorted(idx, key=lambda r: r.idx)]
    nulls = sum(t is None for t in times)
    assert all(t is None for t in times[:nulls]) and times[nulls:] == sorted(times[nulls:])
    dim = dimensions.user_dimension(spark, folder, load_time="2027-01-01").collect()
    users = spark.read.parquet(f"{folder}/users.parquet").select("user_id").distinct().count()
    assert len(dim) == users == len({r.user_id for r in dim})
    assert sorted(r.sk for r in dim) == list(range(1, users + 1))
    assert {r.dim_invalid_time for r in dim} == {None}


def test_validity_stamps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    vf = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = dimensions.validity_stamps(spark, folder, vf, None).select("dim_valid_time", "dim_invalid_time").distinct().collect()
    assert len(rows) == 1 and rows[0].dim_invalid_time is None
    assert rows[0].dim_valid_time.replace(tzinfo=dt.timezone.utc) == vf or rows[0].dim_valid_time == vf.replace(tzinfo=None)


def test_refresh_keeps_versions_and_keys(spark):
    schema = "user_id long, user_ctime long, nickname string, gender string, city string, register_channel string"
    old = [(1, 5, "a", None, "x", "w"), (2, 5, "b", "f", None, "w"), (3, 5, "c", "f", "x", "w"), (4, None, "d", None, None, None)]
    new = [(1, 5, "a", None, "x", "w"), (2, 5, "b", "f", "y", "w"), (4, None, "d", None, None, None), (9, 6, "n", None, None, "w"), (9, 6, "n", None, None, "w")]
    t1, t2, t3 = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    first = dimensions.load_user_dimension(spark, spark.createDataFrame(old, schema), t1)
    second = dimensions.refresh_user_dimension(spark, first, spark.createDataFrame(new, schema), t2)
    again = dimensions.refresh_user_dimension(spark, second, spark.createDataFrame(new, schema), t3)
    rows = sorted(second.collect())
    assert sorted(again.collect()) == rows and [r.sk for r in rows] == [1, 2, 3, 4, 5, 6]
    assert {r.sk: r.user_id for r in first.collect()}.items() <= {r.sk: r.user_id for r in rows}.items()
    spans = {(r.user_id, r.city, r.dim_valid_time, r.dim_invalid_time) for r in rows}
    assert spans == {(1, "x", t1, None), (2, None, t1, t2), (2, "y", t2, None), (3, "x", t1, t2), (4, None, t1, None), (9, None, t2, None)}
