"""Streaming jobs give the batch answer across batching, restarts and replays."""

import collections

import pyarrow.parquet as pq
import pytest

from marketpulse.operators import exposures as ex
from marketpulse.sources import upserts
from marketpulse.streaming import jobs


def split_table(src, folder, parts, order_by=None):
    """Write a table as several files, as if it arrived in pieces (optionally in a given order)."""
    table = pq.read_table(src)
    if order_by is not None:
        table = table.sort_by(order_by)
    n = table.num_rows
    folder.mkdir()
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def stage(paths, folder):
    folder.mkdir(exist_ok=True)
    for p in paths:
        (folder / p.name).write_bytes(p.read_bytes())


def counter(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_exposure_stream_restarts(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01/rank_log.parquet"
    pieces = split_table(src, tmp_path / "pieces", 6)
    inbox, out, ck = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ck")
    stage(pieces[:2], inbox)
    jobs.exposure_stream(spark, str(inbox), out, ck, max_files_per_trigger=1)
    stage(pieces[2:], inbox)
    jobs.exposure_stream(spark, str(inbox), out, ck, max_files_per_trigger=2)
    jobs.exposure_stream(spark, str(inbox), out, ck)  # nothing new: nothing added
    cols = ["log_day", "user_id", "topic_id", "request_time"]
    got = spark.read.schema(jobs.EXPOSURE_SCHEMA).parquet(out).select(*cols).collect()
    want = ex.extract_exposures(spark.read.parquet(src)).select(*cols).collect()
    assert counter(got) == counter(want)


def test_order_upserts_survive_replays(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01/user_orders.parquet"
    pieces = split_table(src, tmp_path / "pieces", 5, order_by="order_ctime")
    inbox, table, ck = tmp_path / "inbox", str(tmp_path / "orders"), str(tmp_path / "ck")
    stage(pieces[:3], inbox)
    jobs.order_upsert_stream(spark, str(inbox), table, ck, max_files_per_trigger=1)
    # A copy of an early piece arrives much later, next to the rest.
    stage(pieces[3:], inbox)
    (inbox / "late-copy.parquet").write_bytes(pieces[0].read_bytes())
    jobs.order_upsert_stream(spark, str(inbox), table, ck)
    rows = spark.read.parquet(table).collect()
    source = spark.read.parquet(src)
    assert len(rows) == len({r.order_id for r in rows}) == source.select("order_id").distinct().count()
    # Replaying a batch by hand changes nothing.
    upserts.merge_new_keys(spark, source, table, "order_id", "day")
    assert spark.read.parquet(table).count() == len(rows)


def test_action_counts_count_redelivered_once(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01/topic_actions.parquet"
    pieces = split_table(src, tmp_path / "pieces", 4)
    inbox, store, ck = tmp_path / "inbox", str(tmp_path / "store"), str(tmp_path / "ck")
    stage(pieces[:2], inbox)
    jobs.action_count_stream(spark, str(inbox), store, ck)
    stage(pieces[2:], inbox)
    (inbox / "again.parquet").write_bytes(pieces[1].read_bytes())
    jobs.action_count_stream(spark, str(inbox), store, ck, max_files_per_trigger=1)
    got = {(r.day, r.action_type): r.actions for r in jobs.action_counts(spark, store).collect()}
    import pandas as pd
    a = pd.read_parquet(src)
    a["d"] = pd.to_datetime(a.action_time, utc=True).dt.date
    want = a.groupby(["d", "action_type"]).action_id.nunique().to_dict()
    assert got == want


def test_order_stream_failure_after_write_is_replayed_once(spark, data_dir, tmp_path, monkeypatch):
    src = f"{data_dir}/sf0.01/user_orders.parquet"
    pieces = split_table(src, tmp_path / "pieces", 3)
    inbox, table, ck = tmp_path / "inbox", str(tmp_path / "orders"), str(tmp_path / "ck")
    stage(pieces, inbox)
    real = upserts.merge_new_keys
    state = {"failed": False}

    def merge_then_fail(*args, **kwargs):
        real(*args, **kwargs)
        if not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped after writing, before the batch was recorded")

    monkeypatch.setattr(upserts, "merge_new_keys", merge_then_fail)
    with pytest.raises(Exception):
        jobs.order_upsert_stream(spark, str(inbox), table, ck, max_files_per_trigger=1)
    monkeypatch.setattr(upserts, "merge_new_keys", real)
    jobs.order_upsert_stream(spark, str(inbox), table, ck, max_files_per_trigger=1)
    rows = spark.read.parquet(table)
    n = spark.read.parquet(src).select("order_id").distinct().count()
    assert rows.count() == rows.select("order_id").distinct().count() == n
