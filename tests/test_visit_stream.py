"""Visits kept by a stream equal those of one batch, whatever order events arrive in."""

import datetime as dt
import random

from marketpulse.operators import journeys
from marketpulse.streaming import jobs

SCHEMA = "distinct_id string, event string, time timestamp, day int, properties struct<topic_id:bigint>"


def test_late_events_join_and_lengthen_visits(spark, tmp_path):
    """Invented events around midnight, in random order, with repeats, a stop after every file and a visit over three days."""
    rnd = random.Random(9)
    midnight = dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc)
    rows = [("long", "ViewTopic", midnight + dt.timedelta(minutes=25 * i), 20261003, None) for i in range(-60, 60)]
    for _ in range(250):
        minutes = rnd.choice([rnd.randint(-90, 90), rnd.randint(-4000, 4000)])
        rows.append((rnd.choice("ab"), rnd.choice(["ViewTopic", "Search", "PayOrder"]), midnight + dt.timedelta(minutes=minutes), 20261003, (minutes,)))
    rnd.shuffle(rows)
    source, folder, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    size = 75
    for start in range(0, len(rows), size):
        arrived = rows[start : start + size] + rnd.sample(rows[: start + size], 10)
        spark.createDataFrame(arrived, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.visit_stream(spark, source, folder, checkpoint)
        expected = journeys.app_visits(spark.createDataFrame(rows[: start + size], SCHEMA).union(spark.createDataFrame(arrived, SCHEMA)))
        assert sorted(map(tuple, jobs.visits(spark, folder).collect())) == sorted(map(tuple, expected.collect()))
