"""With half of the rows on one key, no task of a join gets them all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import relationships

DAY = dt.date(2024, 3, 5)
ROWS = 200_000
# Thresholds that fit small test data; a cluster's own suit its own sizes.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rows_per_task(joined) -> list[int]:
    # The checksum keeps all columns in the join, as a real use would.
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*joined.columns)))
    return [r.n for r in tasks.collect()]


def test_edges_of_a_hot_seller_are_split(spark, small_partitions):
    orders = spark.range(0, ROWS // 2, 1, 16).select(
        F.col("id").alias("order_id"), F.xxhash64("id").alias("user_id"), F.lit(0).cast("long").alias("topic_user_id")
    )
    tasks = rows_per_task(relationships.relationship_graph(orders))
    assert sum(tasks) == ROWS and max(tasks) < ROWS / 2


def test_co_buyers_are_counted_in_bounded_tasks(spark):
    # Buyer 0 buys from all 100 sellers, each of which has 50 buyers of its own.
    orders = spark.range(100 * 51).select(
        F.col("id").alias("order_id"), F.expr("if(id % 51 = 0, 0, id)").alias("user_id"), F.expr("id div 51").alias("topic_user_id")
    )
    tasks = rows_per_task(relationships.shared_sellers(orders, rows_per_task=2_000))
    assert sum(tasks) == 100 * 51 * 50 and max(tasks) < 5 * 2_000
    groups = {r.user_id: [tuple(g) for g in r.groups] for r in relationships.user_groups(orders).collect()}
    assert groups["0"] == [(v, 1) for v in range(1, 21)] and groups["1"] == [(v, 1) for v in [0, *range(2, 21)]]
