"""Relationship jobs: the intimacy graph, givers, co-buyer groups, recommendations and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse import session as ss
from marketpulse.operators import ranks
from marketpulse.operators import relationships as rl
from marketpulse.sources import sinks
from marketpulse.sources.tables import read_table

EDGE_SCHEMA = "user_id bigint, other_user_id bigint, orders_between bigint, intimacy double, u_bought_from_v boolean"
QUALITY_SCHEMA = "user_id string, quality double"
INTIMACY_SCHEMA = "user_id string, intimacies array<struct<user_id:bigint,intimacy:double>>"
GROUP_SCHEMA = "user_id string, groups array<struct<group_user_id:bigint,group_num:int>>"


def _orders(spark, root) -> DataFrame:
    ss.use_utc(spark)
    return read_table(spark, root, "user_orders")


def write_graph(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the edge table once and return it as written (lineage cut)."""
    sinks.write_new_parquet(rl.relationship_graph(_orders(spark, root)), f"{out}/edges")
    return sinks.read_parquet(spark, f"{out}/edges", EDGE_SCHEMA)


def relationship_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the directed intimacy graph, then giver quality and user groups from it.

    Everything is written under ``out`` (a new folder): ``edges``,
    ``giver_quality`` and ``user_groups``.  Returns the edges.
    """
    out = out or ss.new_run_path(spark, "relationships")
    edges = write_graph(spark, root, out)
    sinks.write_new_parquet(rl.giver_quality(edges), f"{out}/giver_quality")
    sinks.write_new_parquet(rl.user_groups(_orders(spark, root)), f"{out}/user_groups")
    return edges.select("user_id", "other_user_id", "orders_between", "intimacy")


def user_intimacy(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Per user, trading partners with their intimacy, strongest first."""
    return rl.user_intimacy(rl.relationship_graph(_orders(spark, root)), threshold)


def giver_quality(spark: SparkSession, root: str, k: int = rl.DEFAULT_GIVERS) -> DataFrame:
    """The k sellers whose buyers feel the most summed intimacy towards them."""
    return rl.giver_quality(rl.relationship_graph(_orders(spark, root)), k)


def user_groups(spark: SparkSession, root: str, max_degree: int = rl.DEFAULT_MAX_DEGREE,
                k: int = rl.DEFAULT_GROUP_SIZE) -> DataFrame:
    """Per buyer, the other buyers sharing the most sellers."""
    return rl.user_groups(_orders(spark, root), max_degree, k)


def relationship_recommend(spark: SparkSession, root: str, giver_k: int = rl.DEFAULT_GIVERS,
                           k: int = rl.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """Listings of close high-quality sellers, minus listings the user already ordered."""
    orders = _orders(spark, root)
    edges = write_graph(spark, root, ss.new_run_path(spark, "recommend-graph"))
    return rl.relationship_recommend(edges, orders, read_table(spark, root, "topics"), giver_k, k)


def _export(spark, docs: DataFrame, schema: str, name: str, out: str | None) -> DataFrame:
    out = out or ss.new_run_path(spark, f"export-{name}")
    sinks.write_documents(docs, out)
    return spark.read.schema(schema).json(out)


def quality_giver_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top givers and their quality as JSON-lines search documents."""
    return _export(spark, giver_quality(spark, root), QUALITY_SCHEMA, "quality-givers", out)


def intimacy_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's intimacy list as a JSON-lines search document."""
    return _export(spark, user_intimacy(spark, root), INTIMACY_SCHEMA, "intimacy", out)


def group_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each buyer's group list as a JSON-lines search document."""
    return _export(spark, user_groups(spark, root), GROUP_SCHEMA, "groups", out)


def trader_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank traders by how much of all buying leads to them; buyers who are bought from a lot count for more."""
    return ranks.trader_rank(_orders(spark, root))
