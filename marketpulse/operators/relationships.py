"""The trading-relationship graph and the jobs built on it.

``intimacy(u, v)`` is the share of u's orders that were with v, either way
round.  Every order between two different users becomes two directed rows,
so one grouped count gives ``between(u, v)``, and u's total is the sum of
its rows: no self-join and no per-user window over a hot seller's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.ratios import ratio4
from marketpulse.operators.keys import with_ordered_index

DEFAULT_GIVERS = 1000
DEFAULT_MAX_DEGREE = 1000
DEFAULT_GROUP_SIZE = 20
DEFAULT_RECOMMENDATIONS = 50
# Rows of buyer and co-buyer that one task of the user groups should count.
PAIR_ROWS_PER_TASK = 1_000_000


def trade_orders(orders: DataFrame) -> DataFrame:
    """Orders with a known buyer who is not the seller."""
    return orders.where(
        F.col("user_id").isNotNull()
        & F.col("topic_user_id").isNotNull()
        & (F.col("user_id") != F.col("topic_user_id"))
    ).select("order_id", F.col("user_id").alias("buyer"), F.col("topic_user_id").alias("seller"))


def relationship_graph(orders: DataFrame) -> DataFrame:
    """Directed edges (u, v) with orders_between, intimacy and whether u bought from v.

    Copies of an order count once (distinct ``order_id``).  Users' totals are
    checkpointed and shuffled again on their own, so adaptive execution can
    split the edges of a hot seller in the join.
    """
    trades = trade_orders(orders)
    directed = trades.select(
        "order_id",
        F.explode(
            F.array(
                F.struct(F.col("buyer").alias("u"), F.col("seller").alias("v"), F.lit(True).alias("bought")),
                F.struct(F.col("seller").alias("u"), F.col("buyer").alias("v"), F.lit(False).alias("bought")),
            )
        ).alias("e"),
    ).select("order_id", "e.*")
    edges = directed.groupBy("u", "v").agg(
        F.count_distinct("order_id").alias("orders_between"), F.max("bought").alias("u_bought_from_v")
    ).checkpoint()
    totals = edges.groupBy("u").agg(F.sum("orders_between").alias("total")).repartition("total", "u").checkpoint()
    return edges.join(totals, "u").select(
        F.col("u").alias("user_id"),
        F.col("v").alias("other_user_id"),
        "orders_between",
        ratio4(F.col("orders_between"), F.col("total")).alias("intimacy"),
        "u_bought_from_v",
    )


def user_intimacy(graph: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per user, its partners with their intimacy, strongest first (ties by smaller id)."""
    edges = graph if threshold is None else graph.where(F.col("intimacy") >= F.lit(float(threshold)))
    lists = edges.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("intimacy")).alias("k"), F.col("other_user_id").alias("v")))).alias("l")
    )
    return lists.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.transform("l", lambda x: F.struct(x["v"].alias("user_id"), (-x["k"] + F.lit(0.0)).alias("intimacy"))).alias(
            "intimacies"
        ),
    )


def giver_quality_all(graph: DataFrame) -> DataFrame:
    """Per seller: the exact sum of the four-decimal intimacy its buyers feel towards it."""
    towards = graph.where("u_bought_from_v").select(
        F.col("other_user_id").alias("seller"), F.col("intimacy").cast("decimal(10,4)").alias("intimacy")
    )
    return towards.groupBy("seller").agg(F.sum("intimacy").cast("double").alias("quality"))


def giver_quality(graph: DataFrame, k: int = DEFAULT_GIVERS) -> DataFrame:
    """The k sellers of highest quality (ties by smaller id), ids as text."""
    top = giver_quality_all(graph).orderBy(F.desc("quality"), F.asc("seller")).limit(k)
    return top.select(F.col("seller").cast("string").alias("user_id"), "quality")


def shared_sellers(orders: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE, rows_per_task: int = PAIR_ROWS_PER_TASK) -> DataFrame:
    """For buyers u and v the number of sellers that both bought from, skipping sellers with too many buyers.

    Each buyer gets the lists of its sellers' buyers and counts the others in
    them.  There are as many tasks as it takes for each to unfold about
    ``rows_per_task`` rows, and the others of a buyer who meets more than that
    are dealt out over several ``part``s.
    """
    pairs = (
        orders.where(F.col("user_id").isNotNull() & F.col("topic_user_id").isNotNull())
        .select(F.col("topic_user_id").alias("seller"), F.col("user_id").alias("buyer"))
        .distinct()
        .checkpoint()
    )
    degree = pairs.groupBy("seller").agg(F.count(F.lit(1)).alias("degree"))
    kept = pairs.join(degree.where(F.col("degree") <= max_degree), "seller").checkpoint()
    met = kept.groupBy("buyer").agg(F.sum("degree").alias("met"))
    unfolded = kept.agg(F.sum("degree")).first()[0] or 0
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism, int(unfolded // rows_per_task) + 1)
    busy = met.where(F.col("met") > rows_per_task).select("buyer", F.ceil(F.col("met") / rows_per_task).cast("int").alias("parts"))
    members = kept.join(busy, "buyer", "left").select("seller", F.struct("buyer", F.coalesce("parts", F.lit(1)).alias("parts")).alias("member"))
    lists = members.repartition(tasks, "seller").groupBy("seller").agg(F.collect_list("member").alias("members"))
    of_part = F.filter("others", lambda v: F.pmod(F.xxhash64(v), F.col("parts")) == F.col("part"))
    dealt = (
        lists.select(F.col("members.buyer").alias("others"), F.inline("members"))
        .select("buyer", "parts", "others", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select(F.col("buyer").alias("u"), "part", F.when(F.col("parts") == 1, F.col("others")).otherwise(of_part).alias("others"))
    )
    met_others = dealt.repartition(tasks, "u", "part").select("u", "part", F.explode("others").alias("v")).where("u != v")
    return met_others.groupBy("u", "part", "v").agg(F.count(F.lit(1)).cast("int").alias("group_num"))


def user_groups(orders: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE, k: int = DEFAULT_GROUP_SIZE) -> DataFrame:
    """Per buyer, the k other buyers sharing the most sellers, skipping sellers with too many buyers.

    Sellers above ``max_degree`` distinct buyers are left out by definition,
    which bounds a seller's list of buyers.  At most k rows of each part of a
    buyer's others leave the task that counts them.
    """
    counts = shared_sellers(orders, max_degree)
    order = [F.desc("group_num"), F.asc("v")]
    best = counts.withColumn("rn", F.row_number().over(Window.partitionBy("u", "part").orderBy(*order))).where(F.col("rn") <= k)
    top = best.withColumn("rn", F.row_number().over(Window.partitionBy("u").orderBy(*order))).where(F.col("rn") <= k)
    lists = top.groupBy("u").agg(F.sort_array(F.collect_list(F.struct("rn", "v", "group_num"))).alias("l"))
    return lists.select(
        F.col("u").cast("string").alias("user_id"),
        F.transform("l", lambda x: F.struct(x["v"].alias("group_user_id"), x["group_num"].alias("group_num"))).alias(
            "groups"
        ),
    )


def rank_within(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """1-based rank of each row inside its group by a unique ``order`` column, without a per-group window.

    Rows get a gap-free global index in (group, order) order from a range-
    partitioned sort, which splits even a group holding a third of the rows
    over many tasks; a row's rank is its index minus its group's first
    index.
    """
    indexed = with_ordered_index(df, "_idx", [F.asc(group), F.asc(order)], tie_breakers=[group, order])
    firsts = indexed.groupBy(group).agg(F.min("_idx").alias("_first"))
    return indexed.join(firsts, group).select(*df.columns, (F.col("_idx") - F.col("_first") + 1).alias(name))


def relationship_recommend(
    graph: DataFrame,
    orders: DataFrame,
    topics: DataFrame,
    giver_k: int = DEFAULT_GIVERS,
    k: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """Top k listings per user from high-quality sellers the user is close to, minus what they ordered.

    A topic of giver g scores intimacy(u, g) * quality(g), the same for all
    of g's topics, so ties fall to the smaller topic id.  For each (u, g)
    only g's first k + c(u, g) topics by id can make u's list, where
    c(u, g) counts g's topics u already ordered; those ranks are generated
    and equi-joined to the ranked topics, which keeps the candidate set
    bounded by k per (user, giver) plus the user's own orders.
    """
    givers = giver_quality(graph, giver_k).select(F.col("user_id").cast("long").alias("g"), "quality")

    close = graph.where(F.col("intimacy") > 0).select(
        F.col("user_id").alias("u"), F.col("other_user_id").alias("g"), "intimacy"
    )
    weights = close.join(givers, "g").select("u", "g", (F.col("intimacy") * F.col("quality")).alias("score"))

    giver_topics = topics.select(F.col("user_id").alias("g"), "topic_id").join(givers, "g", "left_semi")
    ranked = rank_within(giver_topics, "g", "topic_id", "r")

    ordered = (
        orders.where(F.col("user_id").isNotNull() & F.col("topic_id").isNotNull())
        .select(F.col("user_id").alias("u"), "topic_id")
        .distinct()
    )
    owned_ordered = ordered.join(giver_topics, "topic_id").groupBy("u", "g").agg(F.count(F.lit(1)).alias("c"))

    limits = weights.join(owned_ordered, ["u", "g"], "left").withColumn(
        "lim", F.lit(int(k)) + F.coalesce(F.col("c"), F.lit(0))
    )
    ranks = limits.select("u", "g", "score", F.explode(F.sequence(F.lit(1), F.col("lim").cast("int"))).alias("r"))
    candidates = ranks.join(ranked, ["g", "r"]).select("u", "topic_id", "score")
    fresh = candidates.join(ordered, ["u", "topic_id"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("topic_id"))
    top = fresh.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select(
        F.col("u").alias("user_id"), F.col("position").cast("int").alias("position"), "topic_id", "score"
    )
