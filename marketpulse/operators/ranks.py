"""Ranks of traders in the graph of who buys from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators.relationships import trade_orders

DAMPING = 0.85
# Sellers of one buyer that one task of the rank iteration should handle.
SELLERS_PER_SLICE = 100_000


def trader_rank(orders: DataFrame, tolerance: float = 1e-5, steps: int = 8) -> DataFrame:
    """Rank of every trader: ``rank(v) = (1 - d) / n + d * (sum of its buyers' ranks by share of their orders + R / n)``.

    ``d`` is 0.85 and R the summed rank of traders who never bought.  R only
    scales all ranks alike, so the sums ``y(v) = 1 + d * sum(share * y(buyer))``
    are worked out and divided by their total in the end.

    Each round applies ``steps`` sums in one plan and writes the result.  Along with y
    goes its latest increase.  Where increases shrank by at least the factor q everywhere
    in a round, they go on shrinking so, which bounds what is still missing from
    any y; the rounds end when that is at most ``tolerance`` of it.  A buyer
    with very many sellers is cut into slices.
    """
    trades = trade_orders(orders)
    edges = trades.groupBy("buyer", "seller").agg(F.count_distinct("order_id").alias("orders")).checkpoint()
    buyers = edges.groupBy("buyer").agg(
        F.sum("orders").alias("total"), F.ceil(F.count(F.lit(1)) / SELLERS_PER_SLICE).cast("int").alias("slices")
    ).repartition("total", "buyer").checkpoint()
    shares = edges.join(buyers, "buyer").select(
        "buyer", F.expr("pmod(hash(seller), slices)").alias("slice"), "seller", (DAMPING * F.col("orders") / F.col("total")).alias("share")
    ).checkpoint()
    sellers = edges.select(F.col("seller").alias("user_id")).distinct()
    traders = buyers.select(F.col("buyer").alias("user_id"), "slices").join(sellers, "user_id", "full").select(
        "user_id", F.coalesce("slices", F.lit(0)).alias("slices")
    ).checkpoint()

    base = traders.select("user_id", "slices", F.lit(1.0).alias("y"), F.lit(0.0).alias("added"))
    state = base.withColumn("added", F.lit(1.0))
    while True:
        after = state
        for _ in range(steps):
            sent = after.where("slices > 0").select(
                F.col("user_id").alias("buyer"), "y", "added", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
            )
            given = shares.join(sent, ["buyer", "slice"]).select(
                F.col("seller").alias("user_id"), F.lit(0).alias("slices"), (F.col("share") * F.col("y")).alias("y"), (F.col("share") * F.col("added")).alias("added")
            )
            after = base.union(given).groupBy("user_id").agg(*(F.sum(c).alias(c) for c in ("slices", "y", "added"))).withColumn(
                "slices", F.col("slices").cast("int")
            )
        after = after.checkpoint()
        before = state.select("user_id", F.col("y").alias("y_before"), F.col("added").alias("added_before"))
        shrunk = F.when(F.col("added") > 0, F.coalesce(F.try_divide("added", "added_before"), F.lit(float("inf"))))
        factor, growth = after.join(before, "user_id").agg(F.max(shrunk), F.max((F.col("y") - F.col("y_before")) / F.col("y"))).first()
        state = after
        if not factor or factor < 1 and growth * factor / (1 - factor) <= tolerance:
            break
    total = state.agg(F.sum("y")).first()[0]
    return state.select("user_id", (F.col("y") / F.lit(total)).alias("rank"))
