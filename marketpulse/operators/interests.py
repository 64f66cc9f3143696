"""Recommendations from the product categories that a user engages with."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.operators.keys import with_ordered_index


def _subsets(categories: Column) -> Column:
    """All subsets of a sorted array, each sorted, without the empty one."""
    none = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(categories, none, lambda found, c: F.concat(found, F.transform(found, lambda part: F.concat(part, F.array(c)))))
    return F.filter(grown, lambda part: F.size(part) > 0)


def listings_by_shared_categories(topics: DataFrame, categories: DataFrame) -> DataFrame:
    """Listings on sale under every ``shared`` subset of their categories, newest first within each.

    ``number`` is gap-free over all rows.  The numbers come from one sort over
    all listings, so no subset is sorted by a single task.
    """
    sets = categories.groupBy("topic_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    on_sale = topics.where(F.col("status") == "on_sale").select("topic_id", "topic_ctime").join(sets, "topic_id")
    shared = on_sale.select(F.explode(_subsets(F.col("categories"))).alias("shared"), "topic_id", "topic_ctime")
    order = [F.asc("shared"), F.desc("topic_ctime"), F.asc("topic_id")]
    return with_ordered_index(shared, "number", order, tie_breakers=["topic_id"])


def shared_interests(interests: DataFrame, shared: DataFrame) -> DataFrame:
    """Each user's subsets of categories with interest that listings have, with the summed interest as ``score``.

    Subsets grow by one category at a time and go on only if a listing has
    them, so a user meets no more subsets than there are among the listings.
    """
    known = shared.select("shared")
    longest = known.agg(F.max(F.size("shared"))).first()[0] or 0
    by_user = interests.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("category", "interest"))).alias("rest"))
    grown = by_user.select("user_id", F.array().cast("array<string>").alias("shared"), F.lit(0.0).alias("score"), "rest")
    found = grown.select("user_id", "shared", "score").limit(0)
    for _ in range(longest):
        grown = grown.select("user_id", "shared", "score", "rest", F.posexplode("rest").alias("at", "next")).select(
            "user_id",
            F.concat("shared", F.array("next.category")).alias("shared"),
            (F.col("score") + F.col("next.interest")).alias("score"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        ).join(known, "shared", "left_semi").checkpoint()
        found = found.union(grown.select("user_id", "shared", "score"))
    return found


def interest_recommendations(ratings: DataFrame, topics: DataFrame, categories: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` listings on sale that fit a user's categories best, other than own and rated ones.

    A user's interest in a category is the sum of the ratings given to its
    listings, and a listing scores the sum over its categories.  Ties go to
    newer listings, then to smaller ids.

    Users meet the categories that they share with listings, not listings.
    A listing scores at least the interest in any of its categories, so of all
    listings with the same shared categories only the newest ``k`` and as many
    more as the user must not get can matter.  Shared categories with less
    interest than others that already offer ``k`` listings cannot matter at all.
    """
    listed = listings_by_shared_categories(topics, categories).checkpoint()
    shared = listed.groupBy("shared").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("listings")).checkpoint()
    interests = ratings.join(categories, "topic_id").groupBy("user_id", "category").agg(F.sum("rating").alias("interest")).where("interest > 0")
    barred = ratings.select("user_id", "topic_id").union(topics.where("user_id is not null").select("user_id", "topic_id")).distinct()
    barred_in = barred.join(listed.select("topic_id", "shared"), "topic_id").groupBy("user_id", "shared").agg(F.count(F.lit(1)).alias("barred"))
    wanted = shared_interests(interests, shared).join(shared, "shared").join(barred_in, ["user_id", "shared"], "left").fillna(0, ["barred"])
    enough = F.max(F.when(F.col("listings") - F.col("barred") >= k, F.col("score"))).over(Window.partitionBy("user_id"))
    chosen = wanted.withColumn("enough", enough).where("enough is null or score >= enough")
    last = F.col("first") + F.least("listings", k + F.col("barred")) - 1
    numbers = chosen.select("user_id", "score", F.explode(F.sequence("first", last)).alias("number"))
    found = numbers.join(listed.drop("shared"), "number").groupBy("user_id", "topic_id", "topic_ctime").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("topic_ctime"), F.asc("topic_id"))
    free = found.join(barred, ["user_id", "topic_id"], "left_anti")
    top = free.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    return top.select("user_id", F.col("position").cast("int").alias("position"), "topic_id", "score")


def liked_together(actions: DataFrame, categories: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Sets of two or more categories that at least ``min_share`` of the users like together.

    Only users who like a listing with a category count.  ``support`` is a set's share of them,
    and ``lift`` says how many times more often that is than if its categories were liked independently.
    """
    liked = actions.where("action_type = 'like'").select("user_id", "topic_id").distinct()
    baskets = liked.join(categories, "topic_id").groupBy("user_id").agg(F.collect_set("category").alias("items")).checkpoint()
    users = baskets.count()
    # The search rounds its own limit up, so it is given a slightly lower one and the exact limit follows.
    found = FPGrowth(minSupport=min_share * (1 - 1e-9)).fit(baskets).freqItemsets.checkpoint()
    found = found.where(F.col("freq") >= F.lit(Decimal(str(min_share)) * users)).withColumn("support", F.col("freq") / F.lit(users))
    alone = found.where("size(items) = 1").select(F.col("items")[0].alias("category"), F.col("support").alias("alone"))
    sets = found.where("size(items) > 1").select(F.array_sort("items").alias("categories"), F.col("freq").alias("users"), "support")
    by_chance = sets.withColumn("category", F.explode("categories")).join(alone, "category").groupBy("categories", "users", "support").agg(
        F.product("alone").alias("chance")
    )
    return by_chance.select("categories", "users", "support", (F.col("support") / F.col("chance")).alias("lift"))
