"""Mixing of corpus sources to target weights, in equal blocks of words.

Every source's documents are laid end to end in a seeded random order, as
often as repeats are allowed, and cut into blocks of equally many words.
Blocks go to sources one by one, each to the source with the highest quotient
of its target and ``2 * blocks so far + 1`` (Sainte-Laguë).  Every shard of the
mix is a stretch of that order, so it gets a whole number of blocks of each
source and has nearly the same mix.  A source's blocks are taken from the
front of its random order.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.batches import partitions_for, saved

WORD = "[^ \\t-\\r]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and what is over is shared again."""
    targets, open_sources = [0.0] * len(sizes), [*range(len(sizes))]
    while open_sources:
        unit = total / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit >= most * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            total -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def shard_quotas(targets: Sequence[float], room: Sequence[int], blocks: int, shards: int) -> list[list[int]]:
    """Blocks of each source after every shard (from the first on), as the highest quotients deal them.

    ``room`` is how many blocks a source has at most.  Counts never fall from
    one shard to the next.
    """
    quotas, total = [], sum(targets)
    for shard in range(1, shards + 1):
        seats = blocks * shard // shards
        # All quotients above this one are surely among the highest; the rest is dealt one by one.
        least = total / (seats - len(targets) / 2) if 2 * seats > len(targets) else float("inf")
        dealt = [min(r, int(t / least + 0.5)) for t, r in zip(targets, room)]
        queue = [(-t / (2 * n + 1), i) for i, (t, n, r) in enumerate(zip(targets, dealt, room)) if n < r]
        heapq.heapify(queue)
        for _ in range(seats - sum(dealt)):
            if not queue:
                break
            _, i = heapq.heappop(queue)
            dealt[i] += 1
            if dealt[i] < room[i]:
                heapq.heappush(queue, (-targets[i] / (2 * dealt[i] + 1), i))
        quotas.append(dealt)
    return quotas


def mixed_sources(
    docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, shards: int = 8,
    seed: int = 23, bucket_rows: int = 50_000, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Choose what a training mix takes of every document.

    The mix has ``share`` times as many words as the corpus.  Sources in
    code-point order, null last, weigh ``weights``, repeated as needed.  No
    source and no document is taken more than ``most_copies`` times.  A
    block has a two-hundredth of the smallest target, but 16 to 1024 words,
    and every source comes within two blocks of its target.

    Returns the id, the source, ``size`` (words), ``source_size``,
    ``target`` (of its source, in words) and ``pieces``: for each shard that
    takes words of the document, ``shard`` and the words ``start`` to before
    ``until``.

    Null and empty texts have no words, and nothing is taken of them.  Rows
    with equal or null ids are all kept; an empty table gives an empty
    result.  Equal rows and the same seed give the same mix whatever the file
    layout.  One number per source reaches Spark's driver.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    sized = saved(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), place.alias("place"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "document-sizes")
    buckets = partitions_for(sized.count(), bucket_rows)
    in_buckets = sized.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    totals = saved(in_buckets.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "source-words")

    sources = totals.groupBy("source").agg(F.sum("words").alias("words")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["words"] for r in sources]
    own_weights = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = capped_targets(sizes, own_weights, share * sum(sizes), most_copies)
    block = int(min(1024, max(16, min((t for t in targets if t), default=0) / 200)))
    quotas = shard_quotas(targets, [most_copies * n // block for n in sizes], round(sum(targets) / block), shards)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["words"], targets[i], [0, *(block * q[i] for q in quotas)]) for i, r in enumerate(sources)],
        "source string, source_size long, target double, ends array<long>",
    )

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    before = before.join(plan, before["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    within = Window.partitionBy("source", "bucket").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = in_buckets.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(before, placed["source"].eqNullSafe(before["source"]) & (placed["bucket"] == before["bucket"])).drop(before["source"])

    def piece(copy: int, shard: int):
        at = F.col("before") + F.col("within") + copy * F.col("source_size")
        start, until = F.greatest(F.lit(0), F.col("ends")[shard] - at), F.least("size", F.col("ends")[shard + 1] - at)
        return F.struct(F.lit(shard).alias("shard"), start.alias("start"), until.alias("until"))

    pieces = F.array(*(piece(copy, shard) for copy in range(most_copies) for shard in range(shards)))
    return placed.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        F.filter(pieces, lambda p: p["until"] > p["start"]).alias("pieces"),
    )
