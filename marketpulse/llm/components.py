"""Groups of linked rows: links within one group of candidates, and components of a whole corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved


def connecting_links(members: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in one group, fewer than it has members.

    ``near(member, others)`` tells which places of ``others`` are linked to a
    member.  A member that has been reached is not compared again, so a dense
    group of near copies costs about one comparison per member, not one per pair.
    """
    links, left = [], np.arange(members)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            places = near(at, left)
            if len(places):
                found = left[places].tolist()
                links += [(at, other) for other in found]
                reached += found
                left = np.delete(left, places)
    return links


def _hang_under_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node next to it (or the node itself).

    The smallest nodes are written first: the join can then split a node that holds much of the edges.
    """
    if larger_only:
        both = edges.union(edges.select("v", "u"))
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "component-smallest")
        return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    least = saved(edges.groupBy("u").agg(F.min("v").alias("low")), "component-smallest")
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(least).where("u != v")


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of an edge list the smallest node it can reach.

    ``edges`` has two long columns; the result has ``node`` and
    ``component``, without nodes that are the smallest of their own
    component.  Edges to null and self-loops are ignored.

    Alternates between hanging larger neighbours and smaller neighbours
    under the smallest one, which needs few rounds even for long chains.
    Every round is written to the shared folder, so lineage stays short.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = saved(edges, "component-edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = _hang_under_smallest(edges, larger_only=True).distinct()
        edges = saved(_hang_under_smallest(edges, larger_only=False).distinct(), "component-edges")
