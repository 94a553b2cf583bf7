"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from routewatch.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Reduce edges ``(a, b)`` to one row per linked node: ``a`` with the smallest node ``b`` of its component.

    Every pass relinks the larger neighbours of each node, then the smaller
    ones, to the smallest node around it, until nothing changes; the number of
    passes grows with the logarithm of the longest chain.  Each pass is a table
    in ``folder``.  The smallest node of a component has no row of its own.
    """
    def pair(low, high):
        return F.greatest(low, high).alias("a"), F.least(low, high).alias("b")

    edges = stored(edges.where("a <> b").select(*pair(F.col("a"), F.col("b"))).distinct(), f"{folder}/links-0")
    before, now, step = None, _state(edges), 0
    while now != before:
        step += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .where("a <> b").distinct())
        wide = stored(wide, f"{folder}/wide-{step}")
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a")
        edges = stored(near.select("a", F.col("least").alias("b"))
                       .union(near.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .where("a <> b").distinct(), f"{folder}/links-{step}")
        before, now = now, _state(edges)
    return edges
