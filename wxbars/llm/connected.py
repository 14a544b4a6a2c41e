"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxbars.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with `least`, the smallest of a and all its b."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least.select("a", F.least("a", "low").alias("least")), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _smallest(edges)
    pairs = linked.select(F.explode(F.array(
        F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"),
                                                           F.col("least").alias("b")))).alias("e"))
    return pairs.select("e.*").where("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (two long columns) but the roots.

    The root is the smallest node of the component.  Each round keeps one edge
    per node at most, and is stored in the shared checkpoint folder, so a lost
    executor costs one round only.
    """
    a, b = edges.columns
    current = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                          .where("a != b").distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = materialize(_small_star(_large_star(current)))
