"""Exact order statistics of large columns by narrowing value ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def select_ranks(values: DataFrame, wanted: dict[int, Sequence[int]], bins: int = BINS
                 ) -> dict[tuple[int, int], float]:
    """The values at the wanted ranks (from 0) of each group.

    `values` has the columns `group` and `x`, without NULLs, and is read once per
    pass.  A pass counts the values of each range by bins of equal width and keeps
    the bins that hold a wanted rank, until a bin holds a single distinct value.
    The least and the greatest value of a range have bins of their own, so every pass
    gets ahead whatever the values are.  Tasks and driver hold bins only.
    """
    spark = values.sparkSession
    bounds = values.groupBy("group").agg(F.min("x"), F.max("x")).collect()
    ranges = [(g, low, high, 0, sorted(set(wanted[g]))) for g, low, high in bounds if wanted.get(g)]
    found: dict[tuple[int, int], float] = {}
    while ranges:
        known = spark.createDataFrame(
            [(i, *r) for i, r in enumerate(ranges)],
            "range int, group int, low double, high double, below long, ranks array<long>")
        # Halves don't overflow, and infinite bounds leave all else in one bin.
        part = F.nanvl((F.col("x") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2),
                       F.lit(0.0))
        binned = values.join(F.broadcast(known), "group").where("x between low and high").select(
            "range", "x", F.when(F.col("x") == F.col("low"), -1)
            .when(F.col("x") == F.col("high"), bins)
            .otherwise(F.least(F.floor(part * bins), F.lit(bins - 1))).alias("bin"))
        counts = binned.groupBy("range", "bin").agg(
            F.count("x").alias("n"), F.min("x").alias("least"), F.max("x").alias("greatest"))
        upto = Window.partitionBy("range").orderBy("bin")
        placed = counts.withColumn("upto", F.sum("n").over(upto)).join(F.broadcast(known), "range")
        start = F.col("below") + F.col("upto") - F.col("n")
        held = F.filter("ranks", lambda r: (r >= start) & (r < start + F.col("n")))
        bins_left = placed.select("group", "least", "greatest", start.alias("start"),
                                  held.alias("held")).where("size(held) > 0").collect()
        ranges = []
        for group, least, greatest, below, ranks in bins_left:
            if least == greatest:
                found |= {(group, r): least for r in ranks}
            else:
                ranges.append((group, least, greatest, below, ranks))
    return found


def quantiles(values: DataFrame, counts: dict[int, int], probabilities: Sequence[float],
              bins: int = BINS) -> dict[int, list[float | None]]:
    """Exact quantiles of each group, interpolated at position p * (count - 1)."""
    places = {g: [p * (n - 1) for p in probabilities] for g, n in counts.items() if n}
    ranks = {g: [f(at) for at in ats for f in (math.floor, math.ceil)] for g, ats in places.items()}
    found = select_ranks(values, ranks, bins)

    def between(group: int, at: float) -> float:
        low, high = math.floor(at), math.ceil(at)
        a, b = found[group, low], found[group, high]
        return a if a == b else (high - at) * a + (at - low) * b
    return {g: [between(g, at) for at in places[g]] if g in places else [None] * len(probabilities)
            for g in counts}
