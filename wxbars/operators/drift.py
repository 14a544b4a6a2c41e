"""Drift of weather features: each month against the year before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_MONTHS = 12
DRIFT_LIMIT = 3.0


def _spread(n: Column, squares: Column, mean: Column, low: Column, high: Column) -> Column:
    """Sample deviation from merged sums; exactly 0 for equal values."""
    variance = F.greatest(squares - n * mean * mean, F.lit(0.0)) / F.when(n > 1, n - 1)
    return F.when((n > 1) & (low == high), 0.0).otherwise(F.sqrt(variance))


def feature_drift(weather: DataFrame, features: Sequence[str],
                  limit: float = DRIFT_LIMIT) -> DataFrame:
    """Monthly mean and spread of every feature per market next to those of the
    twelve calendar months before, and whether they differ by more than `limit`.

    Rows are summed up by month first, so only monthly sums are repeated for the
    months that they are a base of.
    """
    values = weather.where(F.col("date").isNotNull()).select(
        "market", F.trunc("date", "month").alias("month"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x"))
                           for f in features])))
    # Sums are taken around a value of the series, which keeps them precise.
    centre = values.groupBy("market", "feature").agg(F.min("x").alias("centre"))
    x = F.col("x") - F.col("centre")
    monthly = (values.join(centre, ["market", "feature"])
               .groupBy("market", "month", "feature", "centre")
               .agg(F.count(F.lit(1)).alias("files"), F.count("x").alias("n"), F.sum(x).alias("s"),
                    F.sum(x * x).alias("ss"), F.min("x").alias("low"), F.max("x").alias("high")))
    base = (monthly.select("market", "feature", "files", "n", "s", "ss", "low", "high", F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(BASE_MONTHS)),
                    lambda i: F.add_months("month", i))).alias("month"))
            .groupBy("market", "month", "feature")
            .agg(F.sum("files").alias("base_files"), F.sum("n").alias("bn"), F.sum("s").alias("bs"),
                 F.sum("ss").alias("bss"), F.min("low").alias("blow"), F.max("high").alias("bhigh")))
    both = monthly.join(base, ["market", "month", "feature"], "left")

    def mean(s: str, n: str) -> Column:
        return F.col(s) / F.when(F.col(n) > 0, F.col(n))

    measured = both.select(
        "market", "month", "feature", "files", (mean("s", "n") + F.col("centre")).alias("mean"),
        _spread(F.col("n"), F.col("ss"), mean("s", "n"), F.col("low"), F.col("high")).alias("spread"),
        F.coalesce("base_files", F.lit(0)).alias("base_files"),
        (mean("bs", "bn") + F.col("centre")).alias("base_mean"),
        _spread(F.col("bn"), F.col("bss"), mean("bs", "bn"), F.col("blow"), F.col("bhigh"))
        .alias("base_spread"))
    scale = F.when(F.col("base_spread") != 0, F.col("base_spread"))
    return (measured.withColumn("shift", (F.col("mean") - F.col("base_mean")) / scale)
            .withColumn("spread_ratio", F.col("spread") / scale)
            .withColumn("drifted", F.coalesce(F.abs("shift") > limit, F.lit(False))
                        | F.coalesce(F.col("spread_ratio") > limit, F.lit(False))))
