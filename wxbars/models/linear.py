"""Least squares and ridge regression from distributed sufficient statistics.

One aggregation computes, per group, the row count, the means and the centred
cross-products (`covar_pop * n`, merged with a numerically stable pairwise
update across partitions).  Only those (p + 1)^2 numbers per group leave the
executors; the small normal equations are solved with numpy.  Per-group fits
solve each group's system inside `mapInPandas` over the statistics table, so
many markets are fitted in parallel without a driver loop.

Ridge minimises sum (y - b0 - x.b)^2 + alpha * |b|^2 on unscaled features
with an unpenalised intercept: b = (Sxx + alpha I)^-1 Sxy, b0 = ybar - xbar.b.
Least squares (alpha = 0) returns NULL coefficients when the design is rank
deficient, because the solution is then not unique.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _stat_columns(features: Sequence[str], target: str) -> list[Column]:
    n = F.count(F.lit(1))
    cols = [n.alias("n"), F.avg(target).alias("my"),
            (F.var_pop(target) * n).alias("syy")]
    for i, a in enumerate(features):
        cols.append(F.avg(a).alias(f"mx{i}"))
        cols.append((F.covar_pop(a, target) * n).alias(f"sxy{i}"))
        for j in range(i, len(features)):
            cols.append((F.covar_pop(a, features[j]) * n).alias(f"sxx{i}_{j}"))
    return cols


def sufficient_statistics(df: DataFrame, features: Sequence[str], target: str,
                          keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n, means and centred cross-products of complete rows."""
    complete = df.dropna(subset=[*features, target])
    stats = _stat_columns(features, target)
    return complete.groupBy(*keys).agg(*stats) if keys else complete.agg(*stats)


def add_statistics(a: dict | None, b: dict, p: int) -> dict:
    """Statistics of two groups together, from those of each."""
    if not a:
        return b
    n = a["n"] + b["n"]
    shift = {c: b[c] - a[c] for c in ["my", *(f"mx{i}" for i in range(p))]}
    out = {"n": n, **{c: a[c] + d * b["n"] / n for c, d in shift.items()}}

    def joint(name: str, one: str, other: str) -> None:
        out[name] = a[name] + b[name] + shift[one] * shift[other] * a["n"] * b["n"] / n
    joint("syy", "my", "my")
    for i in range(p):
        joint(f"sxy{i}", f"mx{i}", "my")
        for j in range(i, p):
            joint(f"sxx{i}_{j}", f"mx{i}", f"mx{j}")
    return out


def solve(stats: dict, p: int, alpha: float) -> list[float | None]:
    """[intercept, b_1..b_p] from one group's statistics; Nones if not unique."""
    n = stats["n"] or 0
    if n == 0:
        return [None] * (p + 1)
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = stats[f"sxx{i}_{j}"]
    sxy = np.array([stats[f"sxy{i}"] for i in range(p)], dtype=float)
    mx = np.array([stats[f"mx{i}"] for i in range(p)], dtype=float)
    if alpha <= 0:
        scale = np.sqrt(np.diag(sxx))
        if n < p + 1 or np.any(scale == 0):
            return [None] * (p + 1)
        corr = sxx / np.outer(scale, scale)
        if np.linalg.matrix_rank(corr) < p:
            return [None] * (p + 1)
    beta = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    intercept = float(stats["my"] - mx @ beta)
    return [intercept, *[float(b) for b in beta]]


def fit_linear(df: DataFrame, features: Sequence[str], target: str,
               alpha: float = 0.0) -> list[tuple[str, float | None]]:
    """Pooled fit: [(term, coefficient)] with 'intercept' first."""
    row = sufficient_statistics(df, features, target).collect()[0].asDict()
    coefs = solve(row, len(features), alpha)
    return list(zip(["intercept", *features], coefs))


def coefficients_frame(spark: SparkSession, terms: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame(terms, "term string, coefficient double")


def fit_linear_per_group(df: DataFrame, features: Sequence[str], target: str,
                         keys: Sequence[str], alpha: float = 0.0) -> DataFrame:
    """One fit per group: rows (keys..., term, coefficient)."""
    p = len(features)
    terms = ["intercept", *features]
    stats = sufficient_statistics(df, features, target, keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in stats.schema.fields if f.name in keys)

    def solve_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                for term, coef in zip(terms, solve(rec, p, alpha)):
                    out.append({**{k: rec[k] for k in keys}, "term": term, "coefficient": coef})
            yield pd.DataFrame(out, columns=[*keys, "term", "coefficient"])

    return stats.mapInPandas(solve_groups, f"{key_schema}, term string, coefficient double")


def linear_prediction(terms: list[tuple[str, float | None]]) -> Column:
    """intercept + sum(coefficient * feature) as a JVM-side expression."""
    expr = F.lit(terms[0][1]).cast("double")
    for name, coef in terms[1:]:
        expr = expr + F.lit(coef).cast("double") * F.col(name)
    return expr
