"""Profiles of a table: summaries, histograms, correlations, sizes.

Each profile is one pass over the table: a single wide aggregation whose one
output row is unpivoted into report rows, so no column is scanned twice and
nothing but the aggregate row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxbars.operators.quantiles import quantiles
from wxbars.session import materialize


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, interpolated quartiles and max per column.

    The columns are unpivoted into (column, value) rows and summarised by one
    aggregation.  Quartiles are exact, interpolated at position p * (count - 1) and
    found by narrowing value ranges, so no task holds a column's distinct values;
    `describe_cells_approx` offers sketches where one pass has to do.  NaN counts as
    missing.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    values = materialize(df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("group"), F.nullif(_q(c).cast("double"), F.lit(float("nan")))
                 .alias("x")) for i, c in enumerate(cols)]))).where("x is not null"))
    stats = {r[0]: r[1:] for r in values.groupBy("group").agg(
        F.count("x"), F.avg("x"), F.stddev_samp("x"), F.min("x"), F.max("x")).collect()}
    found = quantiles(values, {i: s[0] for i, s in stats.items()}, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        count, mean, stddev, least, greatest = stats.get(i, (0, None, None, None, None))
        rows.append((c, count, mean, stddev, least, *found.get(i, [None] * 3), greatest))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, mean double, stddev double, min double, "
        "q25 double, q50 double, q75 double, max double")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts of the non-NULL values of each column.

    The last bin includes the maximum, empty bins are kept with count 0 and a
    constant column is widened to value +- 0.5.  The per-column bounds table
    has one row per column, so broadcasting it is bounded by the column list.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("x"))
        for c in cols]))).where(F.col("x").isNotNull())
    bounds = (values.groupBy("column_name")
              .agg(F.min("x").alias("a0"), F.max("x").alias("b0"))
              .select("column_name",
                      F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5)
                      .otherwise(F.col("a0")).alias("a"),
                      F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5)
                      .otherwise(F.col("b0")).alias("b")))
    width = F.col("b") - F.col("a")
    bin_of = F.least(F.lit(bins),
                     F.floor(F.lit(float(bins)) * (F.col("x") - F.col("a")) / width).cast("int") + 1)
    counts = (values.join(F.broadcast(bounds), "column_name")
              .groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    every_bin = bounds.select("column_name", "a", "b",
                              F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (every_bin.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("a") + (F.col("bin") - 1) * width / F.lit(float(bins))).alias("lower"),
                    (F.col("a") + F.col("bin") * width / F.lit(float(bins))).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered column pair over rows where both are present.

    NULL with fewer than two such rows or zero variance, never an error.
    Each task reduces its rows to masked Gram matrices with numpy (pair
    counts, sums, sums of squares and cross-products, all restricted to rows
    where both columns are present); a Spark aggregation adds the tasks'
    matrices cell by cell, so only k x k numbers per statistic reach the
    driver.  Columns are shifted by their minimum first, which keeps the sums
    well conditioned.  A column is constant over a pair's rows when its least
    and greatest value there are equal, which rounding can't blur.
    Each unordered pair is computed once and mirrored, so r(a, b) = r(b, a),
    and the diagonal is exactly 1 where defined.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    k = len(cols)
    spark = df.sparkSession
    mins = df.agg(*[F.min(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([mins[f"m{i}"] if mins[f"m{i}"] is not None else 0.0 for i in range(k)])

    def gram(batches):
        n, s, q, p = np.zeros((4, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            present = ~np.isnan(x)
            xc = np.where(present, x - shift, 0.0)
            m = present.astype(float)
            n += m.T @ m
            s += xc.T @ m
            q += (xc * xc).T @ m
            p += xc.T @ xc
            for b in range(k):
                shared = x[present[:, b]]
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(shared, axis=0, initial=np.inf))
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(shared, axis=0, initial=-np.inf))
        stats = [n, s, q, p, low, high]
        yield pd.DataFrame({
            "stat": np.repeat(np.arange(len(stats)), k * k),
            "cell": np.tile(np.arange(k * k), len(stats)),
            "v": np.concatenate([m.ravel() for m in stats])})

    values = df.select(*[_q(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    totals = (values.mapInPandas(gram, "stat int, cell int, v double")
              .groupBy("stat", "cell").agg(F.sum("v"), F.min("v"), F.max("v")).collect())
    mats = np.zeros((6, k * k))
    for stat, cell, *found in totals:
        mats[stat, cell] = found[max(stat - 3, 0)]
    n, s, q, p, low, high = (m.reshape(k, k) for m in mats)
    rows = []
    for i in range(k):
        for j in range(k):
            a, b = min(i, j), max(i, j)
            cnt = n[a, b]
            r = None
            if cnt >= 2:
                sxx = q[a, b] - s[a, b] ** 2 / cnt
                syy = q[b, a] - s[b, a] ** 2 / cnt
                varies = low[a, b] < high[a, b] and low[b, a] < high[b, a]
                if varies and sxx > 0 and syy > 0:
                    r = 1.0 if a == b else float(
                        (p[a, b] - s[a, b] * s[b, a] / cnt) / np.sqrt(sxx * syy))
            rows.append((cols[i], cols[j], r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-NULL count of every column, with row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(_q(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(_type_name(f.dataType)).alias("data_type"),
                     F.col(f"n{i}").alias("non_null"), F.col("rows").alias("rows"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


FIXED_WIDTH_BYTES = {"double": 8, "bigint": 8, "int": 4, "date": 4, "timestamp": 8,
                     "timestamp_ntz": 8, "boolean": 1, "float": 4, "smallint": 2}


def data_size(df: DataFrame) -> DataFrame:
    """Logical bytes per column (UTF-8 length of strings, fixed width of other
    types, NULLs free) and a '*' total row, with MiB."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        name = _type_name(f.dataType)
        if name == "string":
            aggs.append(F.coalesce(F.sum(F.octet_length(_q(f.name))), F.lit(0))
                        .cast("bigint").alias(f"b{i}"))
        else:
            aggs.append((F.count(_q(f.name)) * F.lit(FIXED_WIDTH_BYTES[name]))
                        .cast("bigint").alias(f"b{i}"))
    total = sum((F.col(f"b{i}") for i in range(len(df.schema.fields))), F.lit(0))
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"b{i}").alias("bytes"))
            for i, f in enumerate(df.schema.fields)]
    rows.append(F.struct(F.lit("*").alias("column_name"), total.cast("bigint").alias("bytes")))
    return (df.agg(*aggs).select(F.inline(F.array(*rows)))
            .withColumn("mib", F.col("bytes") / F.lit(1048576.0)))


def long_series(df: DataFrame, measures: Sequence[str],
                keys=("market", "timestamp", "source_file")) -> DataFrame:
    """One row per input row and measure: keys, measure name and its value."""
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), _q(m).cast("double").alias("value"))
        for m in measures])))


def correlation_by_group(df: DataFrame, target: str, cols: Sequence[str],
                         keys: Sequence[str]) -> DataFrame:
    """Pearson r of `target` with each column within every group.

    One aggregation grouped by the keys (three `regr_*` aggregates per
    column, partial aggregation before the shuffle) gives per group and
    column the pair count and r over rows where both values are present;
    r is NULL with fewer than two such rows or zero variance.
    """
    aggs = []
    for i, c in enumerate(cols):
        y, x = _q(target), _q(c)
        aggs += [F.regr_count(y, x).alias(f"n{i}"),
                 F.try_divide(F.regr_sxy(y, x),
                              F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{i}")]
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                     F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)]
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*rows)))
