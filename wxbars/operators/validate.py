"""Checks of the feature table: stored shifts and required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxbars.operators import blocks, timeseries

# Features the models need from the feature table (sma_5 is computed by them).
REQUIRED_FEATURES = ["temp_surface", "WTI_Volume", "lag_WTI_Close", "price_rsi",
                     "humidity_700", "max_wind_surface"]


def validate_shifts(df: DataFrame, keys=("market",), order_by=("timestamp", "source_file"),
                    lags: dict[str, str] | None = None,
                    leads: dict[str, str] | None = None) -> DataFrame:
    """Rows whose stored lag (lead) differs from the previous (next) row's source.

    Equal means both NULL or equal values; a series' first row has no
    previous row and its last no next row, so they are not checked.
    """
    lags = {"lag_WTI_Close": "WTI_Close"} if lags is None else lags
    leads = {"forecast_temp_surface": "temp_surface"} if leads is None else leads
    names = [*lags, *leads]

    def neighbours(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
        before = {f"_before_{name}": src for name, src in lags.items()}
        after = {f"_after_{name}": src for name, src in leads.items()}
        rows = timeseries.lag_features(rows, before, 1, keys, order_by)
        return timeseries.lead_features(rows, after, 1, keys, order_by)

    rows = blocks.in_blocks(blocks.with_positions(df, keys, order_by), keys, neighbours, 1, 1)
    at = F.col(blocks.POSITION)
    has_prev, has_next = at > 0, at < F.col(blocks.SERIES_ROWS) - 1
    checks = [(has_prev, F.col(name).eqNullSafe(F.col(f"_before_{name}"))) for name in lags]
    checks += [(has_next, F.col(name).eqNullSafe(F.col(f"_after_{name}"))) for name in leads]
    flags = rows.select(*[e.alias(f"e{i}") for i, (e, _) in enumerate(checks)],
                        *[m.alias(f"m{i}") for i, (_, m) in enumerate(checks)])
    aggs = []
    for i in range(len(checks)):
        aggs += [F.count_if(F.col(f"e{i}")).alias(f"n{i}"),
                 F.count_if(F.col(f"e{i}") & ~F.col(f"m{i}")).alias(f"x{i}")]
    rows = [F.struct(F.lit(name).alias("check"), F.col(f"n{i}").alias("rows_checked"),
                     F.col(f"x{i}").alias("mismatches"))
            for i, name in enumerate(names)]
    return flags.agg(*aggs).select(F.inline(F.array(*rows)))


def required_columns(spark: SparkSession, df: DataFrame,
                     required: Sequence[str] = REQUIRED_FEATURES) -> DataFrame:
    """Each required feature and whether the table has a column of exactly
    that (case-sensitive) name.  No row of the table is computed."""
    return spark.createDataFrame([(c, c in df.columns) for c in required],
                                 "feature string, present boolean")
