"""Linear model jobs on the feature table: readiness check, OLS, ridge.

The models see their target: price_rsi and sma_5 include the row's own close,
and the backward fill makes a market's first lag equal its own close, so the
held-out scores do not measure forecasting skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxbars.models import linear, metrics
from wxbars.operators import blocks, splits, timeseries
from wxbars.session import materialize

TARGET = "WTI_Close"
KEYS = ["market", "timestamp", "source_file"]
ORDER = ["timestamp", "source_file"]
OLS_FEATURES = ["temp_surface", "WTI_Volume", "lag_WTI_Close"]
RIDGE_FEATURES = ["price_rsi", "humidity_700", "temp_surface", "lag_WTI_Close", "sma_5"]
RIDGE_ALPHA = 1.0


def with_sma_5(features: DataFrame) -> DataFrame:
    """Adds sma_5, the trailing 5-row mean close per market (training-time feature)."""
    placed = blocks.with_positions(features, ["market"], ORDER)
    return blocks.without_positions(blocks.in_blocks(
        placed, ["market"], before=4, compute=lambda rows, keys, order_by:
        timeseries.moving_average(rows, TARGET, 5, keys, order_by)))


def model_rows(features: DataFrame, columns, test_size: float = 0.2) -> DataFrame:
    """Complete rows of `columns`, with the latest fifth of each market held out."""
    complete = features.dropna(subset=list(columns))
    return splits.chronological_split(complete, test_size, ["market"], ORDER)


def ridge_rows(features: DataFrame) -> DataFrame:
    return model_rows(with_sma_5(features), [*RIDGE_FEATURES, TARGET])


def fit_ols(spark: SparkSession, features: DataFrame) -> DataFrame:
    """OLS of the close on temperature, volume and the previous close, pooled."""
    complete = features.dropna(subset=[*OLS_FEATURES, TARGET])
    return linear.coefficients_frame(
        spark, linear.fit_linear(complete, OLS_FEATURES, TARGET, 0.0))


def fit_ridge(spark: SparkSession, features: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    train = ridge_rows(features).where(~F.col("is_test"))
    return linear.coefficients_frame(
        spark, linear.fit_linear(train, RIDGE_FEATURES, TARGET, alpha))


def fit_ridge_per_market(features: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    train = ridge_rows(features).where(~F.col("is_test"))
    return linear.fit_linear_per_group(train, RIDGE_FEATURES, TARGET, ["market"], alpha)


def ridge_forecast(features: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Fit on each market's earlier rows (pooled) and predict the held-out rows."""
    rows = materialize(ridge_rows(features))
    terms = linear.fit_linear(rows.where(~F.col("is_test")), RIDGE_FEATURES, TARGET, alpha)
    return rows.where(F.col("is_test")).select(
        *KEYS, F.col(TARGET).alias("Actual"), linear.linear_prediction(terms).alias("Predicted"))


def ridge_holdout_metrics(features: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    return metrics.regression_metrics(ridge_forecast(features, alpha))


def naive_forecast_metrics(features: DataFrame) -> DataFrame:
    """Per market: the previous close used as the prediction of the close."""
    scored = features.select("market", F.col(TARGET).alias("Actual"),
                             F.col("lag_WTI_Close").alias("Predicted"))
    return metrics.regression_metrics(scored, keys=["market"])


def model_readiness(spark: SparkSession, features: DataFrame, seed: int = 42,
                    test_size: float = 0.2) -> DataFrame:
    """Can the table feed a baseline OLS?  Missing features, complete rows,
    seeded random hold-out size and held-out R2, as one row."""
    schema = "missing string, rows bigint, test_rows bigint, r2 double"
    missing = [c for c in OLS_FEATURES if c not in features.columns]
    if missing:
        return spark.createDataFrame([(",".join(missing), None, None, None)], schema)
    complete = features.dropna(subset=[*OLS_FEATURES, TARGET]).select(*KEYS, *OLS_FEATURES, TARGET)
    rows = materialize(splits.random_split(complete, KEYS, test_size, seed))
    terms = linear.fit_linear(rows.where(~F.col("is_test")), OLS_FEATURES, TARGET, 0.0)
    scored = rows.where(F.col("is_test")).select(
        F.col(TARGET).alias("Actual"), linear.linear_prediction(terms).alias("Predicted"))
    r2 = metrics.regression_metrics(scored).select("r2")
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if("is_test").alias("test_rows")).select(
        F.lit(None).cast("string").alias("missing"), "rows", "test_rows",
        r2.scalar().alias("r2"))
