"""Next-day price forecasts as they could have been made at the time.

Every month is predicted by a model of the months before it.  The months'
statistics are added up in turn, so no model reads its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxbars.models import linear, metrics
from wxbars.operators import timeseries
from wxbars.plans import features
from wxbars.plans.jobs import store
from wxbars.session import materialize

FEATURES = ["price_rsi", "humidity_700", "temp_surface", "WTI_Close", "sma_5"]


def next_day_rows(bars: DataFrame, weather: DataFrame) -> DataFrame:
    """Priced days with their weather, and date and close of the next bar.

    The averages and the next bar come from all of a market's bars, those without
    weather included.  Rows with a missing value are left out.
    """
    bar = Window.partitionBy("market").orderBy("timestamp")
    prices = timeseries.moving_average(features.price_rows_from_bars(bars), "WTI_Close", 5)
    prices = prices.select("market", "timestamp", "price_rsi", "WTI_Close", "sma_5",
                           F.lead("timestamp").over(bar).alias("target_date"),
                           F.lead("WTI_Close").over(bar).alias("Actual"))
    files = weather.select("market", F.col("date").alias("timestamp"), "source_file",
                           "humidity_700", "temp_surface")
    return prices.join(files, ["market", "timestamp"]).dropna(subset=[*FEATURES, "Actual"])


def monthly_models(rows: DataFrame, alpha: float = 1.0) -> list[tuple]:
    """(month, intercept, coefficients...) of the ridge model for every month that
    has earlier rows.  The calendar bounds how many months there are."""
    months = linear.sufficient_statistics(rows, FEATURES, "Actual", ["month"]).orderBy("month")
    models, past = [], None
    for found in months.collect():
        if past:
            models.append((found.month, *linear.solve(past, len(FEATURES), alpha)))
        past = linear.add_statistics(past, found.asDict(), len(FEATURES))
    return models


def next_day_backtest(bars: DataFrame, weather: DataFrame, alpha: float = 1.0) -> DataFrame:
    """(market, timestamp, source_file, target_date, Actual, Predicted, Naive).

    The first month has no earlier rows and so no predictions.  Naive is the
    day's own close.
    """
    month = F.trunc("target_date", "month")
    rows = materialize(next_day_rows(bars, weather).withColumn("month", month))
    terms = [f"b{i}" for i in range(len(FEATURES) + 1)]
    models = rows.sparkSession.createDataFrame(
        monthly_models(rows, alpha), "month date, " + ", ".join(f"{t} double" for t in terms))
    predicted = F.col(terms[0])
    for term, name in zip(terms[1:], FEATURES):
        predicted = predicted + F.col(term) * F.col(name)
    return rows.join(F.broadcast(models), "month").select(
        *features.FEATURE_KEYS, "target_date", "Actual", predicted.alias("Predicted"),
        F.col("WTI_Close").alias("Naive"))


def monthly_errors(predictions: DataFrame) -> DataFrame:
    """(month, forecast, n, mse, rmse, r2) of the model and of the naive forecast."""
    scored = predictions.withColumn("month", F.trunc("target_date", "month"))
    both = [metrics.regression_metrics(scored, "Actual", name, ["month"])
            .select("month", F.lit(name).alias("forecast"), "n", "mse", "rmse", "r2")
            for name in ("Predicted", "Naive")]
    return both[0].unionByName(both[1])


def run_next_day_backtest(spark: SparkSession, bars: DataFrame, weather: DataFrame,
                          out_dir: str) -> DataFrame:
    """Write `predictions` and, by month, their `errors`; returns the predictions."""
    predictions = store(next_day_backtest(bars, weather), f"{out_dir}/predictions")
    store(monthly_errors(predictions), f"{out_dir}/errors")
    return predictions
