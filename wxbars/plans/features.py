"""The feature table: priced days joined to per-file weather, shifted and filled.

Order of steps matters and is kept:
  1. indicators (moving average, RSI) see each market's whole price history;
  2. the inner join on (market, date) keeps priced days that have a complete
     weather file, one row per file;
  3. the date window is applied after the join, since indicators and file
     dates need all rows;
  4. lags and the forecast lead see only rows left after the filter;
  5. only then is every column forward- and backward-filled per market.

Shifts and fills run over blocks of a market's rows, so a market with many weather
files a day is no single task.
The join itself is planned by Spark; AQE turns it into a broadcast join only
when the runtime size of a side is below the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxbars.operators import blocks, grids, price_bars, timeseries
from wxbars.session import materialize

FEATURE_KEYS = ["market", "timestamp", "source_file"]
FEATURE_ORDER = ["timestamp", "source_file"]
PRICE_COLUMNS = ["WTI_Close", "WTI_Open", "WTI_High", "WTI_Low", "WTI_Volume",
                 "WTI_Change_Percent", "price_sma_20", "price_rsi", "price_range"]
WEATHER_COLUMNS = ["temp_surface", "temp_500", "wind_u_10m", "wind_v_10m",
                   "wind_u_500", "wind_v_500", "msl_surface", "humidity_700",
                   "max_wind_surface", "max_wind_500"]
# Shifted features: {output column: source column}.
LAGS = {
    "lag_WTI_Close": "WTI_Close",
    "lag_volume": "WTI_Volume",
    "lag_temp_surface": "temp_surface",
    "lag_max_wind_surface": "max_wind_surface",
}
LEADS = {"forecast_temp_surface": "temp_surface"}
FEATURE_COLUMNS = (["market", "timestamp"] + PRICE_COLUMNS + WEATHER_COLUMNS
                   + list(LAGS) + list(LEADS) + ["source_file"])
NUMERIC_FEATURES = PRICE_COLUMNS + WEATHER_COLUMNS + list(LAGS) + list(LEADS)
FEATURE_SCHEMA = T.StructType(
    [T.StructField("market", T.StringType()), T.StructField("timestamp", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_FEATURES]
    + [T.StructField("source_file", T.StringType())])

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)


def price_rows(quotes: DataFrame) -> DataFrame:
    """Typed bars with indicators over each market's whole history."""
    return price_rows_from_bars(price_bars.load_price_bars(quotes))


def price_rows_from_bars(bars: DataFrame) -> DataFrame:
    return timeseries.price_indicators(bars).drop("row_index")


def join_prices_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of priced days to weather files of the same market and date.

    A day with k files gives k rows; unmatched rows on either side vanish.
    """
    w = weather.withColumnRenamed("date", "timestamp")
    joined = prices.join(w, ["market", "timestamp"], "inner")
    return joined.select(*[c for c in FEATURE_COLUMNS if c in joined.columns])


def shift_and_fill(joined: DataFrame, keys=("market",), order_by=FEATURE_ORDER,
                   block_rows: int = blocks.BLOCK_ROWS) -> DataFrame:
    """Add lags and the lead, then fill every numeric column per market.

    The joined rows are stored first, since the steps read them several times.
    """
    def shift(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
        out = timeseries.lag_features(rows, LAGS, 1, keys, order_by)
        return timeseries.lead_features(out, LEADS, 1, keys, order_by)

    placed = blocks.with_positions(materialize(joined), keys, order_by)
    shifted = blocks.in_blocks(placed, keys, shift, before=1, after=1, block_rows=block_rows)
    return blocks.fill_in_blocks(shifted, NUMERIC_FEATURES, keys).select(*FEATURE_COLUMNS)


def build_feature_table(quotes: DataFrame, messages: DataFrame, catalog: DataFrame,
                        start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Raw price quotes and decoded grid messages to the feature table."""
    return features_from(price_bars.load_price_bars(quotes),
                         grids.reduce_weather_archive(messages, catalog), start, end)


def features_from(bars: DataFrame, weather: DataFrame, start: dt.date = DEFAULT_START,
                  end: dt.date = DEFAULT_END) -> DataFrame:
    """The feature table from typed bars and weather rows."""
    joined = join_prices_weather(price_rows_from_bars(bars), weather)
    in_window = joined.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
    return shift_and_fill(in_window)


def weather_lead(weather: DataFrame) -> DataFrame:
    """Next weather file's surface temperature per market, as a forecast."""
    placed = blocks.with_positions(materialize(weather), ["market"], ["date", "source_file"])
    out = blocks.in_blocks(placed, ["market"], after=1, compute=lambda rows, keys, order_by:
                           timeseries.lead_features(rows, LEADS, 1, keys, order_by))
    return out.select("source_file", "market", "date", "forecast_temp_surface")


def weather_price_coverage(bars: DataFrame, weather: DataFrame, features: DataFrame,
                           start: dt.date = DEFAULT_START,
                           end: dt.date = DEFAULT_END) -> DataFrame:
    """Per market: priced days in the window, those with a weather file, those
    that vanish in the join, and the market's feature rows."""
    priced = bars.where(F.col("timestamp").between(F.lit(start), F.lit(end))) \
        .select("market", "timestamp")
    weather_days = weather.select("market", F.col("date").alias("timestamp")).distinct()
    matched = priced.join(weather_days.withColumn("_hit", F.lit(1)),
                          ["market", "timestamp"], "left")
    per_market = matched.groupBy("market").agg(
        F.count(F.lit(1)).alias("priced_days"),
        F.count("_hit").alias("matched_days"))
    rows = features.groupBy("market").agg(F.count(F.lit(1)).alias("feature_rows"))
    return (per_market.join(rows, "market", "left")
            .select("market", "priced_days", "matched_days",
                    (F.col("priced_days") - F.col("matched_days")).alias("unmatched_days"),
                    F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows")))
