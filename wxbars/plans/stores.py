"""Stored tables that are kept current by merging new input: daily bars with
their quarantine, message summaries with their per-file weather rows, and the
feature table.

Each is a `StoredTable` in hash buckets: by market, feed file or weather file.  A
merge reads and replaces only the buckets that its input falls into.

Merges are idempotent: the winner of a key is decided by a total order on the
delivery (bars) or by identity (lines and messages are copies of each other), so
replaying a batch after a failure or restart leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxbars.operators import grids, price_bars
from wxbars.plans import features as feature_plan
from wxbars.plans.versions import StoredTable
from wxbars.session import materialize

BARS_SCHEMA = T.StructType(
    [T.StructField("market", T.StringType()), T.StructField("timestamp", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in price_bars.BAR_COLUMNS])
# What decides between two deliveries of a bar is stored with it.
VERSIONED_BARS_SCHEMA = T.StructType([
    *BARS_SCHEMA, T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
REJECTS_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()), T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("quote_date", T.StringType()),
    T.StructField("reason", T.StringType())])
WEATHER_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("market", T.StringType()),
     T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in feature_plan.WEATHER_COLUMNS])


def _bars(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, VERSIONED_BARS_SCHEMA, "market")


def _rejects(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, REJECTS_SCHEMA, "feed_file")


def _weather(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, WEATHER_SCHEMA, "source_file")


def _features(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, feature_plan.FEATURE_SCHEMA, "market")


# Daily bars ---------------------------------------------------------------

def merge_quotes(spark: SparkSession, quotes: DataFrame, bars_path: str,
                 quarantine_path: str | None = None) -> None:
    """Upsert the winning bars of `quotes` into the bars table at bars_path.

    A new market and date is inserted; a stored bar is replaced only by a
    delivery that wins under the bar rule (later loaded_at, then greater
    feed_file, then greater line_no).  Rejected lines never touch the bars;
    they join those that the quarantine holds already.
    """
    incoming = materialize(price_bars.bars_with_versions(quotes))
    table = _bars(spark, bars_path)
    touched = table.touched_by(incoming)
    names = VERSIONED_BARS_SCHEMA.fieldNames()
    candidates = incoming.select(*names).unionByName(table.read(touched))
    winners = (candidates.groupBy("market", "timestamp")
               .agg(F.max_by(F.struct(*names[2:]), F.struct(*price_bars.VERSION_ORDER)).alias("w"))
               .select("market", "timestamp", "w.*"))
    table.replace(winners, touched)
    if quarantine_path:
        rejects = materialize(price_bars.price_parse_rejects(quotes))
        table = _rejects(spark, quarantine_path)
        touched = table.touched_by(rejects)
        if touched:
            table.replace(rejects.unionByName(table.read(touched))
                          .dropDuplicates(["feed_file", "line_no"]), touched)


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return _bars(spark, bars_path).read().select(*BARS_SCHEMA.fieldNames())


def read_rejects(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return _rejects(spark, quarantine_path).read()


def upsert_price_bars(spark: SparkSession, quotes: DataFrame, bars_path: str,
                      quarantine_path: str, cutoff) -> DataFrame:
    """Build the bars table from quotes loaded before `cutoff`, then merge the
    quotes loaded at or after it, and return the merged table."""
    merge_quotes(spark, quotes.where(F.col("loaded_at") < F.lit(cutoff)), bars_path,
                 quarantine_path)
    merge_quotes(spark, quotes.where(F.col("loaded_at") >= F.lit(cutoff)), bars_path,
                 quarantine_path)
    return read_bars(spark, bars_path)


# Message summaries and weather rows ---------------------------------------

def merge_messages(spark: SparkSession, messages: DataFrame, catalog: DataFrame,
                   summaries_path: str, weather_path: str) -> DataFrame:
    """Add decoded messages to the stored message summaries and rewrite the
    weather rows of every file they touch.  Returns the markets whose weather
    may have changed.

    A late message can complete a file, change its date (when it has the
    lowest message number) or repeat a stored one (copies count once).
    """
    columns = grids.catalog_columns(catalog)
    incoming = materialize(grids.message_summaries(messages))
    table = StoredTable(spark, summaries_path, incoming.schema, "source_file")
    touched = table.touched_by(incoming)
    merged = materialize(incoming.unionByName(table.read(touched))
                         .dropDuplicates(["source_file", "message_no"]))
    table.replace(merged, touched)
    _weather(spark, weather_path).replace(grids.weather_from_summaries(merged, columns), touched)
    return incoming.select("market").distinct()


def read_weather(spark: SparkSession, weather_path: str) -> DataFrame:
    return _weather(spark, weather_path).read()


# Feature table ------------------------------------------------------------

def refresh_features(spark: SparkSession, markets: DataFrame, bars_path: str,
                     weather_path: str, features_path: str, start=feature_plan.DEFAULT_START,
                     end=feature_plan.DEFAULT_END) -> None:
    """Recompute the feature rows of the given markets, and of those that share
    a bucket with them, from the stored bars and weather rows.

    Indicators, shifts and fills run per market over its whole history, so a
    late or restated input anywhere in a market changes only that market.  A
    market that no longer has a priced weather file loses its rows.
    """
    table = _features(spark, features_path)
    touched = table.touched_by(markets)
    ours = table.bucket().isin(touched)
    prices = feature_plan.price_rows_from_bars(read_bars(spark, bars_path).where(ours))
    joined = feature_plan.join_prices_weather(prices, read_weather(spark, weather_path).where(ours))
    rows = feature_plan.shift_and_fill(
        joined.where(F.col("timestamp").between(F.lit(start), F.lit(end))))
    table.replace(rows, touched)


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    return _features(spark, features_path).read()
