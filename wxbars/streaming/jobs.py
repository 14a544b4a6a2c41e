"""Streaming upserts of bars, weather rows and features.

Each job reads its source folder as a file stream (files are taken oldest
first) and applies every micro-batch with `foreachBatch` through the
idempotent merges of `wxbars.plans.stores`.  A micro-batch takes files up to a
number of bytes, however many they are: every merge has a fixed cost and
rewrites stored rows, so one merge per small file would take most of the time.
The stream's checkpoint records
which files were consumed; a batch that was applied but not yet committed is
replayed after a restart, and replaying a merge changes nothing, so a stop at
any point neither loses nor double-counts input.  `availableNow` processes
everything present and stops, which suits scheduled runs; a continuous
trigger can be passed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxbars.plans import stores
from wxbars.sources.tables import GRID_MESSAGES_SCHEMA, PRICE_QUOTES_SCHEMA

BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, folder: str, schema, max_bytes: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes)
            .option("latestFirst", False)
            .parquet(folder))


def _run(stream: DataFrame, apply, checkpoint_location: str, trigger: dict | None) -> None:
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_location)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    query.awaitTermination()


def stream_price_upsert(spark: SparkSession, quotes_folder: str, bars_path: str,
                        quarantine_path: str, checkpoint_location: str,
                        max_bytes_per_trigger: int = BATCH_BYTES, trigger: dict | None = None) -> DataFrame:
    """Consume raw quote files and keep the daily bars table upserted."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        stores.merge_quotes(batch.sparkSession, batch, bars_path, quarantine_path)

    _run(_file_stream(spark, quotes_folder, PRICE_QUOTES_SCHEMA, max_bytes_per_trigger),
         apply, checkpoint_location, trigger)
    return stores.read_bars(spark, bars_path)


def stream_weather_reduce(spark: SparkSession, messages_folder: str, catalog: DataFrame,
                          summaries_path: str, weather_path: str, checkpoint_location: str,
                          max_bytes_per_trigger: int = BATCH_BYTES,
                          trigger: dict | None = None) -> DataFrame:
    """Consume decoded message files and keep the per-file weather table current."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        stores.merge_messages(batch.sparkSession, batch, catalog, summaries_path, weather_path)

    _run(_file_stream(spark, messages_folder, GRID_MESSAGES_SCHEMA, max_bytes_per_trigger),
         apply, checkpoint_location, trigger)
    return stores.read_weather(spark, weather_path)


def stream_feature_build(spark: SparkSession, quotes_folder: str, messages_folder: str,
                         catalog: DataFrame, tables_root: str, checkpoint_root: str,
                         max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Keep bars, weather rows and the feature table current from both streams.

    Each batch merges its input and then recomputes the feature rows of the
    markets it touched from the stored bars and weather rows, so restated
    bars, late messages and repeated rows update shifted and filled
    neighbours too.  The two streams run one after the other, so the feature
    table is never written by two batches at once.
    """
    bars, quarantine = f"{tables_root}/bars", f"{tables_root}/quarantine"
    summaries, weather = f"{tables_root}/summaries", f"{tables_root}/weather"
    features = f"{tables_root}/features"

    def apply_quotes(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stores.merge_quotes(session, batch, bars, quarantine)
        stores.refresh_features(session, batch.select("market").distinct(), bars, weather,
                                features)

    def apply_messages(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        markets = stores.merge_messages(session, batch, catalog, summaries, weather)
        stores.refresh_features(session, markets, bars, weather, features)

    _run(_file_stream(spark, quotes_folder, PRICE_QUOTES_SCHEMA, max_bytes_per_trigger),
         apply_quotes, f"{checkpoint_root}/quotes", None)
    _run(_file_stream(spark, messages_folder, GRID_MESSAGES_SCHEMA, max_bytes_per_trigger),
         apply_messages, f"{checkpoint_root}/messages", None)
    return stores.read_features(spark, features)
