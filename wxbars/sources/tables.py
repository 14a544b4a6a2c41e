"""Declared schemas of the raw input tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_MESSAGES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("message_no", T.IntegerType()),
    T.StructField("market", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("level_type", T.StringType()),
    T.StructField("valid_time", T.TimestampNTZType()),
    T.StructField("grid_rows", T.IntegerType()),
    T.StructField("grid_cols", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

GRID_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

# Raw CSV price feed lines: every field is text until validated.
PRICE_QUOTES_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("quote_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("vol", T.StringType()),
    T.StructField("change_pct", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

VARIABLE_CATALOG_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("level_type", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

RAW_GRID_FILES_SCHEMA = T.StructType([
    *GRID_FILES_SCHEMA,
    T.StructField("content", T.BinaryType()),
])

GRID_PARAMETERS_SCHEMA = T.StructType([
    T.StructField("param", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("unit", T.StringType()),
])

SCHEMAS = {
    "raw_grid_files": RAW_GRID_FILES_SCHEMA,
    "grid_parameters": GRID_PARAMETERS_SCHEMA,
    "grid_messages": GRID_MESSAGES_SCHEMA,
    "grid_files": GRID_FILES_SCHEMA,
    "price_quotes": PRICE_QUOTES_SCHEMA,
    "variable_catalog": VARIABLE_CATALOG_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_quotes")


def grid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_messages")


def grid_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_files")


def variable_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "variable_catalog")
