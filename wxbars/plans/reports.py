"""Reports over the feature table: the quality report, the data behind the
exploration charts, and the CSV hand-off of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxbars.operators import profile, validate
from wxbars.plans import linear_jobs

REPORT_SCHEMA = "check string, column string, value double"
DESCRIBE_CHECKS = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
TREND_MEASURES = ["WTI_Close", "temp_surface", "WTI_Volume"]
OVERLAY_MEASURES = ["WTI_Close", "temp_surface"]
HISTOGRAM_COLUMNS = ["WTI_Close", "temp_surface"]


def quality_report(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Profile and checks as (check, column, value) rows.

    rows/columns; per column nulls and non_null; per double column the
    describe_numeric statistics; shift mismatches; the number of missing
    required features; total logical bytes; readiness test rows and R2.
    """
    prof = profile.table_profile(features)
    parts = [
        prof.limit(1).select(F.lit("rows").alias("check"),
                             F.lit(None).cast("string").alias("column"),
                             F.col("rows").cast("double").alias("value")),
        spark.createDataFrame([("columns", None, float(len(features.columns)))], REPORT_SCHEMA),
    ]
    parts.append(prof.select(F.lit("nulls").alias("check"), F.col("column_name").alias("column"),
                             (F.col("rows") - F.col("non_null")).cast("double").alias("value")))
    parts.append(prof.select(F.lit("non_null").alias("check"),
                             F.col("column_name").alias("column"),
                             F.col("non_null").cast("double").alias("value")))
    desc = profile.describe_numeric(features)
    parts.append(desc.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col("column_name").alias("column"),
                 F.col(c).cast("double").alias("value")) for c in DESCRIBE_CHECKS]))))
    parts.append(validate.validate_shifts(features).select(
        F.lit("mismatches").alias("check"), F.col("check").alias("column"),
        F.col("mismatches").cast("double").alias("value")))
    absent = sum(1 for c in validate.REQUIRED_FEATURES if c not in features.columns)
    parts.append(spark.createDataFrame([("missing_required", None, float(absent))], REPORT_SCHEMA))
    parts.append(profile.data_size(features).where(F.col("column_name") == "*").select(
        F.lit("bytes").alias("check"), F.lit(None).cast("string").alias("column"),
        F.col("bytes").cast("double").alias("value")))
    ready = linear_jobs.model_readiness(spark, features)
    parts.append(ready.select(F.inline(F.array(
        F.struct(F.lit("readiness_test_rows").alias("check"),
                 F.lit(None).cast("string").alias("column"),
                 F.col("test_rows").cast("double").alias("value")),
        F.struct(F.lit("readiness_r2").alias("check"),
                 F.lit(None).cast("string").alias("column"),
                 F.col("r2").cast("double").alias("value"))))))
    return reduce(DataFrame.unionByName, parts)


EXPLORATION_SCHEMA = T.StructType([
    T.StructField("chart", T.StringType()), T.StructField("series", T.StringType()),
    T.StructField("series_b", T.StringType()), T.StructField("market", T.StringType()),
    T.StructField("timestamp", T.DateType()), T.StructField("source_file", T.StringType()),
    T.StructField("bin", T.IntegerType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("value", T.DoubleType()),
])


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in EXPLORATION_SCHEMA.fields])


def exploration_tables(features: DataFrame) -> DataFrame:
    """All data behind the exploration charts in one long table:
    'trend' (close, temperature, volume over time), 'overlay' (close and
    temperature on one axis, unscaled), 'histogram' (20 bins of close and
    temperature) and 'correlation' (Pearson r of every numeric pair)."""
    trend = profile.long_series(features, TREND_MEASURES).select(
        F.lit("trend").alias("chart"), F.col("measure").alias("series"), "market",
        "timestamp", "source_file", "value")
    overlay = profile.long_series(features, OVERLAY_MEASURES).select(
        F.lit("overlay").alias("chart"), F.col("measure").alias("series"), "market",
        "timestamp", "source_file", "value")
    hist = profile.histogram(features, HISTOGRAM_COLUMNS, 20).select(
        F.lit("histogram").alias("chart"), F.col("column_name").alias("series"), "bin",
        "lower", "upper", F.col("count").cast("double").alias("value"))
    corr = profile.correlation_matrix(features).select(
        F.lit("correlation").alias("chart"), F.col("col_a").alias("series"),
        F.col("col_b").alias("series_b"), F.col("r").alias("value"))
    return reduce(DataFrame.unionByName, [_conform(d) for d in (trend, overlay, hist, corr)])


# Text comes back as it was, with outer spaces, quotes and line breaks.  Only an
# empty text can't be told from a missing one and comes back as NULL.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV part files with one header line, overwriting."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by write_csv with declared types; the header must name
    the schema's columns, and a missing folder fails instead of reading nothing."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .options(enforceSchema=False, multiLine=True).csv(path))


def csv_round_trip(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Write the feature table as CSV and read it back losslessly."""
    write_csv(features, path)
    return read_csv(spark, path, features.schema)
