"""Reduction of decoded weather grid messages to per-file measures.

Every message's cell array is reduced in place (sum and count of valid cells,
array length) during the scan, so the arrays never enter a shuffle.  The small
per-message rows are then de-duplicated on (source_file, message_no), which
promises identical copies, and aggregated per file.  Both aggregations have a
map-side part, so a file or a group of copies holding a large share of all rows
is reduced before it moves.

A file is dated by its lowest-numbered message, whatever its variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxbars.functions.measures import array_sum, safe_divide, valid_cells, wind_speed

# Column names for the four wind components, whose catalog feature is their
# own variable text.
WIND_COMPONENT_COLUMNS = {
    "10 metre U wind component": "wind_u_10m",
    "10 metre V wind component": "wind_v_10m",
    "U component of wind": "wind_u_500",
    "V component of wind": "wind_v_500",
}
# Wind speed columns and the component columns they are built from.
WIND_SPEEDS = {
    "max_wind_surface": ("wind_u_10m", "wind_v_10m"),
    "max_wind_500": ("wind_u_500", "wind_v_500"),
}

def catalog_columns(catalog: DataFrame) -> list[tuple[str, str]]:
    """(variable, output column) pairs in catalog position order.

    The catalog names the output columns, so it does not grow with the data.
    """
    rows = catalog.select("variable", "feature", "position").orderBy("position").collect()
    return [(r.variable, WIND_COMPONENT_COLUMNS.get(r.variable, r.feature)) for r in rows]


def message_summaries(messages: DataFrame) -> DataFrame:
    """One small row per distinct message: its keys and its reduced cells.

    cells: array length (0 for a NULL array); valid_cells / cell_sum: count and
    sum of cells that are neither NULL nor NaN; null_array: undecodable.
    """
    valid = valid_cells("values")
    reduced = messages.select(
        "source_file", "message_no", "market", "variable", "level", "valid_time",
        "grid_rows", "grid_cols", "ingested_at",
        F.col("values").isNull().alias("null_array"),
        F.coalesce(F.size("values"), F.lit(0)).alias("cells_raw"),
        F.coalesce(F.size(valid), F.lit(0)).alias("valid_cells"),
        F.coalesce(array_sum(valid), F.lit(0.0)).alias("cell_sum"))
    reduced = reduced.withColumn(
        "cells", F.when(F.col("null_array"), F.lit(0)).otherwise(F.col("cells_raw"))
    ).drop("cells_raw")
    return reduced.dropDuplicates(["source_file", "message_no"])


def _first_message() -> Column:
    """Struct of the lowest-numbered message's market and valid time."""
    return F.min_by(F.struct("market", "valid_time"), "message_no")


def file_dates(messages: DataFrame) -> DataFrame:
    """Market and date of every file, from its lowest-numbered message."""
    return (messages.groupBy("source_file")
            .agg(_first_message().alias("m"))
            .select("source_file", F.col("m.market").alias("market"),
                    F.to_date("m.valid_time").alias("file_date")))


def select_variables(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages of the catalog's variables (exact text), once per message.

    The catalog side is a bounded dimension table, broadcast as a semi join;
    the cell arrays are pruned away before the de-duplication.
    """
    return (messages.select("source_file", "message_no", "variable", "level", "valid_time")
            .join(F.broadcast(catalog.select("variable")), "variable", "left_semi")
            .dropDuplicates(["source_file", "message_no"])
            .select("source_file", "message_no", "variable", "level", "valid_time"))


def field_means(messages: DataFrame) -> DataFrame:
    """Per file and variable (all variables): messages, valid cells and their mean."""
    return (message_summaries(messages)
            .groupBy("source_file", "variable")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("valid_cells").cast("bigint").alias("cells"),
                 F.sum("cell_sum").alias("_sum"))
            .select("source_file", "variable", "messages", "cells",
                    safe_divide(F.col("_sum"), F.col("cells")).alias("mean")))


def _per_file_variables(messages: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per file: date, and per catalog variable its messages, valid
    cells and cell sum, by conditional aggregation (a pivot on known values)."""
    return per_file_from_summaries(message_summaries(messages), columns)


def per_file_from_summaries(summaries: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The per-file aggregation over already de-duplicated message summaries."""
    aggs = [_first_message().alias("m")]
    for i, (variable, _) in enumerate(columns):
        hit = F.col("variable") == F.lit(variable)
        aggs += [F.count_if(hit).alias(f"_msgs{i}"),
                 F.sum(F.when(hit, F.col("valid_cells"))).alias(f"_cells{i}"),
                 F.sum(F.when(hit, F.col("cell_sum"))).alias(f"_sum{i}")]
    return (summaries.groupBy("source_file").agg(*aggs)
            .withColumn("market", F.col("m.market"))
            .withColumn("date", F.to_date("m.valid_time")).drop("m"))


def weather_wide_table(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per file with the mean of each catalog variable (NULL if none)."""
    return wide_from_summaries(message_summaries(messages), catalog_columns(catalog))


def wide_from_summaries(summaries: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    wide = per_file_from_summaries(summaries, columns)
    means = [F.when(F.col(f"_cells{i}") > 0,
                    F.col(f"_sum{i}") / F.col(f"_cells{i}")).alias(name)
             for i, (_, name) in enumerate(columns)]
    return wide.select("source_file", "market", "date", *means)


def add_wind_speeds(df: DataFrame) -> DataFrame:
    return df.withColumns({name: wind_speed(u, v) for name, (u, v) in WIND_SPEEDS.items()})


def reduce_weather_archive(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The weather table: one dated row per complete file with the variable
    means and the two wind speeds; a file missing any of them is dropped."""
    return weather_from_summaries(message_summaries(messages), catalog_columns(catalog))


def weather_from_summaries(summaries: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Complete weather rows from de-duplicated message summaries."""
    out = add_wind_speeds(wide_from_summaries(summaries, columns))
    measures = [c for c in out.columns if c not in ("source_file", "market", "date")]
    return out.dropna(how="any", subset=measures)


def weather_gaps(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file, each catalog variable without a valid cell and why.

    The per-file row carries all catalog variables; a fixed-size generator
    turns it into one row per variable, so no join against the file list is
    needed.
    """
    columns = catalog_columns(catalog)
    wide = _per_file_variables(messages, columns)
    per_var = F.array(*[F.struct(F.lit(v).alias("variable"),
                                 F.col(f"_msgs{i}").alias("msgs"),
                                 F.coalesce(F.col(f"_cells{i}"), F.lit(0)).alias("cells"))
                        for i, (v, _) in enumerate(columns)])
    return (wide.select("source_file", "market", F.inline(per_var))
            .where(F.col("cells") == 0)
            .select("source_file", "market", "variable",
                    F.when(F.col("msgs") == 0, F.lit("absent"))
                    .otherwise(F.lit("no_valid_cells")).alias("reason")))


def grid_cell_stats(messages: DataFrame) -> DataFrame:
    """Per file and variable: messages, undecodable ones, cells, masked cells
    and the number of distinct grid shapes."""
    return (message_summaries(messages)
            .groupBy("source_file", "variable")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("null_array").alias("null_arrays"),
                 F.sum("cells").cast("bigint").alias("cells"),
                 F.sum(F.col("cells") - F.col("valid_cells")).cast("bigint").alias("masked_cells"),
                 F.count_distinct("grid_rows", "grid_cols").alias("shapes")))


def dates_with_multiple_files(messages: DataFrame) -> DataFrame:
    """Market days claimed by two or more files (each multiplies price rows)."""
    return (file_dates(messages)
            .groupBy("market", "file_date")
            .agg(F.count(F.lit(1)).alias("files"))
            .where(F.col("files") >= 2))


def late_arrivals(messages: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per market: files, files first ingested more than `late_hours` after
    midnight of their date, and the worst delay in hours.

    Times are zone-less, so the delay is a plain difference of wall-clock
    times, unaffected by the session time zone.
    """
    per_file = (messages.groupBy("source_file")
                .agg(_first_message().alias("m"), F.min("ingested_at").alias("arrival"))
                .select("source_file", F.col("m.market").alias("market"),
                        F.to_date("m.valid_time").cast("timestamp_ntz").alias("day_start"),
                        "arrival"))
    delay = F.timestamp_diff("MICROSECOND", "day_start", "arrival") / F.lit(3.6e9)
    return (per_file.withColumn("delay_hours", delay)
            .groupBy("market")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("delay_hours") > late_hours).alias("late_files"),
                 F.max("delay_hours").alias("max_delay_hours")))


def describe_cells_approx(messages: DataFrame, percentiles=(0.05, 0.5, 0.95),
                          accuracy: int = 10000) -> DataFrame:
    """Per variable over all valid cells: exact count, min, max and mean, and
    approximate percentiles (rank error at most 1/accuracy).

    Copies are removed before the cells are exploded; the explode is narrow
    and the percentile sketch is merged map-side, so no variable's cells are
    gathered in one place.
    """
    distinct = messages.select("source_file", "message_no", "variable", "values") \
        .dropDuplicates(["source_file", "message_no"])
    cells = distinct.select("variable", F.explode(valid_cells("values")).alias("x"))
    q = F.percentile_approx("x", list(percentiles), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
    return (cells.groupBy("variable")
            .agg(F.count(F.lit(1)).alias("cells"), F.min("x").alias("min"),
                 F.max("x").alias("max"), F.avg("x").alias("mean"), q.alias("q"))
            .select("variable", "cells", "min", "max", "mean",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(names)]))


def distinct_times_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per market, a HyperLogLog++ estimate of distinct valid times.

    rsd = 0.01 keeps the estimate well inside 5 % of the exact count; copies
    do not change a distinct count.
    """
    return (messages.groupBy("market")
            .agg(F.greatest(F.approx_count_distinct("valid_time", rsd), F.lit(1))
                 .cast("bigint").alias("distinct_times")))


def archive_reconciliation(listed: DataFrame, messages: DataFrame) -> DataFrame:
    """Files on one side only of the archive listing and the decoded messages:
    `not_decoded` to run again, `not_listed` to restore."""
    decoded = file_dates(messages).select(F.col("source_file").alias("path"),
                                          F.col("market").alias("_market"), F.lit(1).alias("_found"))
    both = listed.select("path", "market", "length", F.lit(1).alias("_listed")) \
        .join(decoded, "path", "full_outer")
    return (both.where("_listed is null or _found is null")
            .select("path", F.coalesce("market", "_market").alias("market"),
                    F.when(F.col("_found").isNull(), "not_decoded").otherwise("not_listed")
                    .alias("problem"), "length"))
