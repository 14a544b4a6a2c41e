"""Typing, validation and de-duplication of raw daily price quotes.

A raw quote line is accepted when its date is a valid M/d/yyyy date and its
open, high, low, volume and change fields are either missing or parse; the
close may be unparsable (it then becomes NULL and the line stays).  Among the
accepted lines of one market and date, the latest delivery wins: greatest
`loaded_at`, then greatest `feed_file`, then greatest `line_no`.

Identical repeated lines (equal `feed_file` and `line_no`) never change a
winner, so the bar build needs no separate de-duplication pass: one hash
aggregation keyed by (market, date), with map-side partial aggregation, picks
the winner.  A hot market or date therefore never lands whole in one task
before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxbars.functions.parsing import (
    is_valid, parse_decimal, parse_percent, parse_us_date, parse_volume)

BAR_COLUMNS = ["WTI_Close", "WTI_Open", "WTI_High", "WTI_Low", "WTI_Volume",
               "WTI_Change_Percent"]
# Raw CSV header fields and their canonical bar names, in feed order.
RAW_TO_CANONICAL = {
    "quote_date": "timestamp",
    "price": "WTI_Close",
    "open": "WTI_Open",
    "high": "WTI_High",
    "low": "WTI_Low",
    "vol": "WTI_Volume",
    "change_pct": "WTI_Change_Percent",
}
# Rejection reasons, in the order fields are checked.
REJECT_REASONS = ["bad_date", "bad_open", "bad_high", "bad_low", "bad_volume",
                  "bad_change"]
VERSION_ORDER = ["loaded_at", "feed_file", "line_no"]


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Type every field of every raw line and name the first failing field.

    Output: market, feed_file, line_no, quote_date (raw), loaded_at,
    timestamp, the six bar columns and `reason` (NULL for accepted lines).
    """
    ts = parse_us_date("quote_date")
    opened, high, low = parse_decimal("open"), parse_decimal("high"), parse_decimal("low")
    vol, change = parse_volume("vol"), parse_percent("change_pct")
    reason = (F.when(ts.isNull(), F.lit("bad_date"))
              .when(~is_valid("open", opened), F.lit("bad_open"))
              .when(~is_valid("high", high), F.lit("bad_high"))
              .when(~is_valid("low", low), F.lit("bad_low"))
              .when(~is_valid("vol", vol), F.lit("bad_volume"))
              .when(~is_valid("change_pct", change), F.lit("bad_change")))
    return quotes.select(
        "market", "feed_file", "line_no", "quote_date", "loaded_at",
        ts.alias("timestamp"),
        parse_decimal("price").alias("WTI_Close"),
        opened.alias("WTI_Open"), high.alias("WTI_High"), low.alias("WTI_Low"),
        vol.alias("WTI_Volume"), change.alias("WTI_Change_Percent"),
        reason.alias("reason"))


def accepted_quotes(quotes: DataFrame) -> DataFrame:
    """Parsed lines that pass validation (repeated copies still present)."""
    return parse_quotes(quotes).where(F.col("reason").isNull()).drop("reason")


def _version_key() -> F.Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def bars_with_versions(quotes: DataFrame) -> DataFrame:
    """One bar per market and date with the winning line's version columns.

    The version columns (loaded_at, feed_file, line_no) let a later merge
    decide whether an incoming line replaces the stored bar.
    """
    win = F.max_by(F.struct(*[F.col(c) for c in BAR_COLUMNS + VERSION_ORDER]),
                   _version_key()).alias("w")
    return (accepted_quotes(quotes)
            .groupBy("market", "timestamp").agg(win)
            .select("market", "timestamp",
                    *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS + VERSION_ORDER]))


def load_price_bars(quotes: DataFrame) -> DataFrame:
    """One typed daily bar per market and trading date with canonical names."""
    return bars_with_versions(quotes).drop(*VERSION_ORDER)


def price_parse_rejects(quotes: DataFrame) -> DataFrame:
    """Raw lines that fail validation, once per (feed_file, line_no)."""
    return (parse_quotes(quotes)
            .where(F.col("reason").isNotNull())
            .select("market", "feed_file", "line_no", "quote_date", "reason")
            .dropDuplicates(["feed_file", "line_no"]))


def _versions_per_day(quotes: DataFrame) -> DataFrame:
    """Per market and date: distinct accepted versions, first and final close."""
    key = _version_key()
    return (accepted_quotes(quotes)
            .groupBy("market", "timestamp")
            .agg(F.count_distinct("feed_file", "line_no").alias("versions"),
                 F.min_by("WTI_Close", key).alias("first_close"),
                 F.max_by("WTI_Close", key).alias("final_close")))


def price_quote_versions(quotes: DataFrame) -> DataFrame:
    """Market days delivered in two or more accepted versions."""
    return (_versions_per_day(quotes)
            .where(F.col("versions") >= 2)
            .select("market", "timestamp", "versions", "first_close", "final_close"))


def date_coverage(quotes: DataFrame) -> DataFrame:
    """Per market: first and last date, accepted distinct rows, distinct dates.

    Built on the per-day version counts, so both distinct counts come out of
    two ordinary aggregations instead of two distinct aggregates.
    """
    return (_versions_per_day(quotes)
            .groupBy("market")
            .agg(F.min("timestamp").alias("first_date"),
                 F.max("timestamp").alias("last_date"),
                 F.sum("versions").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_dates")))


def null_counts(df: DataFrame) -> DataFrame:
    """Number of NULLs in every column of a table, one row per column.

    One pass: a single global aggregation of `count_if(isnull)` per column,
    unpivoted into rows.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                      for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
             for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*pairs)))


def preview_rows(bars: DataFrame, n: int = 5, keys=("market",),
                 order_by=("timestamp",)) -> DataFrame:
    """The first n rows of every series in time order.

    `row_number() <= n` is planned as a window group limit, which keeps only
    the top n rows per series before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (bars.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


# Stated changes are rounded to a hundredth of a percent.
CHANGE_TOLERANCE = 0.0001


def price_bar_checks(bars: DataFrame) -> DataFrame:
    """One row per bar and check that it fails, with by how much: prices outside
    the day's range, or a stated change that does not fit the bar before.  A
    check that lacks a value does not fail."""
    before = F.lag("WTI_Close").over(Window.partitionBy("market").orderBy("timestamp"))
    change = F.col("WTI_Close") / F.when(before != 0, before) - 1
    excess = {
        "open_above_high": F.col("WTI_Open") - F.col("WTI_High"),
        "close_above_high": F.col("WTI_Close") - F.col("WTI_High"),
        "open_below_low": F.col("WTI_Low") - F.col("WTI_Open"),
        "close_below_low": F.col("WTI_Low") - F.col("WTI_Close"),
        "low_above_high": F.col("WTI_Low") - F.col("WTI_High"),
        "change_percent": F.abs(F.col("WTI_Change_Percent") - change),
    }
    checks = F.array(*[F.struct(F.lit(name).alias("check"), value.alias("excess"))
                       for name, value in excess.items()])
    limit = F.when(F.col("check") == "change_percent", CHANGE_TOLERANCE).otherwise(0.0)
    return (bars.select("market", "timestamp", checks.alias("c"))
            .select("market", "timestamp", F.inline("c")).where(F.col("excess") > limit))
