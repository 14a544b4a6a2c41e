"""Per-series window operators over daily bars and feature rows.

All frames count rows, not calendar days.  Every operator takes the series
keys and the order explicitly; rows never mix across series.  A series of
daily bars holds at most one row per calendar day, so one series per window
partition is a bounded amount of work per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxbars.functions.measures import gain_loss, price_range


def series_window(keys: Sequence[str], order_by: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order_by)


def moving_average_column(c: str, n: int, keys: Sequence[str],
                          order_by: Sequence[str]) -> Column:
    """Trailing n-row mean including the current row.

    NULL unless all n rows exist and are non-NULL: `count` skips NULLs, so a
    count of n proves both.
    """
    frame = series_window(keys, order_by).rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def moving_average(df: DataFrame, c: str, n: int, keys=("market",),
                   order_by=("timestamp",), name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"sma_{n}", moving_average_column(c, n, keys, order_by))


def difference(df: DataFrame, c: str, keys=("market",), order_by=("timestamp",),
               name: str = "close_change") -> DataFrame:
    """Value minus the previous row's value; NULL on the first row."""
    w = series_window(keys, order_by)
    return df.withColumn(name, F.col(c) - F.lag(c).over(w))


def rsi(df: DataFrame, c: str = "WTI_Close", n: int = 14, keys=("market",),
        order_by=("timestamp",), name: str = "price_rsi") -> DataFrame:
    """Relative strength index from simple (not smoothed) means of gains and losses.

    A missing change counts as zero gain and zero loss, so the first value is
    on the n-th row.  Only gains give 100, only losses 0 and a flat window
    NULL (the division is guarded instead of raising).
    """
    w = series_window(keys, order_by)
    frame = w.rowsBetween(1 - n, 0)
    gain, loss = gain_loss(F.col("_delta"))
    out = (df.withColumn("_delta", F.col(c) - F.lag(c).over(w))
             .withColumn("_gain", gain).withColumn("_loss", loss))
    mean_gain = F.avg("_gain").over(frame)
    mean_loss = F.avg("_loss").over(frame)
    full = F.count(F.lit(1)).over(frame) == n
    value = F.when(full, F.lit(100.0) * F.try_divide(mean_gain, mean_gain + mean_loss))
    return out.withColumn(name, value).drop("_delta", "_gain", "_loss")


def row_index(df: DataFrame, keys=("market",), order_by=("timestamp",),
              name: str = "row_index") -> DataFrame:
    """Zero-based position in the series' time order."""
    w = series_window(keys, order_by)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))


def lag_features(df: DataFrame, mapping: dict[str, str], n: int = 1, keys=("market",),
                 order_by=("timestamp",)) -> DataFrame:
    """`mapping` is {output column: source column}; each gets the value n rows back."""
    w = series_window(keys, order_by)
    return df.withColumns({out: F.lag(src, n).over(w) for out, src in mapping.items()})


def lead_features(df: DataFrame, mapping: dict[str, str], n: int = 1, keys=("market",),
                  order_by=("timestamp",)) -> DataFrame:
    """`mapping` is {output column: source column}; each gets the value n rows ahead."""
    w = series_window(keys, order_by)
    return df.withColumns({out: F.lead(src, n).over(w) for out, src in mapping.items()})


def forward_fill_column(c: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Last non-NULL value up to the current row, without limit."""
    running = series_window(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(c, ignorenulls=True).over(running)


def fill_column(c: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Forward fill, then backward fill what is left.

    After a forward fill only the rows before the series' first non-NULL
    value are still NULL, and a backward fill gives them exactly that first
    value.  So the backward pass is `first(ignorenulls)` over the whole
    partition: computed once per partition, sharing the forward fill's sort,
    instead of a quadratic unbounded-following frame or a second sort.
    """
    whole = series_window(keys, order_by).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    return F.coalesce(forward_fill_column(c, keys, order_by),
                      F.first(c, ignorenulls=True).over(whole))


def forward_fill(df: DataFrame, cols: Sequence[str], keys=("market",),
                 order_by=("timestamp",), suffix: str = "") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": forward_fill_column(c, keys, order_by)
                           for c in cols})


def forward_backward_fill(df: DataFrame, cols: Sequence[str], keys=("market",),
                          order_by=("timestamp",)) -> DataFrame:
    return df.withColumns({c: fill_column(c, keys, order_by) for c in cols})


def price_indicators(bars: DataFrame, keys=("market",), order_by=("timestamp",),
                     sma_rows: int = 20, rsi_rows: int = 14) -> DataFrame:
    """20-row moving average, 14-row RSI, daily range and row position.

    All windows share one partitioning and order, so Spark sorts each series
    once.
    """
    out = bars.withColumn("price_sma_20" if sma_rows == 20 else f"price_sma_{sma_rows}",
                          moving_average_column("WTI_Close", sma_rows, keys, order_by))
    out = rsi(out, "WTI_Close", rsi_rows, keys, order_by)
    out = out.withColumn("price_range", price_range("WTI_High", "WTI_Low"))
    return row_index(out, keys, order_by)


def sort_by_time(df: DataFrame, order_by=("timestamp",), keys=("market",),
                 tie_breakers=("source_file",)) -> DataFrame:
    """Rows in series and time order, missing times last, ties broken by the
    given columns so the order is total.  A global sort: Spark range-partitions
    the rows, so no task holds more than its share."""
    cols = [F.col(k).asc_nulls_last() for k in keys]
    cols += [F.col(c).asc_nulls_last() for c in order_by]
    cols += [F.col(c).asc_nulls_last() for c in tie_breakers if c in df.columns]
    return df.orderBy(*cols)
