"""Where on a market's grid the weather moves with its price.

Cell arrays are added up element by element within each task, so a day with many
files moves one array per task and not one row per cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxbars.operators.grids import file_dates

TEMPERATURE = "2 metre temperature"


def daily_returns(bars: DataFrame) -> DataFrame:
    """(market, timestamp, price_return): change of the close since the bar before.

    NULL without two closes or after a close of 0.
    """
    before = F.lag("WTI_Close").over(Window.partitionBy("market").orderBy("timestamp"))
    return bars.select("market", "timestamp", (F.try_divide("WTI_Close", before) - 1)
                       .alias("price_return"))


def _add(total: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Sum of two arrays of any length; cells that one lacks count as 0."""
    if len(more) > len(total):
        total, more = more.copy(), total
    total[:len(more)] += more
    return total


def _lists(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """Each list as an array with NaN for missing cells."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.r_[0, np.cumsum(column.value_lengths().fill_null(0).to_numpy())].tolist()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def _sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and counts of valid cells per market and date of each batch."""
    for batch in batches:
        totals: dict[tuple, list[np.ndarray]] = {}
        days = zip(batch.column("market").to_pylist(), batch.column("date").to_pylist())
        for day, cells in zip(days, _lists(batch.column("values"))):
            valid = ~np.isnan(cells)
            sums, counts = totals.get(day, [np.zeros(0), np.zeros(0)])
            totals[day] = [_add(sums, np.where(valid, cells, 0.0)), _add(counts, valid.astype(float))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([m for m, _ in totals], pa.string()), pa.array([d for _, d in totals], pa.date32()),
             *[pa.array([t[i] for t in totals.values()], pa.list_(pa.float64())) for i in (0, 1)]],
            names=["market", "date", "sums", "counts"])


def _mean_cells(table: pa.Table) -> pa.Table:
    """The mean of every cell from one day's partial sums; NaN where none is valid."""
    sums, counts = np.zeros(0), np.zeros(0)
    for more, n in zip(_lists(table["sums"]), _lists(table["counts"])):
        sums, counts = _add(sums, more), _add(counts, n)
    means = np.divide(sums, counts, out=np.full(len(sums), np.nan), where=counts > 0)
    return table.slice(0, 1).select(["market", "date"]).append_column(
        "cells", pa.array([means], pa.list_(pa.float64())))


def daily_cell_means(messages: DataFrame, variable: str = TEMPERATURE) -> DataFrame:
    """(market, date, cells): each cell's mean over all of a day's messages.

    Copies of a message count once, and NULL and NaN cells are skipped.
    """
    dates = file_dates(messages).select("source_file", "market", F.col("file_date").alias("date"))
    found = (messages.where((F.col("variable") == variable) & F.col("values").isNotNull())
             .select("source_file", "message_no", "values").join(dates, "source_file")
             .dropDuplicates(["source_file", "message_no"]).select("market", "date", "values"))
    return (found.mapInArrow(_sum_cells, "market string, date date, sums array<double>, "
                             "counts array<double>")
            .groupBy("market", "date")
            .applyInArrow(_mean_cells, "market string, date date, cells array<double>"))


def correlations(cells: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Days with both values and their Pearson r for every column of `cells`.

    r is NaN with fewer than two such days or when either side never changes.
    """
    both = ~np.isnan(cells) & ~np.isnan(prices)[:, None]
    days = both.sum(axis=0)

    def centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.where(both, values, np.inf).min(axis=0, initial=np.inf)
        high = np.where(both, values, -np.inf).max(axis=0, initial=-np.inf)
        mean = np.where(both, values, 0.0).sum(axis=0) / np.maximum(days, 1)
        return np.where(both, values - mean, 0.0), low < high

    (x, x_moves), (y, y_moves) = centred(cells), centred(np.repeat(prices[:, None], cells.shape[1], 1))
    scale = np.sqrt((x * x).sum(axis=0) * (y * y).sum(axis=0))
    moves = x_moves & y_moves & (scale > 0)
    return days, np.divide((x * y).sum(axis=0), scale, out=np.full(len(days), np.nan), where=moves)


def _map_market(table: pa.Table) -> pa.Table:
    days_cells = _lists(table["cells"])
    cells = np.full((len(days_cells), max(map(len, days_cells))), np.nan)
    for row, found in zip(cells, days_cells):
        row[:len(found)] = found
    prices = table["price_return"].to_numpy().astype(float)
    days, r = correlations(cells, prices)
    return pa.table({"market": pa.array([table["market"][0].as_py()] * len(r), pa.string()),
                     "cell": pa.array(np.arange(len(r)), pa.int32()), "days": pa.array(days, pa.int64()),
                     "r": pa.array(r, from_pandas=True)})


def temperature_price_map(messages: DataFrame, bars: DataFrame) -> DataFrame:
    """(market, cell, days, r): how the temperature of every grid cell moves with the
    market's daily return.

    `days` counts dates with both values.  A market's days are bounded by the
    calendar and its grid is fixed, so one task can hold a market.
    """
    returns = daily_returns(bars).withColumnRenamed("timestamp", "date")
    return (daily_cell_means(messages).join(returns, ["market", "date"], "left")
            .groupBy("market").applyInArrow(_map_market, "market string, cell int, days long, r double"))
