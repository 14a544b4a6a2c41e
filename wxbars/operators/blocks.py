"""Windows over long series, in blocks of rows.

A window over a whole series puts the series into one task, however long it is.
These operators number the rows first, from row counts per month, and cut the
numbered series into blocks.  A block takes along the few rows next to it that its
windows look at.  What reaches further, such as the last known value, is passed
on from block to block in a table of one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 100_000
POSITION, BLOCK, SERIES_ROWS = "_position", "_block", "_series_rows"


def _join_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join in which NULL keys match each other."""
    renamed = small.withColumnsRenamed({c: f"_on_{c}" for c in on})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in on])
    return df.join(renamed, same, "left").drop(*[f"_on_{c}" for c in on])


def _span(df: DataFrame, column: str) -> Column:
    """A part of the series' order that holds a bounded share of its rows."""
    dated = isinstance(df.schema[column].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return F.date_trunc("month", column) if dated else F.col(column)


def with_positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Adds each row's position in its series from 0, and the series' row count.

    Rows are ranked within a month (or a value, where `order_by` starts with no
    date), and the months before add their row counts.  `df` is read twice.
    """
    parted = df.withColumn("_span", _span(df, order_by[0]))
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(*keys, "_span").agg(F.count(F.lit(1)).alias("_size")).select(
        *keys, "_span", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_size").over(series).alias(SERIES_ROWS))
    inside = Window.partitionBy(*keys, "_span").orderBy(*order_by)
    ranked = parted.withColumn("_rank", F.row_number().over(inside) - 1)
    return (_join_small(ranked, sizes, [*keys, "_span"])
            .withColumn(POSITION, F.col("_rank") + F.col("_earlier"))
            .drop("_span", "_rank", "_earlier"))


def in_blocks(df: DataFrame, keys: Sequence[str],
              compute: Callable[[DataFrame, list[str], list[str]], DataFrame],
              before: int = 0, after: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply `compute(rows, keys, order)`, whose windows reach at most `before` rows
    back and `after` rows ahead, block by block.  `df` comes from `with_positions`."""
    def block(position: Column) -> Column:
        return F.floor(position / block_rows)
    at = F.col(POSITION)
    copied = df.withColumn(BLOCK, F.explode(F.sequence(
        block(F.greatest(at - after, F.lit(0))), block(at + before))))
    return compute(copied, [*keys, BLOCK], [POSITION]).where(F.col(BLOCK) == block(at))


def fill_in_blocks(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Replace NULLs by the last earlier value, then by the first later one.

    `df` comes from `in_blocks`.  It is read twice.
    """
    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col(POSITION))
    edges = df.groupBy(*keys, BLOCK).agg(
        *[F.max_by(c, known(c)).alias(f"_last_{i}") for i, c in enumerate(cols)],
        *[F.min_by(c, known(c)).alias(f"_first_{i}") for i, c in enumerate(cols)])
    series = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    passed_on = edges.select(*keys, BLOCK, *[
        F.coalesce(F.last(f"_last_{i}", ignorenulls=True).over(earlier),
                   F.first(f"_first_{i}", ignorenulls=True).over(whole)).alias(f"_carried_{i}")
        for i in range(len(cols))])
    running = (Window.partitionBy(*keys, BLOCK).orderBy(POSITION)
               .rowsBetween(Window.unboundedPreceding, 0))
    inside = df.withColumns({c: F.last(c, ignorenulls=True).over(running) for c in cols})
    joined = _join_small(inside, passed_on, [*keys, BLOCK])
    return (joined.withColumns({c: F.coalesce(c, f"_carried_{i}") for i, c in enumerate(cols)})
            .drop(*[f"_carried_{i}" for i in range(len(cols))]))


def without_positions(df: DataFrame) -> DataFrame:
    return df.drop(POSITION, BLOCK, SERIES_ROWS)
