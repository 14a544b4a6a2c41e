"""Arithmetic on bars and grid cells, kept as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """Length of the (already averaged) wind vector; opposite winds cancel."""
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    return F.sqrt(u * u + v * v)


def price_range(high: Column | str, low: Column | str) -> Column:
    """Daily range, NULL when either bound is missing."""
    high = F.col(high) if isinstance(high, str) else high
    low = F.col(low) if isinstance(low, str) else low
    return high - low


def gain_loss(delta: Column) -> tuple[Column, Column]:
    """Split a change into non-negative gain and loss; a missing change is 0/0.

    `greatest` skips NULL, so a NULL delta gives 0 for both.
    """
    return F.greatest(delta, F.lit(0.0)), F.greatest(-delta, F.lit(0.0))


def valid_cells(values: Column | str) -> Column:
    """The cells of a grid array that are neither NULL nor NaN."""
    values = F.col(values) if isinstance(values, str) else values
    return F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x))


def array_sum(values: Column) -> Column:
    """Sum of a double array, computed in place without exploding it."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI division raises otherwise)."""
    return F.try_divide(num, den)
