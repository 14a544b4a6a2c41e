"""Hold-out splits and cross-validation folds.

Sizes use exact integer arithmetic: a test fraction is read as a decimal
fraction, so 0.2 of 15 rows is 3 (floating point would give
ceil(3.0000000000000004) = 4).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxbars.operators import blocks


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) computed exactly: (n * p + q - 1) div q for p/q."""
    q = Fraction(str(fraction))
    return F.floor((n * F.lit(q.numerator) + F.lit(q.denominator - 1))
                   / F.lit(q.denominator)).cast("bigint")


def chronological_split(df: DataFrame, test_size: float = 0.2, keys=("market",),
                        order_by=("timestamp", "source_file"), name: str = "is_test") -> DataFrame:
    """The last ceil(test_size * n) rows of each series are test rows."""
    n = F.col(blocks.SERIES_ROWS)
    return blocks.without_positions(
        blocks.with_positions(df, keys, order_by)
        .withColumn(name, F.col(blocks.POSITION) >= n - ceil_fraction(n, test_size)))


def contiguous_folds(df: DataFrame, k: int = 3, keys=("market",),
                     order_by=("timestamp", "source_file"), name: str = "fold") -> DataFrame:
    """Unshuffled contiguous folds 0..k-1; the first (m mod k) get one extra row."""
    n, at = F.col(blocks.SERIES_ROWS), F.col(blocks.POSITION)
    size, longer = F.floor(n / k), n % k
    in_longer = longer * (size + 1)
    fold = F.when(at < in_longer, F.floor(at / (size + 1))) \
        .otherwise(longer + F.floor((at - in_longer) / F.greatest(size, F.lit(1))))
    return blocks.without_positions(
        blocks.with_positions(df, keys, order_by).withColumn(name, fold.cast("int")))


def random_split(df: DataFrame, id_cols, test_size: float = 0.2, seed: int = 42,
                 name: str = "is_test", bucket_bits: int = 12) -> DataFrame:
    """Exactly ceil(test_size * n) rows, chosen by a seeded hash of id_cols.

    Rows are ranked by xxhash64(seed, ids) (ties broken by the ids).  The rank
    is computed without a global single-task sort: rows are grouped into
    2**bucket_bits hash buckets by the top bits of the hash, a small table of
    bucket sizes gives each bucket's offset, and rows are numbered within
    their bucket.  The result depends only on the seed and the ids, not on row
    order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - bucket_bits))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    every = Window.orderBy("_bucket")
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(every.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_size").over(every.rowsBetween(Window.unboundedPreceding,
                                              Window.unboundedFollowing)).alias("_n"))
    within = Window.partitionBy("_bucket").orderBy("_h", *id_cols)
    ranked = hashed.join(F.broadcast(offsets), "_bucket")
    rank = F.row_number().over(within) + F.col("_offset")
    return (ranked.withColumn(name, rank <= ceil_fraction(F.col("_n"), test_size))
            .drop("_h", "_bucket", "_offset", "_n"))
