"""Block-wise windows against the same windows over whole series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wxbars.operators import blocks, splits, timeseries
from wxbars.plans import features

ORDER = ["timestamp", "source_file"]


@pytest.fixture(scope="module")
def rows(spark):
    """Feature-like rows: one long series, a short one, one without a market."""
    rng = random.Random(11)
    found = []
    for market, n in [("long", 400), ("short", 3), (None, 30)]:
        for i in range(n):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=i // 3)
            values = [rng.random() if rng.random() > 0.6 and 40 < i < n + 30 else None
                      for _ in features.PRICE_COLUMNS + features.WEATHER_COLUMNS]
            found.append((market, day, f"file{i:04d}", *values))
    names = ["market", "timestamp", "source_file", *features.PRICE_COLUMNS, *features.WEATHER_COLUMNS]
    types = ["string", "date", "string"] + ["double"] * (len(names) - 3)
    return spark.createDataFrame(found, ", ".join(map(" ".join, zip(names, types)))).cache()


def whole_series(joined):
    """Shifts and fills with one window over each series."""
    out = timeseries.lag_features(joined, features.LAGS, 1, ["market"], ORDER)
    out = timeseries.lead_features(out, features.LEADS, 1, ["market"], ORDER)
    return timeseries.forward_backward_fill(out, features.NUMERIC_FEATURES, ["market"], ORDER) \
        .select(*features.FEATURE_COLUMNS)


@pytest.mark.parametrize("block_rows", [1, 7, 100_000])
def test_shifts_and_fills_equal_whole_series(rows, block_rows):
    found = features.shift_and_fill(rows, block_rows=block_rows)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole_series(rows).collect()))


def test_positions_and_folds(rows):
    placed = blocks.with_positions(rows, ["market"], ORDER)
    for r in placed.collect():
        assert r.source_file == f"file{r[blocks.POSITION]:04d}"
        assert r[blocks.SERIES_ROWS] == {"long": 400, "short": 3, None: 30}[r.market]
    for k in (3, 4, 7):
        window = timeseries.series_window(["market"], ORDER)
        folds = splits.contiguous_folds(rows, k).withColumn("expected", F.ntile(k).over(window) - 1)
        assert folds.where("fold is distinct from expected").count() == 0


def test_no_task_holds_a_whole_series(rows):
    parted = blocks.in_blocks(blocks.with_positions(rows, ["market"], ORDER), ["market"],
                              lambda found, keys, order_by: found.withColumn(
                                  "held", F.count("*").over(timeseries.series_window(keys, order_by)
                                                            .rowsBetween(-10**6, 10**6))),
                              before=2, after=1, block_rows=50)
    assert parted.count() == 433
    assert parted.agg(F.max("held")).first()[0] == 53
