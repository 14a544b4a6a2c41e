"""Properties that must hold whatever the data: order and partitioning do not
change results, series never mix, and sizes add up."""

import pytest
from pyspark.sql import functions as F

from wxbars.operators import price_bars, profile, splits, timeseries
from wxbars.plans import features
from wxbars.sources import tables


@pytest.fixture(scope="module")
def quotes(spark, data_dir):
    return tables.price_quotes(spark, f"{data_dir}/sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_indicators_ignore_input_order_and_partitioning(spark, quotes):
    base = timeseries.price_indicators(price_bars.load_price_bars(quotes))
    shuffled = quotes.repartition(13, "line_no").orderBy(F.rand(5))
    again = timeseries.price_indicators(price_bars.load_price_bars(shuffled))
    assert _rows(base) == _rows(again)


def test_rsi_in_range_and_series_do_not_mix(spark, quotes):
    bars = price_bars.load_price_bars(quotes)
    one = bars.where(F.col("market") == "HB00001")
    alone = timeseries.rsi(one).select("timestamp", "price_rsi")
    mixed = timeseries.rsi(bars).where(F.col("market") == "HB00001") \
        .select("timestamp", "price_rsi")
    assert _rows(alone) == _rows(mixed)
    out = timeseries.rsi(bars).where(F.col("price_rsi").isNotNull())
    assert out.where((F.col("price_rsi") < 0) | (F.col("price_rsi") > 100)).count() == 0


def test_histogram_counts_add_up(spark, quotes):
    bars = price_bars.load_price_bars(quotes)
    hist = profile.histogram(bars, ["WTI_Close", "WTI_Volume"], 20)
    sums = {r.column_name: r.total for r in
            hist.groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
    assert sums["WTI_Close"] == bars.where(F.col("WTI_Close").isNotNull()).count()
    assert sums["WTI_Volume"] == bars.where(F.col("WTI_Volume").isNotNull()).count()


def test_splits_are_complete_and_disjoint(spark, quotes):
    bars = price_bars.load_price_bars(quotes)
    held = splits.chronological_split(bars, 0.2, order_by=("timestamp",))
    per_market = held.groupBy("market").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if("is_test").alias("t")).collect()
    assert all(r.t == -(-r.n // 5) for r in per_market)
    rand = splits.random_split(bars, ["market", "timestamp"], 0.2, 42)
    n = bars.count()
    assert rand.count() == n and rand.where("is_test").count() == -(-n // 5)


def test_feature_rows_are_unique_per_key(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = features.build_feature_table(tables.price_quotes(spark, folder),
                                        tables.grid_messages(spark, folder),
                                        tables.variable_catalog(spark, folder))
    assert rows.count() == rows.select(*features.FEATURE_KEYS).distinct().count()
