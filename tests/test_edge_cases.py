"""Small invented inputs with odd rows, checked against hand-worked values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxbars.functions import parsing
from wxbars.models import linear
from wxbars.operators import grids, price_bars, profile, splits, timeseries


def test_parsers_reject_dirty_text(spark):
    df = spark.createDataFrame(
        [("7.5", "1.5K", "-2.50%", "1/5/2024"), ("n/a", "500", "3%", "01/05/2024"),
         ("1,234.5", None, None, "2/30/2024"), ("NaN", "1.2M", "x", "2024-01-05"),
         (" 8 ", "2k", "1.5", "  ")],
        "p string, v string, c string, d string")
    got = df.select(parsing.parse_decimal("p").alias("p"), parsing.parse_volume("v").alias("v"),
                    parsing.parse_percent("c").alias("c"),
                    parsing.parse_us_date("d").cast("string").alias("d")).collect()
    assert [r.p for r in got] == [7.5, None, None, None, 8.0]
    assert [r.v for r in got] == [1500.0, 500000.0, None, None, None]
    assert [r.c for r in got] == [-0.025, 0.03, None, None, 0.015]
    assert [r.d for r in got] == ["2024-01-05", "2024-01-05", None, None, None]


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "market string, feed_file string, line_no int, "
                                       "quote_date string, price string, open string, high string, "
                                       "low string, vol string, change_pct string, loaded_at timestamp_ntz")


def test_latest_delivery_wins_and_copies_count_once(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 6), dt.datetime(2024, 2, 1)
    rows = [
        ("M", "M_202401.csv", 1, "1/5/2024", "10.00", "9", "11", "8", "1K", "1%", t1),
        ("M", "M_202401.csv", 1, "1/5/2024", "10.00", "9", "11", "8", "1K", "1%", t1),
        ("M", "M_202401_fix.csv", 1, "01/05/2024", "n/a", "9", "11", "8", None, "1%", t2),
        ("M", "M_202401.csv", 2, "1/4/2024", "9.00", "bad", "11", "8", "1K", "1%", t1),
    ]
    q = _quotes(spark, rows)
    bars = price_bars.load_price_bars(q).collect()
    assert len(bars) == 1 and bars[0].WTI_Close is None and bars[0].WTI_Volume is None
    versions = price_bars.price_quote_versions(q).collect()
    assert [(r.versions, r.first_close, r.final_close) for r in versions] == [(2, 10.0, None)]
    rejects = price_bars.price_parse_rejects(q).collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(2, "bad_open")]


def _series(spark, values):
    return spark.createDataFrame([("m", i, v) for i, v in enumerate(values)],
                                 "market string, t int, x double")


def test_moving_average_needs_full_window(spark):
    df = _series(spark, [1.0, 3.0, None, 5.0, 7.0])
    got = timeseries.moving_average(df, "x", 2, order_by=("t",)).orderBy("t").collect()
    assert [r.sma_2 for r in got] == [None, 2.0, None, None, 6.0]


def test_rsi_uses_simple_means(spark):
    df = _series(spark, [10.0, 13.0, 12.0, 12.0, 12.0, 12.0, 14.0])
    got = timeseries.rsi(df, "x", 3, order_by=("t",)).orderBy("t").collect()
    assert [r.price_rsi for r in got] == [None, None, 75.0, 75.0, 0.0, None, 100.0]


def test_forward_then_backward_fill(spark):
    df = _series(spark, [None, 2.0, None, 5.0, None])
    got = timeseries.forward_backward_fill(df, ["x"], order_by=("t",)).orderBy("t").collect()
    assert [r.x for r in got] == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_fill_keeps_all_null_series_null(spark):
    df = _series(spark, [None, None])
    got = timeseries.forward_backward_fill(df, ["x"], order_by=("t",)).collect()
    assert [r.x for r in got] == [None, None]


def test_grid_means_skip_masked_cells_and_weigh_cells_equally(spark):
    import datetime as dt
    day = dt.datetime(2024, 3, 2)
    rows = [("f", 1, "M", "Total precipitation", 0, "surface", dt.datetime(2024, 3, 1, 18), 1, 2,
             [0.0, 0.0], day),
            ("f", 2, "M", "2 metre temperature", 2, "x", day, 1, 2, [1.0, 3.0], day),
            ("f", 3, "M", "2 metre temperature", 2, "x", day, 1, 2, [8.0, None], day),
            ("f", 4, "M", "2 metre temperature", 2, "x", day, 1, 1, [float("nan")], day),
            ("f", 4, "M", "2 metre temperature", 2, "x", day, 1, 1, [float("nan")], day)]
    from wxbars.sources.tables import GRID_MESSAGES_SCHEMA
    msgs = spark.createDataFrame(rows, GRID_MESSAGES_SCHEMA)
    means = grids.field_means(msgs).where(F.col("variable") == "2 metre temperature").collect()
    assert [(r.messages, r.cells, r.mean) for r in means] == [(3, 3, 4.0)]
    dates = grids.file_dates(msgs).collect()
    assert str(dates[0].file_date) == "2024-03-01"
    stats = grids.grid_cell_stats(msgs).where(F.col("variable") == "2 metre temperature").collect()
    assert (stats[0].cells, stats[0].masked_cells, stats[0].shapes) == (5, 2, 2)


def test_wind_components_cancel(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "wind_u_10m double, wind_v_10m double")
    from wxbars.functions.measures import wind_speed
    assert df.select(wind_speed("wind_u_10m", "wind_v_10m")).first()[0] == 0.0


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = profile.describe_numeric(df).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(r.stddev, 1.290994, rel_tol=1e-6)


def test_histogram_keeps_empty_bins_and_maximum(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (None,)], "x double")
    got = profile.histogram(df, ["x"], 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [1, 1, 0, 1]


def test_correlation_is_null_where_shared_rows_are_constant(spark):
    # The first column varies, but only where the second is missing.
    rows = [(0.08, float(i * i)) for i in range(11)] + [(0.01, None), (5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(df).collect()}
    assert got == {("a", "a"): 1.0, ("b", "b"): 1.0, ("a", "b"): None, ("b", "a"): None}


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(df).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


@pytest.mark.parametrize("n,expected", [(3, 1), (7, 2), (15, 3)])
def test_chronological_split_sizes(spark, n, expected):
    df = spark.createDataFrame([("m", i) for i in range(n)], "market string, t int")
    got = splits.chronological_split(df, 0.2, order_by=("t",)).orderBy("t").collect()
    assert sum(r.is_test for r in got) == expected
    assert all(r.is_test for r in got[n - expected:])


def test_contiguous_folds_sizes(spark):
    df = spark.createDataFrame([("m", i) for i in range(8)], "market string, t int")
    got = splits.contiguous_folds(df, 3, order_by=("t",)).orderBy("t").collect()
    assert [r.fold for r in got] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_random_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([("m", i) for i in range(101)], "market string, t int")
    a = splits.random_split(df, ["market", "t"], 0.2, 42, bucket_bits=3)
    b = splits.random_split(df.repartition(7), ["market", "t"], 0.2, 42, bucket_bits=3)
    c = splits.random_split(df, ["market", "t"], 0.2, 7, bucket_bits=3)
    ta = {r.t for r in a.where("is_test").collect()}
    assert len(ta) == 21
    assert ta == {r.t for r in b.where("is_test").collect()}
    assert ta != {r.t for r in c.where("is_test").collect()}


def test_ridge_one_feature_closed_form(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    terms = dict(linear.fit_linear(df, ["x"], "y", 1.0))
    assert math.isclose(terms["x"], 4 / 3) and math.isclose(terms["intercept"], 4 / 3)


def test_ridge_matches_numpy_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) * [1.0, 50.0, 0.01] + [5.0, 300.0, 0.0]
    y = x @ [2.0, -0.1, 30.0] + 7.0 + rng.normal(size=60)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    got = dict(linear.fit_linear(df, ["a", "b", "c"], "y", 2.0))
    xc = x - x.mean(axis=0)
    beta = np.linalg.solve(xc.T @ xc + 2.0 * np.eye(3), xc.T @ (y - y.mean()))
    assert np.allclose([got["a"], got["b"], got["c"]], beta, rtol=1e-9)
    assert math.isclose(got["intercept"], y.mean() - x.mean(axis=0) @ beta, rel_tol=1e-9)


def test_ols_rank_deficient_gives_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 2.0), (3.0, 6.0, 4.0)],
                               "a double, b double, y double")
    assert all(c is None for _, c in linear.fit_linear(df, ["a", "b"], "y", 0.0))


def test_per_group_fit_never_pools(spark):
    rows = [("p", float(i), 2.0 * i + 1) for i in range(5)] + \
           [("q", float(i), -1.0 * i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {(r.g, r.term): r.coefficient
           for r in linear.fit_linear_per_group(df, ["x"], "y", ["g"], 0.0).collect()}
    assert math.isclose(got[("p", "x")], 2.0) and math.isclose(got[("q", "x")], -1.0)


def test_sort_by_time_puts_missing_dates_last(spark):
    import datetime as dt
    df = spark.createDataFrame([("m", None, "b"), ("m", dt.date(2024, 1, 2), "a"),
                                ("m", dt.date(2024, 1, 1), "z"), ("m", dt.date(2024, 1, 1), "y")],
                               "market string, timestamp date, source_file string")
    got = [(str(r.timestamp), r.source_file) for r in timeseries.sort_by_time(df).collect()]
    assert got == [("2024-01-01", "y"), ("2024-01-01", "z"), ("2024-01-02", "a"), ("None", "b")]
