"""Entry points over a folder of input tables.

Each function takes a session and the folder that holds the raw tables
(`price_quotes`, `grid_messages`, `grid_files`, `variable_catalog` as
Parquet) and returns the DataFrame of one report or job.  Nothing is
collected; callers decide whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from wxbars.operators import (drift, grids, price_bars, price_map, profile, splits, timeseries,
                              validate)
from wxbars.plans import (backtests, boosting_jobs, features, jobs, linear_jobs, model_jobs,
                          reports, stores)
from wxbars.session import materialize, work_path
from wxbars.sources import grib, grid_files, tables


def _quotes(spark, folder):
    return tables.price_quotes(spark, folder)


def _messages(spark, folder):
    return tables.grid_messages(spark, folder)


def _catalog(spark, folder):
    return tables.variable_catalog(spark, folder)


def _bars(spark, folder):
    return price_bars.load_price_bars(_quotes(spark, folder))


def _weather(spark, folder):
    return grids.reduce_weather_archive(_messages(spark, folder), _catalog(spark, folder))


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with default parameters."""
    return features.build_feature_table(_quotes(spark, folder), _messages(spark, folder),
                                        _catalog(spark, folder))


# Price quotes -------------------------------------------------------------

def load_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed bars and the quarantine of rejected lines; returns the bars."""
    root = work_path(spark, "price-bars")
    jobs.store(price_bars.price_parse_rejects(_quotes(spark, folder)), f"{root}/quarantine")
    return jobs.store(_bars(spark, folder), f"{root}/bars")


def price_bar_checks(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.price_bar_checks(_bars(spark, folder))


def price_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.price_parse_rejects(_quotes(spark, folder))


def price_quote_versions(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.price_quote_versions(_quotes(spark, folder))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.date_coverage(_quotes(spark, folder))


def quote_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.null_counts(_quotes(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return price_bars.preview_rows(_bars(spark, folder), 5)


# Price windows ------------------------------------------------------------

def price_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store(timeseries.price_indicators(_bars(spark, folder)),
                      work_path(spark, "price-indicators"))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    bars = _bars(spark, folder)
    out = timeseries.moving_average(bars, "WTI_Close", 5)
    out = timeseries.moving_average(out, "WTI_Close", 20)
    return out.select("market", "timestamp", "sma_5", "sma_20")


def price_difference(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.difference(_bars(spark, folder), "WTI_Close") \
        .select("market", "timestamp", "close_change")


def price_rsi(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rsi(_bars(spark, folder), "WTI_Close", 14) \
        .select("market", "timestamp", "price_rsi")


def price_lags(spark: SparkSession, folder: str) -> DataFrame:
    out = timeseries.lag_features(_bars(spark, folder),
                                  {"lag_WTI_Close": "WTI_Close", "lag_volume": "WTI_Volume"})
    return out.select("market", "timestamp", "lag_WTI_Close", "lag_volume")


def volume_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    out = timeseries.forward_fill(_bars(spark, folder), ["WTI_Volume"], suffix="_filled")
    return out.select("market", "timestamp", out["WTI_Volume_filled"].alias("volume_filled"))


def bars_filled(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.forward_backward_fill(_bars(spark, folder), price_bars.BAR_COLUMNS)


def bar_row_index(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.row_index(_bars(spark, folder)).select("market", "timestamp", "row_index")


# Grid archive ---------------------------------------------------------------

def scan_grid_files(spark: SparkSession, folder: str) -> DataFrame:
    return grid_files.scan_grid_listing(tables.grid_files(spark, folder))


def decode_grid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the backlog of raw grid files, less those of unreadable ones."""
    decoded = grib.decode_backlog(tables.read_table(spark, folder, "raw_grid_files"),
                                  tables.read_table(spark, folder, "grid_parameters"))
    return decoded.where("error is null").drop("error")


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return grids.archive_reconciliation(scan_grid_files(spark, folder), _messages(spark, folder))


def select_variables(spark: SparkSession, folder: str) -> DataFrame:
    return grids.select_variables(_messages(spark, folder), _catalog(spark, folder))


def file_dates(spark: SparkSession, folder: str) -> DataFrame:
    return grids.file_dates(_messages(spark, folder))


def field_means(spark: SparkSession, folder: str) -> DataFrame:
    return grids.field_means(_messages(spark, folder))


def weather_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    return grids.weather_wide_table(_messages(spark, folder), _catalog(spark, folder))


def reduce_weather_archive(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store(_weather(spark, folder), work_path(spark, "weather"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.feature_drift(_weather(spark, folder), features.WEATHER_COLUMNS)


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return grids.weather_gaps(_messages(spark, folder), _catalog(spark, folder))


def grid_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    return grids.grid_cell_stats(_messages(spark, folder))


def dates_with_multiple_files(spark: SparkSession, folder: str) -> DataFrame:
    return grids.dates_with_multiple_files(_messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return grids.late_arrivals(_messages(spark, folder))


def describe_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    return grids.describe_cells_approx(_messages(spark, folder))


def distinct_times_approx(spark: SparkSession, folder: str) -> DataFrame:
    return grids.distinct_times_approx(_messages(spark, folder))


def weather_forecast_lead(spark: SparkSession, folder: str) -> DataFrame:
    return features.weather_lead(_weather(spark, folder))


# Feature table ------------------------------------------------------------

def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, the quarantine and the null counts; returns the table."""
    return jobs.run_feature_build(spark, folder, work_path(spark, "features"))


def backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table over the decoded backlog and the archive."""
    return jobs.run_backfill(spark, folder, work_path(spark, "backfill"))


def join_prices_weather(spark: SparkSession, folder: str) -> DataFrame:
    return features.join_prices_weather(features.price_rows(_quotes(spark, folder)),
                                        _weather(spark, folder))


def weather_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    bars, weather = _bars(spark, folder), _weather(spark, folder)
    return features.weather_price_coverage(bars, weather, features.features_from(bars, weather))


# Profiles and checks of the feature table ---------------------------------

def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(feature_rows(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(feature_rows(spark, folder), reports.HISTOGRAM_COLUMNS, 20)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(materialize(feature_rows(spark, folder)))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_profile(feature_rows(spark, folder))


def data_size(spark: SparkSession, folder: str) -> DataFrame:
    return profile.data_size(feature_rows(spark, folder))


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    return profile.long_series(feature_rows(spark, folder), reports.TREND_MEASURES)


def overlay_series(spark: SparkSession, folder: str) -> DataFrame:
    return feature_rows(spark, folder).select(*features.FEATURE_KEYS, "WTI_Close", "temp_surface")


def validate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_shifts(feature_rows(spark, folder))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return validate.required_columns(spark, feature_rows(spark, folder))


def feature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store(reports.quality_report(spark, materialize(feature_rows(spark, folder))),
                      work_path(spark, "quality-report"))


def exploration_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exploration_tables(materialize(feature_rows(spark, folder)))


def feature_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.csv_round_trip(spark, feature_rows(spark, folder),
                                  work_path(spark, "feature-csv"))


# Splits and linear models -------------------------------------------------

def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.chronological_split(feature_rows(spark, folder)) \
        .select(*features.FEATURE_KEYS, "is_test")


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.random_split(feature_rows(spark, folder), features.FEATURE_KEYS, 0.2, 42) \
        .select(*features.FEATURE_KEYS, "is_test")


def contiguous_folds(spark: SparkSession, folder: str) -> DataFrame:
    train = splits.chronological_split(feature_rows(spark, folder)).where(~F.col("is_test"))
    return splits.contiguous_folds(train, 3).select(*features.FEATURE_KEYS, "fold")


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.fit_ols(spark, feature_rows(spark, folder))


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.fit_ridge(spark, feature_rows(spark, folder))


def fit_ridge_per_market(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.fit_ridge_per_market(feature_rows(spark, folder))


def ridge_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the held-out predictions and their errors; returns the predictions."""
    return jobs.run_ridge_job(spark, feature_rows(spark, folder), work_path(spark, "ridge"))


def ridge_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.ridge_holdout_metrics(feature_rows(spark, folder))


def naive_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.naive_forecast_metrics(feature_rows(spark, folder))


def model_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return linear_jobs.model_readiness(spark, feature_rows(spark, folder))


def next_day_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Write next-day forecasts by models of the past and their errors by month."""
    return backtests.run_next_day_backtest(spark, _bars(spark, folder), _weather(spark, folder),
                                           work_path(spark, "backtest"))


# Boosted trees --------------------------------------------------------------

def fit_boosted_regularized(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.fit_boosted_regularized(feature_rows(spark, folder))


def fit_boosted(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.fit_boosted_plain(feature_rows(spark, folder))


def fit_boosted_preset(spark: SparkSession, folder: str) -> DataFrame:
    rows, model = boosting_jobs.fit_boosted_preset(feature_rows(spark, folder))
    return rows.where(~F.col("is_test")).select(*features.FEATURE_KEYS,
                                                 model.prediction().alias("Predicted"))


def boost_stump(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.boost_stump_predictions(feature_rows(spark, folder))


def grid_search_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.grid_search(spark, materialize(feature_rows(spark, folder)))


def tuned_boosting_job(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.tuned_boosting_job(spark, materialize(feature_rows(spark, folder)),
                                            work_path(spark, "tuned-boosting"))


def preset_boosting_job(spark: SparkSession, folder: str) -> DataFrame:
    preds, _ = boosting_jobs.preset_boosting_job(
        spark, feature_rows(spark, folder), work_path(spark, "preset-boosting"))
    return preds


def top_split_features(spark: SparkSession, folder: str) -> DataFrame:
    _, model = boosting_jobs.fit_boosted_preset(feature_rows(spark, folder))
    return boosting_jobs.top_split_features(spark, model)


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    return boosting_jobs.save_and_reload(spark, feature_rows(spark, folder),
                                         work_path(spark, "preset-model"))


def score_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the preset model, then score every complete feature row
    with the model loaded back from storage."""
    rows = materialize(feature_rows(spark, folder))
    out_dir = work_path(spark, "preset-boosting")
    boosting_jobs.preset_boosting_job(spark, rows, out_dir)
    return jobs.store(boosting_jobs.score_rows(spark, rows, f"{out_dir}/model"),
                      f"{out_dir}/scored")


def boost_training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, training and held-out error of the preset model after every tree."""
    return model_jobs.boost_training_curve(feature_rows(spark, folder))


def random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a random forest, its held-out predictions and errors; returns the predictions."""
    return model_jobs.random_forest_job(spark, feature_rows(spark, folder),
                                        work_path(spark, "random-forest"))[0]


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all price models by their error on the same held-out rows."""
    return model_jobs.model_comparison(spark, feature_rows(spark, folder),
                                       work_path(spark, "model-comparison"))


# Stored bars --------------------------------------------------------------

UPSERT_CUTOFF = "2025-07-01 00:00:00"


def upsert_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bars of quotes loaded before the cutoff, merge the later
    quotes into them in place, and return the stored table."""
    root = work_path(spark, "bars-store")
    return stores.upsert_price_bars(spark, _quotes(spark, folder), f"{root}/bars",
                                    f"{root}/quarantine", UPSERT_CUTOFF)


def weather_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, how strongly the close moves with each weather feature."""
    return profile.correlation_by_group(feature_rows(spark, folder), "WTI_Close",
                                        features.WEATHER_COLUMNS, ["market"])


def temperature_price_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and grid cell, how the temperature moves with the daily return."""
    return price_map.temperature_price_map(_messages(spark, folder), _bars(spark, folder))
