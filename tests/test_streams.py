"""Streams take many small files in one merge."""

import datetime as dt

import pytest

from wxbars.operators import grids, price_bars
from wxbars.plans import features
from wxbars.sources import tables
from wxbars.streaming import jobs


DAYS, LOADED = 5, dt.datetime(2025, 2, 1)
FEATURES = {"2 metre temperature": "temp_surface", "Temperature": "temp_500",
            "Mean sea level pressure": "msl_surface", "Relative humidity": "humidity_700",
            **grids.WIND_COMPONENT_COLUMNS}


def _in_small_files(df, folder):
    df.coalesce(1).write.option("maxRecordsPerFile", df.count() // DAYS).parquet(str(folder))
    assert len(list(folder.glob("*.parquet"))) == DAYS
    return str(folder)


def _merges(checkpoint):
    return len([f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()])


@pytest.fixture(scope="module")
def small(spark):
    """Quotes, messages and catalog of one market with a price and a file a day."""
    quotes = [{"market": "M", "feed_file": "M.csv", "line_no": day, "quote_date": f"1/{day}/2025",
               "price": str(10 + day), "loaded_at": LOADED} for day in range(1, DAYS + 1)]
    messages = [{"source_file": f"/g/M/{day}.grib", "message_no": number, "market": "M",
                 "variable": variable, "level": 0, "level_type": "surface",
                 "valid_time": dt.datetime(2025, 1, day, 12), "grid_rows": 1, "grid_cols": 1,
                 "values": [float(day)], "ingested_at": LOADED}
                for day in range(1, DAYS + 1) for number, variable in enumerate(FEATURES)]
    catalog = [(v, f, i) for i, (v, f) in enumerate(FEATURES.items())]
    return (spark.createDataFrame(quotes, tables.PRICE_QUOTES_SCHEMA),
            spark.createDataFrame(messages, tables.GRID_MESSAGES_SCHEMA),
            spark.createDataFrame(catalog, "variable string, feature string, position int"))


def test_feature_stream_merges_small_files_at_once(spark, small, tmp_path):
    quotes, messages, catalog = small
    found = jobs.stream_feature_build(
        spark, _in_small_files(quotes, tmp_path / "quotes"),
        _in_small_files(messages, tmp_path / "messages"), catalog, str(tmp_path / "tables"),
        str(tmp_path / "checkpoint"))
    assert found.count() == DAYS == features.build_feature_table(quotes, messages, catalog).count()
    assert _merges(tmp_path / "checkpoint" / "quotes") == 1
    assert _merges(tmp_path / "checkpoint" / "messages") == 1


def test_weather_stream_merges_small_files_at_once(spark, small, tmp_path):
    _, messages, catalog = small
    found = jobs.stream_weather_reduce(
        spark, _in_small_files(messages, tmp_path / "messages"), catalog,
        str(tmp_path / "summaries"), str(tmp_path / "weather"), str(tmp_path / "checkpoint"))
    assert found.count() == DAYS == grids.reduce_weather_archive(messages, catalog).count()
    assert _merges(tmp_path / "checkpoint") == 1


def test_price_stream_merges_small_files_at_once(spark, small, tmp_path):
    quotes, _, _ = small
    found = jobs.stream_price_upsert(
        spark, _in_small_files(quotes, tmp_path / "quotes"), str(tmp_path / "bars"),
        str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"))
    assert sorted(found.collect()) == sorted(price_bars.load_price_bars(quotes).collect())
    assert _merges(tmp_path / "checkpoint") == 1
