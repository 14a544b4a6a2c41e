"""Sources, sinks and stored-table merges on small invented inputs."""

import datetime as dt
import struct


from wxbars.plans import reports, stores
from wxbars.plans.versions import StoredTable
from wxbars.sources.tables import GRID_MESSAGES_SCHEMA, PRICE_QUOTES_SCHEMA, variable_catalog


def _fake_decoder(path, content):
    # Made-up file format for the test: pairs of (message_no, value) doubles.
    values = struct.unpack(f"<{len(content) // 8}d", content)
    for i in range(0, len(values), 2):
        yield {"message_no": int(values[i]), "market": "M", "variable": "2 metre temperature",
               "level": 2, "level_type": "heightAboveGround",
               "valid_time": dt.datetime(2025, 1, 1), "grid_rows": 1, "grid_cols": 1,
               "values": [values[i + 1]], "ingested_at": dt.datetime(2025, 1, 2)}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = spark.createDataFrame(
        [("M", dt.date(2025, 1, 2), 0.1 + 0.2, None, "/f/a.grib"),
         ("M", dt.date(2025, 1, 3), 1e-300, -2.5e10, "/f/b.grib"),
         (" M ", None, 0.0, 1.0, ' say "a, b"\\ '), ("N", None, None, None, "two\nlines")],
        "market string, timestamp date, WTI_Close double, lag_volume double, source_file string")
    back = reports.csv_round_trip(spark, df, str(tmp_path / "csv"))
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_missing_csv_folder_fails(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        reports.read_csv(spark, str(tmp_path / "absent"), PRICE_QUOTES_SCHEMA).count()


def _quote(market, feed, line, date, price, loaded):
    return (market, feed, line, date, price, "1", "2", "0.5", "1K", "1%", loaded)


def test_merge_is_idempotent_and_latest_wins(spark, tmp_path):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame([_quote("M", "M_1.csv", 1, "1/2/2025", "10", t0),
                                   _quote("M", "M_1.csv", 2, "1/3/2025", "11", t0)],
                                  PRICE_QUOTES_SCHEMA)
    later = spark.createDataFrame([_quote("M", "M_1_fix.csv", 1, "1/2/2025", "12", t1),
                                   _quote("M", "M_0.csv", 9, "1/3/2025", "99", t0),
                                   _quote("N", "N_1.csv", 1, "bad", "5", t1)],
                                  PRICE_QUOTES_SCHEMA)
    bars, quarantine = str(tmp_path / "bars"), str(tmp_path / "q")
    stores.merge_quotes(spark, first, bars, quarantine)
    stores.merge_quotes(spark, later, bars, quarantine)
    once = sorted((r.timestamp, r.WTI_Close) for r in stores.read_bars(spark, bars).collect())
    stores.merge_quotes(spark, later, bars, quarantine)
    twice = sorted((r.timestamp, r.WTI_Close) for r in stores.read_bars(spark, bars).collect())
    assert once == twice == [(dt.date(2025, 1, 2), 12.0), (dt.date(2025, 1, 3), 11.0)]
    rejected = stores.read_rejects(spark, quarantine).collect()
    assert [(r.feed_file, r.reason) for r in rejected] == [("N_1.csv", "bad_date")]


def test_quarantine_keeps_rejects_of_earlier_batches(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1)
    bars, quarantine = str(tmp_path / "bars"), str(tmp_path / "q")
    for line in (1, 2, 2):
        batch = spark.createDataFrame([_quote("M", "M_1.csv", line, "bad", "5", t0)],
                                      PRICE_QUOTES_SCHEMA)
        stores.merge_quotes(spark, batch, bars, quarantine)
    assert sorted(r.line_no for r in stores.read_rejects(spark, quarantine).collect()) == [1, 2]
    assert stores.read_bars(spark, bars).count() == 0


def test_stored_table_is_replaced_as_a_whole(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v int")

    table = StoredTable(spark, str(tmp_path / "t"), rows(("a", 1)).schema, "k", buckets=8)
    start = rows(("a", 1), ("b", 1), ("c", 1), ("d", 1))
    table.replace(start, table.touched_by(start))
    touched = table.touched_by(rows(("a", 0)))
    assert {f.split("bucket=")[1].split("/")[0] for f in table.read(touched).inputFiles()} == {
        str(b) for b in touched}
    kept = table.read().where(~table.bucket().isin(touched)).collect()
    # A merge that stops before its manifest is complete changes nothing.
    rows(("a", 9)).withColumn("bucket", table.bucket()).write.partitionBy("bucket").parquet(
        f"{table.path}/rows/00000002-stopped")
    (tmp_path / "t" / "manifest" / "00000002-stopped").mkdir()
    assert table.read().count() == 4
    # A bucket can lose all its rows.
    table.replace(rows(("a", 2)).where("false"), touched)
    assert sorted(table.read().collect()) == sorted(kept)


def test_features_go_when_their_file_moves_to_an_unpriced_day(spark, data_dir, tmp_path):
    loaded, noon = dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 2, 12)
    bars, summaries, weather, features = (str(tmp_path / n) for n in "bswf")
    stores.merge_quotes(spark, spark.createDataFrame(
        [_quote("M", "M_1.csv", 1, "1/2/2025", "10", loaded)], PRICE_QUOTES_SCHEMA), bars)
    catalog = variable_catalog(spark, f"{data_dir}/sf0.001")

    def message(number, variable, time):
        return ("/g/M/x.grib", number, "M", variable, 2, "surface", time, 1, 1, [1.0], loaded)

    complete = [message(i, r.variable, noon) for i, r in enumerate(catalog.collect(), start=2)]
    earlier = [message(1, "Total precipitation", noon - dt.timedelta(days=1))]
    found = []
    for batch in (complete, earlier):
        markets = stores.merge_messages(spark, spark.createDataFrame(batch, GRID_MESSAGES_SCHEMA),
                                        catalog, summaries, weather)
        stores.refresh_features(spark, markets, bars, weather, features)
        found.append(stores.read_features(spark, features).count())
    assert found == [1, 0]


def test_command_line_lists_every_job(capsys):
    from wxbars.__main__ import jobs, main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_feature_table" in listed and listed == sorted(jobs())
