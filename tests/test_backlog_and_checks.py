"""Raw grid files, the archive check and the bar checks on made-up input."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wxbars.operators.drift import feature_drift
from wxbars.operators.grids import archive_reconciliation
from wxbars.operators.price_bars import price_bar_checks
from wxbars.sources.tables import GRID_MESSAGES_SCHEMA


def grib_message(packed, width, shape, scale=0, decimal=0, mask=None, hours=0):
    """A message for the test whose reference value is 2.0."""
    def section(body):
        return (len(body) + 3).to_bytes(3, "big") + body

    product = bytes([128, 98, 1, 255, 128 | 64 * (mask is not None), 167, 105, 0, 2, 25, 3, 31, 18, 0,
                     1, hours, 0, 0, 0, 0, 0, 21, 0]) + decimal.to_bytes(2, "big")
    grid = bytes([0, 255, 0]) + shape[1].to_bytes(2, "big") + shape[0].to_bytes(2, "big") + bytes(22)
    bits = "".join(f"{v:0{width}b}" for v in packed) if width else ""
    bits += "0" * (-len(bits) % 8)
    data = bytes([0]) + scale.to_bytes(2, "big") + bytes([65, 32, 0, 0, width]) \
        + (int(bits, 2).to_bytes(len(bits) // 8, "big") if bits else b"")
    parts = section(product) + section(grid)
    if mask is not None:
        flags = np.packbits(np.array(mask, np.uint8)).tobytes()
        parts += section(bytes([-len(mask) % 8, 0, 0]) + flags)
    parts += section(data) + b"7777"
    return b"GRIB" + (len(parts) + 8).to_bytes(3, "big") + b"\1" + parts


def test_archive_files_on_one_side_only(spark):
    listed = spark.createDataFrame([("/g/M/a.grib", "M", 5), ("/g/M/b.grib", "M", 0)],
                                   "path string, market string, length long")
    time = dt.datetime(2025, 1, 1)
    messages = spark.createDataFrame(
        [(path, 1, "M", "x", 0, "surface", time, 1, 1, None, time)
         for path in ("/g/M/a.grib", "/g/M/old.grib", "/g/M/old.grib")], GRID_MESSAGES_SCHEMA)
    assert sorted(map(tuple, archive_reconciliation(listed, messages).collect())) == [
        ("/g/M/b.grib", "M", "not_decoded", 0), ("/g/M/old.grib", "M", "not_listed", None)]


def test_bars_that_contradict_themselves(spark):
    day = dt.date(2025, 1, 1)
    rows = [("M", day, 10.0, 10.0, 11.0, 9.0, 0.5), ("M", day + dt.timedelta(1), 12.0, 8.0, 11.0, 9.0, 0.2),
            ("M", day + dt.timedelta(2), 12.0, None, 13.0, None, 0.01), ("N", day, 0.0, 0.0, 0.0, 0.0, 0.3),
            ("N", day + dt.timedelta(1), 1.0, 1.0, 1.0, 1.0, 0.3)]
    bars = spark.createDataFrame(rows, "market string, timestamp date, WTI_Close double, WTI_Open double, "
                                       "WTI_High double, WTI_Low double, WTI_Change_Percent double")
    found = {(r.market, r.timestamp.day, r.check): round(r.excess, 9) for r in price_bar_checks(bars).collect()}
    assert found == {("M", 2, "close_above_high"): 1.0, ("M", 2, "open_below_low"): 1.0,
                     ("M", 3, "change_percent"): 0.01}


def test_drift_compares_months_with_the_year_before(spark):
    rng = np.random.default_rng(2)
    dates = pd.date_range("2023-01-15", periods=40, freq="23D").append(pd.date_range("2027-01-01", periods=2))
    frame = pd.DataFrame({"market": "M", "date": dates.date, "a": rng.normal(1e5, 5, len(dates)), "b": 0.1})
    found = feature_drift(spark.createDataFrame(frame), ["a", "b"]).collect()
    months = frame.assign(month=dates.to_period("M"))
    assert len(found) == 2 * months["month"].nunique()
    for r in found:
        month = pd.Period(r.month, "M")
        own = months[months["month"] == month][r.feature]
        base = months[(months["month"] < month) & (months["month"] >= month - 12)][r.feature]
        assert (r.files, r.base_files) == (len(own), len(base))
        for value, expected in ((r["mean"], own.mean()), (r.spread, own.std()),
                                (r.base_mean, base.mean()), (r.base_spread, base.std())):
            assert value is None if np.isnan(expected) else value == pytest.approx(expected, rel=1e-9, abs=1e-12)
        if r.feature == "b":
            assert r.spread in (0.0, None) and r.shift is None and r.drifted is False
