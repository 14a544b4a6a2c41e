"""Next-day backtests and temperature maps against plain numpy."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxbars.operators import price_map
from wxbars.plans import backtests

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 200, 2)]


def invented(spark, days=DAYS, seed=4):
    """Made-up bars and weather rows of two markets."""
    rng = random.Random(seed)
    bars, weather = [], []
    for market in ("A", "B"):
        close = 50.0
        for i, day in enumerate(days):
            close += rng.gauss(0, 1)
            bars.append((market, day, None if i == 30 else close, close - 1, close + 1, close - 2, 1e6, 0.1))
            for k in range(i % 3):
                weather.append((market, day, f"{market}{i:03d}_{k}", rng.random(), 280 + rng.gauss(0, 5)))
    return (spark.createDataFrame(bars, "market string, timestamp date, WTI_Close double, WTI_Open double,"
                                  "WTI_High double, WTI_Low double, WTI_Volume double,"
                                  "WTI_Change_Percent double"),
            spark.createDataFrame(weather, "market string, date date, source_file string,"
                                  "humidity_700 double, temp_surface double"))


def test_each_month_is_predicted_from_the_past(spark):
    bars, weather = invented(spark)
    rows = backtests.next_day_rows(bars, weather).toPandas()
    found = backtests.next_day_backtest(bars, weather).toPandas().set_index("source_file")
    month = rows.target_date.map(lambda d: (d.year, d.month))
    assert len(found) == (month > month.min()).sum() > 0
    for m in sorted(set(month))[1:]:
        past, now = rows[month < m], rows[month == m]
        x = past[backtests.FEATURES].to_numpy()
        mean, y = x.mean(axis=0), past.Actual.to_numpy()
        b = np.linalg.solve((x - mean).T @ (x - mean) + np.eye(5), (x - mean).T @ (y - y.mean()))
        expected = y.mean() + (now[backtests.FEATURES].to_numpy() - mean) @ b
        assert found.loc[now.source_file].Predicted.to_numpy() == pytest.approx(expected, rel=1e-8)
    assert (found.Naive != found.Actual).all()


def test_later_data_never_change_a_month(spark):
    bars, weather = invented(spark)
    end = dt.date(2024, 5, 1)
    # Prices and weather of May and later are replaced by others.
    other_bars, other_weather = invented(spark, seed=5)
    mixed = (bars.where(F.col("timestamp") < end).unionByName(other_bars.where(F.col("timestamp") >= end)),
             weather.where(F.col("date") < end).unionByName(other_weather.where(F.col("date") >= end)))
    before = [{tuple(r) for r in backtests.next_day_backtest(*tables)
               .where(F.col("target_date") < end).collect()} for tables in ((bars, weather), mixed)]
    assert len(before[0]) > 20
    key = [sorted((r[2], r[3], round(r[5], 7)) for r in rows) for rows in before]
    assert key[0] == key[1]


def test_backtest_without_weather(spark):
    bars, weather = invented(spark)
    assert backtests.next_day_backtest(bars, weather.limit(0)).collect() == []


def test_temperature_map_equals_numpy(spark):
    rng = random.Random(8)
    days, messages, per_day = DAYS[:12], [], {}
    for i, day in enumerate(days):
        for k in range(1 + i % 3):
            for n in (1, 2):
                cells = [None if rng.random() < 0.1 else float("nan") if rng.random() < 0.1
                         else 5.0 if c == 1 else rng.gauss(280, 5) for c in range(4 + 2 * (n % 2))]
                row = (f"f{i}_{k}", n, "A", "2 metre temperature",
                       dt.datetime.combine(day, dt.time(6)), cells)
                messages += [row] * (1 + (i + n) % 2)           # some messages have copies
                per_day.setdefault(day, []).append(cells)
            messages.append((f"f{i}_{k}", 3, "A", "Specific humidity",
                             dt.datetime.combine(day, dt.time(6)), [1.0] * 9))
    messages += [("g", 1, "no prices", "2 metre temperature", dt.datetime(2024, 1, 1), [1.0, None]),
                 ("g", 2, "no prices", "2 metre temperature", dt.datetime(2024, 1, 1), None)]
    closes = [rng.uniform(40, 60) if i != 5 else None for i in range(len(days))]
    bars = spark.createDataFrame([("A", d, c) for d, c in zip(days, closes)],
                                 "market string, timestamp date, WTI_Close double")
    found = {(r.market, r.cell): (r.days, r.r) for r in price_map.temperature_price_map(
        spark.createDataFrame(messages, "source_file string, message_no int, market string,"
                              "variable string, valid_time timestamp, values array<double>")
        .repartition(5), bars).collect()}
    returns = [None, *[b / a - 1 if a and b else None for a, b in zip(closes, closes[1:])]]
    for c in range(6):
        pairs = []
        for day, change in zip(days, returns):
            valid = [m[c] for m in per_day[day] if len(m) > c and m[c] is not None and m[c] == m[c]]
            if valid and change is not None:
                pairs.append((np.mean(valid), change))
        days_found, r = found.pop(("A", c))
        assert days_found == len(pairs)
        assert r is None if c == 1 else r == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], rel=1e-9)
    assert found == {("no prices", 0): (0, None), ("no prices", 1): (0, None)}
