"""Series shaping and baselines against direct Python computations."""

import datetime as dt

import numpy as np

from dockflow.operators import series as ser

T0 = dt.datetime(2021, 1, 4, 0, 0)


def series_df(spark, values_by_station):
    rows = [(s, T0 + dt.timedelta(hours=i), int(v)) for s, vals in values_by_station.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "station string, ts timestamp_ntz, net bigint")


def test_naive_seasonal_example(spark):
    train = series_df(spark, {"s": [1, 2, 3, 4]})
    fc = {(r.k, r.h): r.forecast for r in ser.naive_seasonal_forecast(train, (1, 2), 3).collect()}
    assert [fc[(2, h)] for h in (1, 2, 3)] == [3.0, 4.0, 3.0]
    assert [fc[(1, h)] for h in (1, 2, 3)] == [4.0, 4.0, 4.0]
    shifted = {(r.k, r.h): r.forecast for r in ser.naive_shifted_forecast(train, (2,), 3).collect()}
    assert [shifted[(2, h)] for h in (1, 2, 3)] == [-1.0, 0.0, -1.0]
    ts = {r.h: r.ts for r in ser.naive_seasonal_forecast(train, (2,), 3).collect()}
    assert ts[1] == T0 + dt.timedelta(hours=4)


def test_short_station_gives_no_rows_for_long_season(spark):
    train = series_df(spark, {"s": [1, 2, 3]})
    assert ser.naive_seasonal_forecast(train, (24,), 5).count() == 0


def test_rolling_backtest_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(-3, 4, 200)
    got = {r.ts: r.forecast for r in ser.rolling_backtest(series_df(spark, {"s": y})).collect()}
    n = len(y)
    want = {}
    for o in range(int(np.floor(0.6 * n)) + 1, n - 1):
        known = y[:o - 1]
        if len(known) < 24:
            continue
        nk = len(known)
        # seasonal naive k = 24, third step ahead
        want[T0 + dt.timedelta(hours=o + 1)] = float(known[nk - 24 + ((3 - 1) % 24)])
    assert got == want


def test_split_by_ratio_overlap(spark):
    df = series_df(spark, {"s": list(range(100))})
    parts = ser.split_by_ratio(df.withColumn("split", df.net * 0), 0.9, 24).collect()
    train = sorted(r.net for r in parts if r.part == "train")
    test = sorted(r.net for r in parts if r.part == "test")
    assert train == list(range(90)) and test == list(range(66, 100))


def test_rolling_stats_need_full_frame(spark):
    df = series_df(spark, {"s": list(range(15))})
    rows = sorted(ser.rolling_flow_stats(df).collect(), key=lambda r: r.ts)
    assert rows[10].roll_mean is None and rows[11].roll_mean == 5.5
    assert abs(rows[14].roll_std - np.std(np.arange(3, 15), ddof=1)) < 1e-12


def test_last_rows_steps_back(spark):
    df = series_df(spark, {"s": list(range(10))})
    rows = {r.steps_back: r.net for r in ser.last_rows(df, 3).collect()}
    assert rows == {0: 9, 1: 8, 2: 7}
