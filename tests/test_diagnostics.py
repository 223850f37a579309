"""Diagnostics against brute-force NumPy versions on made-up series."""

import datetime as dt

import numpy as np
import pytest

from dockflow.operators import diagnostics as diag

T0 = dt.datetime(2021, 1, 4, 0, 0)


def series_df(spark, y, station="s"):
    rows = [(station, T0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "station string, ts timestamp_ntz, net double")


def brute_acf(y, k):
    yc = y - y.mean()
    return float(np.sum(yc[:-k] * yc[k:]) / np.sum(yc * yc))


@pytest.fixture(scope="module")
def seasonal_series():
    rng = np.random.default_rng(7)
    t = np.arange(24 * 30)
    return np.round(3 * np.sin(2 * np.pi * t / 24) + rng.normal(0, 1, len(t)), 3)


def test_acf_and_band(spark, seasonal_series):
    rows = {r.lag: r for r in diag.acf(series_df(spark, seasonal_series), 30).collect()}
    n = len(seasonal_series)
    acfs = [brute_acf(seasonal_series, k) for k in range(1, 31)]
    for k in range(1, 31):
        assert abs(rows[k].acf - acfs[k - 1]) < 1e-9
        band = 1.96 * np.sqrt((1 + 2 * sum(a * a for a in acfs[:k - 1])) / n)
        assert abs(rows[k].band - band) < 1e-9


def test_pacf_matches_yule_walker(spark, seasonal_series):
    acf_rows = diag.acf(series_df(spark, seasonal_series), 10)
    got = {r.lag: r.pacf for r in diag.pacf(acf_rows).collect()}
    r = np.array([1.0] + [brute_acf(seasonal_series, k) for k in range(1, 11)])
    for k in range(1, 11):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(R, r[1:k + 1])
        assert abs(got[k] - phi[-1]) < 1e-8


def test_seasonality_finds_daily_period(spark, seasonal_series):
    out = {r.period: r.is_seasonal for r in diag.seasonality(diag.acf(series_df(spark, seasonal_series), 25)).collect()}
    assert out[24] is True and out[5] is False


def test_decomposition_matches_brute_force(spark, seasonal_series):
    y = seasonal_series[:24 * 5]
    rows = sorted(diag.decompose(series_df(spark, y), 24).collect(), key=lambda r: r.ts)
    n = len(y)
    trend = np.full(n, np.nan)
    w = np.r_[0.5, np.ones(23), 0.5] / 24
    for t in range(12, n - 12):
        trend[t] = np.dot(w, y[t - 12:t + 13])
    detr = y - trend
    means = np.array([np.nanmean(detr[p::24]) for p in range(24)])
    seasonal = means - means.mean()
    for t, r in enumerate(rows):
        if np.isnan(trend[t]):
            assert r.trend is None and r.residual is None
        else:
            assert abs(r.trend - trend[t]) < 1e-9
            assert abs(r.residual - (y[t] - trend[t] - seasonal[t % 24])) < 1e-9
        assert abs(r.seasonal - seasonal[t % 24]) < 1e-9


def test_adf_separates_random_walk_from_noise(spark):
    rng = np.random.default_rng(11)
    noise = rng.normal(0, 1, 600)
    walk = np.cumsum(rng.normal(0, 1, 600))
    df = series_df(spark, noise, "noise").unionByName(series_df(spark, walk, "walk"))
    out = {r.station: r for r in diag.adf(df).collect()}
    assert out["noise"].stationary is True
    assert out["walk"].stationary is False
    assert -3.45 < out["noise"].crit_5pct < -3.40
