"""Seasonal ARIMA fits on simulated series with known coefficients."""

import datetime as dt

import numpy as np

from dockflow.operators import arima

def test_seasonal_and_regressor_terms_are_recovered():
    rng = np.random.default_rng(5)
    n = 6000
    x, e, y = rng.standard_normal(n), rng.standard_normal(n), np.zeros(n)
    for t in range(n):
        y[t] = 0.8 * x[t] + (0.5 * y[t - 24] if t >= 24 else 0) + e[t]
    params = arima.fit_arima(y, x[:, None], p=0, d=0, q=0, sp=1, sq=0, period=24).params()
    assert abs(params["ar.L24"] - 0.5) < 0.05
    assert abs(params["x0"] - 0.8) < 0.05


def test_moving_average_term_is_recovered():
    e = np.random.default_rng(6).standard_normal(8001)
    fit = arima.fit_arima(e[1:] + 0.6 * e[:-1], p=0, d=0, q=1)
    assert abs(fit.params()["ma.L1"] - 0.6) < 0.05
    assert abs(fit.sigma2 - 1) < 0.1


def test_search_finds_planted_orders_and_differences(spark):
    """Made-up stations: a steady one with two autoregressive terms, a walk, and one that repeats its day."""
    draw, n = np.random.default_rng(8), 3000
    e = draw.standard_normal((3, n))
    steady, walk = np.zeros(n), np.zeros(n)
    for t in range(2, n):
        steady[t] = 0.5 * steady[t - 1] + 0.35 * steady[t - 2] + e[0, t]
        walk[t] = 0.7 * walk[t - 1] + e[1, t]
    day = np.tile(draw.normal(0, 6, 24), n // 24 + 1)[:n]
    stations = {"steady": steady, "walk": np.cumsum(walk), "daily": day + e[2]}
    rows = [(s, dt.datetime(2021, 1, 1) + dt.timedelta(hours=t), float(v)) for s, y in stations.items() for t, v in enumerate(y)]
    found = {r.station: r for r in arima.auto_arima(spark.createDataFrame(rows, "station string, ts timestamp_ntz, net double"), d=None).collect()}
    assert {s: (r.d, r.sd) for s, r in found.items()} == {"steady": (0, 0), "walk": (1, 0), "daily": (0, 1)}
    assert found["steady"].p >= 2 and abs(found["steady"].params["ar.L2"] - 0.35) < 0.08
    assert found["walk"].p + found["walk"].q >= 1 and found["daily"].sq == 1
