"""Seasonal ARIMA by exact likelihood, against direct formulas and planted models."""

import datetime as dt

import numpy as np
import pytest

from dockflow.operators import sarima
from dockflow.operators.sarima import Order


def simulated(ar, ma, n, seed, scale=1.0):
    """Made-up ARMA series with the given full polynomials."""
    e = scale * np.random.default_rng(seed).standard_normal(n + 2000)
    w = np.zeros(len(e))
    for t in range(len(e)):
        w[t] = sum(c * e[t - i] for i, c in enumerate(ma) if c and t >= i) - sum(c * w[t - i] for i, c in enumerate(ar) if i and c and t >= i)
    return w[2000:]


@pytest.mark.parametrize("order, values", [
    (Order(1, 0, 1, 1, 0, 1, 4), [0.4, -0.7, 0.5, 0.3]), (Order(2, 0, 0, 0, 0, 1, 6), [0.5, -0.6, -0.8]), (Order(0, 0, 0, 0, 0, 0, 4), []), (Order(3, 0, 2, 1, 0, 0, 5), [0.3, 0.2, -0.4, 0.6, 0.1, 1.2])])
def test_likelihood_equals_the_multivariate_normal_one(order, values):
    polynomials = sarima.polynomials(order, np.array(values))
    ar, ma = (p.full() for p in polynomials)
    w, sigma2 = simulated(ar, ma, 90, 1), 1.7
    # Autocovariances from a long moving average form.
    weights = np.r_[ma, np.zeros(5000)][:5000]
    for t in range(1, 5000):
        weights[t] -= sum(c * weights[t - i] for i, c in enumerate(ar) if 0 < i <= t)
    covariance = np.array([weights[: 5000 - k] @ weights[k:] for k in range(90)])
    sigma = sigma2 * covariance[np.abs(np.subtract.outer(np.arange(90), np.arange(90)))]
    want = -0.5 * (90 * np.log(2 * np.pi) + np.linalg.slogdet(sigma)[1] + w @ np.linalg.solve(sigma, w))
    model = sarima.Model(*polynomials, 90)
    total = float(model.products(model.innovations(w)))
    assert -0.5 * (90 * np.log(2 * np.pi * sigma2) + model.log_det + total / sigma2) == pytest.approx(want, abs=1e-6)


def test_planted_seasonal_model_with_regressors_is_recovered():
    order = Order(1, 1, 1, 1, 0, 1, 24)
    ar = np.convolve([1, -0.5], np.r_[1, np.zeros(23), -0.8])
    ma = np.convolve([1, 0.3], np.r_[1, np.zeros(23), -0.4])
    X = np.random.default_rng(2).standard_normal((6000, 2)).cumsum(axis=0)
    y = np.cumsum(simulated(ar, ma, 6000, 3)) + X @ [2.0, -1.0]
    found = sarima.fit(y, X, order)
    want = {"ar.L1": 0.5, "ma.L1": 0.3, "ar.S1": 0.8, "ma.S1": -0.4, "x0": 2.0, "x1": -1.0}
    assert all(abs(found.params[name] - value) < 0.06 for name, value in want.items()), found.params
    assert abs(found.sigma2 - 1) < 0.06


def test_seasonal_differences_and_forecasts():
    """A repeating day with a trend is continued, and bounds widen."""
    t = np.arange(24 * 40)
    y = 5 * np.sin(2 * np.pi * t / 24) + 0.1 * t + 0.01 * np.random.default_rng(4).standard_normal(len(t))
    level, se = sarima.forecast(sarima.fit(y[:-48], None, Order(1, 0, 0, 0, 1, 1, 24)), y[:-48], None, None, 48)
    assert np.abs(level - y[-48:]).max() < 0.1 and (np.diff(se) >= -1e-12).all()


def test_bounds_cover_what_follows_and_short_stations_stay(spark):
    draw = np.random.default_rng(7)
    start = dt.datetime(2022, 1, 3)
    walks = {f"s{i:02d}": np.cumsum(draw.standard_normal(424)) for i in range(40)} | {"short": np.zeros(28)}
    rows = [(s, start + dt.timedelta(hours=h), float(v), h >= len(w) - 24, float(h % 5)) for s, w in walks.items() for h, v in enumerate(w)]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, net double, later boolean, rain double")
    regressors = sarima.HourlyRegressors(df.select("ts", "rain").distinct(), ("rain",))
    order = Order(1, 1, 1, 0, 0, 0, 24)
    held = sarima.forecast_intervals(df.where("not later"), df.where("later"), regressors, order).join(df, ["station", "ts"]).toPandas()
    short = held[held["station"] == "short"]
    assert len(short) == 24 and short["forecast"].isna().all()
    rest = held[held["station"] != "short"]
    assert len(rest) == 40 * 24 and 0.88 < ((rest["net"] >= rest["lower"]) & (rest["net"] <= rest["upper"])).mean() < 0.99
    fits = {r.station: r for r in sarima.sarimax_fits(df.where("not later"), regressors, order).collect()}
    assert fits["short"].p is None and fits["short"].params is None and fits["s00"].period == 24 and set(fits["s00"].params) == {"const", "x0", "ar.L1", "ma.L1"}
