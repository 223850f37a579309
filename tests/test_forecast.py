"""Forecasters: smoothing fit quality, registry expansion, harmonic regression and ARIMA."""

import datetime as dt

import numpy as np

from dockflow.operators import arima, sarima
from dockflow.operators import forecast as fc

T0 = dt.datetime(2021, 1, 4, 0, 0)  # a Monday at midnight


def series_df(spark, y, station="s"):
    rows = [(station, T0 + dt.timedelta(hours=i), int(v)) for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "station string, ts timestamp_ntz, net bigint")


def test_smoothing_search_is_near_optimal():
    rng = np.random.default_rng(5)
    t = np.arange(168 * 6)
    y = np.round(4 * np.sin(2 * np.pi * t / 168) + rng.normal(0, 1.5, len(t)))
    alpha, gamma, sse, _, _ = fc.fit_smoothing(y)
    grid = np.linspace(0, 1, 101)
    aa, gg = np.meshgrid(grid, grid, indexing="ij")
    best = fc.smoothing_sse(y, aa.ravel(), gg.ravel())[0].min()
    assert sse <= best * 1.01


def test_fitted_recursion_matches_sse():
    rng = np.random.default_rng(2)
    y = rng.integers(-3, 4, 500).astype(float)
    sse, level, season = fc.smoothing_sse(y, np.array([0.3]), np.array([0.2]))
    fitted = fc.smoothing_fitted(y, 0.3, 0.2)
    assert abs(np.nansum((y - fitted)[168:] ** 2) - sse[0]) < 1e-8


def test_registry_forecast_uses_hour_of_week(spark):
    seasonal = [float(k) for k in range(168)]
    reg = spark.createDataFrame(
        [("a_b", dt.datetime(2027, 1, 1), T0 + dt.timedelta(hours=167), 0.5, 0.1, 10.0, seasonal, 1.0, 500),
         ("a_b", dt.datetime(2026, 1, 1), T0, 0.5, 0.1, -99.0, seasonal, 1.0, 500)],
        fc.REGISTRY_SCHEMA)
    out = sorted(fc.forecast_from_registry(reg, 3).collect(), key=lambda r: r.ts)
    # the newest version is used; h = 1 is the next Monday 00:00 (hour of week 0)
    assert [r.forecast for r in out] == [10.0, 11.0, 12.0]
    assert out[0].display_name == "A B"


def test_model_fit_job_emits_weekly_profile(spark):
    rng = np.random.default_rng(9)
    t = np.arange(168 * 3)
    y = np.round(5 * np.cos(2 * np.pi * t / 168) + rng.normal(0, 0.3, len(t)))
    models = fc.fit_station_models(series_df(spark, y), dt.datetime(2027, 1, 1)).collect()
    assert len(models) == 1 and len(models[0].seasonal) == 168 and models[0].n_obs == len(y)
    short = fc.fit_station_models(series_df(spark, y[:300]), dt.datetime(2027, 1, 1)).collect()
    assert short == []


def test_harmonic_regression_recovers_planted_coefficients(spark):
    u = np.arange(240)
    y = 2.0 + 0.01 * u + 3 * np.sin(2 * np.pi * u / 24) - 1.5 * np.cos(2 * np.pi * u / 24)
    rows = [("s", T0 + dt.timedelta(hours=int(i)), float(v)) for i, v in zip(u, y)]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, net double")
    out = fc.harmonic_regression(df, 5).collect()
    r = out[0]
    assert np.allclose([r.b0, r.b1, r.b2, r.b3], [2.0, 0.01, 3.0, -1.5], atol=1e-6)
    h5 = [x for x in out if x.h == 5][0]
    u5 = 239 + 5
    assert abs(h5.forecast - (2 + 0.01 * u5 + 3 * np.sin(2 * np.pi * u5 / 24) - 1.5 * np.cos(2 * np.pi * u5 / 24))) < 1e-6


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(4)
    e = rng.normal(0, 1, 3000)
    z = np.zeros(3000)
    for t in range(1, 3000):
        z[t] = 0.6 * z[t - 1] + e[t]
    y = np.cumsum(z)
    fit = arima.fit_arima(y, None, 1, 1, 0, 0, 0, 24)
    assert abs(fit.params()["ar.L1"] - 0.6) < 0.05
    exact = sarima.fit(y, None, sarima.Order(1, 1, 0, 0, 0, 0))
    assert abs(exact.params["ar.L1"] - 0.6) < 0.05
    level, se = sarima.forecast(exact, y, None, None, 5)
    assert len(level) == 5 and np.all(np.diff(se) > 0)
    best, tried = arima.stepwise_search(y, None, 1, 24, 3, 3, seasonal=False)
    assert best.p >= 1 and tried >= 4


def test_compare_models_ranks_by_rmse(spark):
    val = spark.createDataFrame([("s", T0 + dt.timedelta(hours=i), 1) for i in range(4)],
                                "station string, ts timestamp_ntz, net bigint")
    good = spark.createDataFrame([("s", T0 + dt.timedelta(hours=i), 1.0) for i in range(4)],
                                 "station string, ts timestamp_ntz, forecast double")
    bad = spark.createDataFrame([("s", T0 + dt.timedelta(hours=i), 3.0) for i in range(4)],
                                "station string, ts timestamp_ntz, forecast double")
    out = {r.model: r for r in fc.compare_models({"z_good": good, "a_bad": bad}, val, 168).collect()}
    assert out["z_good"].rank == 1 and out["a_bad"].rank == 2 and out["a_bad"].rmse == 2.0


def test_lag_regression_beats_day_ago_baseline_on_held_out_hours(spark):
    # Made-up panel: two stations with a daily cycle plus noise and one covariate.
    rng = np.random.default_rng(12)
    rows = []
    for s, amp in (("a", 3.0), ("b", 1.5)):
        for i in range(24 * 40):
            ts = T0 + dt.timedelta(hours=i)
            x = float(rng.normal())
            y = int(round(amp * np.sin(2 * np.pi * i / 24) + 0.8 * x + rng.normal(0, 0.5)))
            rows.append((s, ts, "train" if i < 24 * 30 else "validation", y, x))
    ds = spark.createDataFrame(rows, "station string, ts timestamp_ntz, split string, net bigint, temp double")
    pred = fc.lag_regression(ds, ("temp",)).toPandas()
    assert len(pred) == 2 * 24 * 10
    rmse = float(np.sqrt(np.mean((pred["prediction"] - pred["actual"]) ** 2)))
    lagged = ds.toPandas().sort_values(["station", "ts"])
    lagged["day_ago"] = lagged.groupby("station")["net"].shift(24)
    val = lagged[lagged["split"] == "validation"]
    base = float(np.sqrt(np.mean((val["day_ago"] - val["net"]) ** 2)))
    assert rmse <= base
