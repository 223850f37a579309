"""Models carried forward over later hours, against running each one anew for every origin."""

import datetime as dt

import numpy as np

from dockflow.operators import carried
from dockflow.operators.forecast import REGISTRY_SCHEMA

START = dt.datetime(2021, 1, 6, 5)


def week_ahead(model, rows):
    """The plain recursion: update with every row, then forecast 168 hours."""
    alpha, gamma, level, season = model[3], model[4], model[5], list(model[6])
    for ts, y in rows:
        k = ts.weekday() * 24 + ts.hour
        level = alpha * (y - season[k]) + (1 - alpha) * level
        season[k] = gamma * (y - level) + (1 - gamma) * season[k]
    hours = [rows[-1][0] + dt.timedelta(hours=h) for h in range(1, 169)]
    return {ts: level + season[ts.weekday() * 24 + ts.hour] for ts in hours}


def test_coming_week_and_backtest_match_plain_runs(spark):
    draw = np.random.default_rng(1)
    models = [(s, dt.datetime(2027, 1, 1), START, *draw.random(2).tolist(), float(draw.normal()), draw.normal(size=168).tolist(), 0.0, 500) for s in ("a", "b")]
    models.append(("a", dt.datetime(2026, 1, 1), START, 0.5, 0.5, 9.0, [9.0] * 168, 0.0, 500))
    rows = [(s, START + dt.timedelta(hours=i), int(draw.integers(-5, 6)), "train" if i < 3 else "validation" if i < 420 else "test")
            for s in ("a", "b", "unfitted") for i in range(450) if (s, i) != ("b", 77)]
    dataset = spark.createDataFrame(rows, "station string, ts timestamp_ntz, net long, split string")
    registry = spark.createDataFrame(models, REGISTRY_SCHEMA)
    coming = {(r.station, r.ts): r.forecast for r in carried.forecast_coming_week(registry, dataset).collect()}
    backtest = {(r.station, r.h): (r.n, r.mae, r.rmse) for r in carried.backtest_station_models(registry, dataset).collect()}
    assert len(coming) == 2 * 168 and {s for s, _ in backtest} == {"a", "b"}
    for model in models[:2]:
        own = [(ts, y, split) for s, ts, y, split in rows if s == model[0]]
        later = [(ts, y) for ts, y, _ in own if ts > START]
        assert all(abs(coming[model[0], ts] - value) < 1e-9 for ts, value in week_ahead(model, later).items())
        actual, errors = {ts: y for ts, y, split in own if split == "validation"}, {}
        for origin in actual:
            for ts, value in week_ahead(model, [r for r in later if r[0] <= origin]).items():
                if ts in actual:
                    errors.setdefault(round((ts - origin).total_seconds() / 3600), []).append(value - actual[ts])
        for h, found in errors.items():
            want = (len(found), np.abs(found).mean(), np.sqrt(np.square(found).mean()))
            assert np.allclose(backtest.pop((model[0], h)), want)
    assert not backtest
