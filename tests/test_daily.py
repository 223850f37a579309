"""Daily demand on made-up series with planted bends."""

import datetime as dt

import numpy as np

from dockflow.operators import daily


def test_planted_bends_are_found():
    draw, t = np.random.default_rng(1), np.arange(500)
    y = 100 + 0.5 * t - 1.2 * np.maximum(t - 140, 0) + 1.5 * np.maximum(t - 350, 0) + draw.normal(0, 4, 500)
    found = daily.choose_bends(y, np.column_stack([np.ones(500), t]))
    assert len(found) == 2 and abs(found[0] - 140) <= 14 and abs(found[1] - 350) <= 14
    assert daily.choose_bends(3 + 0.2 * t + draw.normal(0, 4, 500), np.column_stack([np.ones(500), t])) == []


def test_bending_trend_beats_a_straight_one(spark):
    """Made-up stations whose trips fall, then rise; one opens late, and few ride on Sundays and holidays."""
    draw, start, n = np.random.default_rng(2), dt.datetime(2021, 1, 1), 400
    t = np.arange(n)
    level = 40 - 0.15 * t + 0.35 * np.maximum(t - 200, 0)
    holiday = start.date() + dt.timedelta(days=380)
    rows, total = [], np.zeros(n)
    for s in range(12):
        rides = draw.poisson(level * (0.2 + 0.1 * s))
        for day in range(300 if s == 0 else 0, n):
            at = start + dt.timedelta(days=day, hours=8)
            trips = int(rides[day]) // (4 if at.weekday() == 6 or at.date() == holiday else 1)
            total[day] += trips
            if trips:
                rows.append((f"s{s}", at, trips // 2, trips - trips // 2))
    flow = spark.createDataFrame(rows, "station string, start_hour timestamp_ntz, departures long, arrivals long")
    found = daily.forecast_daily_demand(flow, [holiday, start.date() + dt.timedelta(days=30)]).toPandas()
    assert len(found) == 12 * 56 and found["prediction"].ge(0).all() and found["trips"].isna().sum() == 12 * 28
    known = found.dropna(subset="trips").groupby("date")[["trips", "prediction"]].sum()
    weekday = (np.array([(start + dt.timedelta(days=int(i))).weekday() for i in t])[:, None] == np.arange(7)).astype(float)
    straight = np.column_stack([t, weekday])
    line = straight @ np.linalg.lstsq(straight[:-28], total[:-28], rcond=None)[0]
    error = lambda guess: np.sqrt(np.mean((guess - total[-28:]) ** 2))
    assert np.allclose(known["trips"], total[-28:]) and error(known["prediction"].to_numpy()) < 0.5 * error(line[-28:])
    bends = found.dropna(subset="bends")
    assert len(bends) == 12 and all(b[0]["date"] == start.date() for b in bends["bends"])
    # Later days stay out of the forecasts of known ones.
    changed = flow.withColumn("arrivals", daily.F.when(daily.F.col("start_hour") >= start + dt.timedelta(days=n - 28), 999).otherwise(daily.F.col("arrivals")))
    again = daily.forecast_daily_demand(changed, [holiday]).toPandas().sort_values(["station", "date"]).dropna(subset="trips")
    first = daily.forecast_daily_demand(flow, [holiday]).toPandas().sort_values(["station", "date"]).dropna(subset="trips")
    assert np.allclose(again["prediction"], first["prediction"])
