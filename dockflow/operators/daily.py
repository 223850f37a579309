"""Daily demand with a trend that can bend.

A trend is a chain of straight pieces. Where it bends is chosen from the data: of all possible dates the one that
explains most is added, then the next, for as long as each is worth its cost by the Bayesian information criterion.

Single stations have too few trips a day to show the network's bends. So the network's trend is found first, from
the totals of all stations; each station follows it at a strength of its own, and bends further where
its own trips show that.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.partitioning import spread

HORIZON = 28
#: Days between possible bends, and the least length of a piece.
STEP, SHORTEST = 7, 28
SCHEMA = "station string, date date, trips long, prediction double, bends array<struct<date:date,slope:double>>"


def choose_bends(y: np.ndarray, base: np.ndarray) -> list[int]:
    """Days at which the trend of ``y`` bends, beyond the columns of ``base``; earliest first."""
    n, t = len(y), np.arange(len(y))
    possible = np.arange(SHORTEST, n - SHORTEST + 1, STEP)
    hinges = np.maximum(t[:, None] - possible, 0.0)

    def best(chosen: list[int]) -> tuple[int, float, float]:
        """The bend that explains most besides the chosen ones, and the squared errors before and with it."""
        axes, sizes, _ = np.linalg.svd(np.column_stack([base, hinges[:, chosen]]), full_matrices=False)
        axes = axes[:, sizes > 1e-10 * sizes[0]]
        rest, columns = y - axes @ (axes.T @ y), hinges - axes @ (axes.T @ hinges)
        lengths = np.einsum("ij,ij->j", columns, columns)
        gains = np.where(lengths > 1e-9 * n, (columns.T @ rest) ** 2 / np.maximum(lengths, 1e-300), 0.0)
        gains[(np.abs(possible[:, None] - possible[chosen]) < SHORTEST).any(axis=1)] = 0.0
        return int(gains.argmax()), float(rest @ rest), float(rest @ rest - gains.max())

    chosen: list[int] = []
    while len(possible):
        new, before, after = best(chosen)
        # A bend costs two numbers, its date and its slope.
        if after >= before or n * np.log(before / max(after, 1e-12 * before)) < 2 * np.log(n):
            break
        chosen.append(new)
        # With each new bend the others may find a better place.
        for i in [*range(len(chosen))] * 2:
            chosen[i] = best(chosen[:i] + chosen[i + 1 :])[0]
    return sorted(possible[chosen].tolist())


def _effects(dates: pd.DatetimeIndex, holidays: set[dt.date]) -> np.ndarray:
    """Columns for six weekdays and holidays."""
    days = (dates.dayofweek.to_numpy()[:, None] == np.arange(6)).astype(float)
    return np.column_stack([days, [float(d.date() in holidays) for d in dates]])


def _trend(days: np.ndarray, bends: list[int]) -> np.ndarray:
    return np.column_stack([np.ones(len(days)), days, *[np.maximum(days - b, 0.0) for b in bends]])


def network_trend(totals: np.ndarray, effects: np.ndarray, until: int) -> tuple[np.ndarray, list[int]]:
    """Trend of the totals over all days of ``effects``, learnt from the first ``until``, and its bends."""
    days, y = np.arange(len(effects), dtype=float), totals[:until]
    used = effects[:until]
    bends = choose_bends(y, np.column_stack([_trend(days[:until], []), used]))
    trend = _trend(days, bends)
    found = np.linalg.lstsq(np.column_stack([trend[:until], used]), y, rcond=None)[0]
    return trend @ found[: trend.shape[1]], bends


def station_demand(y: np.ndarray, effects: np.ndarray, trend: np.ndarray, network_bends: list[int], until: int) -> tuple[np.ndarray, list[tuple[int, float]]]:
    """Demand of one station on all days, learnt from the first ``until``, with (day, slope from there on) of its pieces."""
    days = np.arange(len(effects), dtype=float)
    scaled = trend / max(np.abs(trend).max(), 1e-300)
    base = np.column_stack([np.ones(len(days)), scaled, effects])
    own = choose_bends(y[:until], base[:until])
    columns = np.column_stack([base, *[np.maximum(days - b, 0.0) for b in own]])
    found = np.linalg.lstsq(columns[:until], y[:until], rcond=None)[0]
    line = columns[:, :2] @ found[:2] + columns[:, base.shape[1]:] @ found[base.shape[1]:]
    pieces = sorted({0, *network_bends, *own})
    return columns @ found, [(b, float(line[b + 1] - line[b])) for b in pieces]


def forecast_daily_demand(flow: DataFrame, holidays: list[dt.date]) -> DataFrame:
    """Forecast every station's daily trips for the last 28 days of ``flow``, unseen, and for the 28 days after.

    ``flow`` has station, start_hour, departures and arrivals. Returns station, date, trips (null
    after the last day), prediction and, on a station's first row, ``bends``: since when its trend over all days has which slope.
    """
    daily = flow.groupBy("station", F.to_date("start_hour").alias("date")).agg(F.sum(F.col("departures") + F.col("arrivals")).alias("trips"))
    # One row per day of the period.
    totals = daily.groupBy("date").agg(F.sum("trips").alias("trips")).toPandas()
    if totals.empty:
        return flow.sparkSession.createDataFrame([], SCHEMA)
    known = pd.date_range(totals["date"].min(), totals["date"].max())
    n = len(known)
    dates = pd.date_range(known[0], periods=n + HORIZON)
    effects = _effects(dates, set(holidays))
    y = totals.set_index(pd.to_datetime(totals["date"]))["trips"].reindex(known, fill_value=0).to_numpy(float)
    runs = [(until, *network_trend(y, effects, until)) for until in (max(n - HORIZON, 1), n)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf.set_index(pd.to_datetime(pdf["date"]))["trips"].reindex(known, fill_value=0).to_numpy(float)
        (until, *earlier), (_, *later) = runs
        seen, _ = station_demand(own, effects, *earlier, until)
        ahead, pieces = station_demand(own, effects, *later, n)
        bends = [{"date": dates[b].date(), "slope": slope} for b, slope in pieces]
        return pd.DataFrame({
            "station": pdf["station"].iloc[0], "date": dates[until:].date,
            "trips": pd.array([*own[until:].astype(int), *[None] * HORIZON], "Int64"),
            "prediction": np.maximum(np.r_[seen[until:n], ahead[n:]], 0.0), "bends": [bends] + [None] * (n + HORIZON - until - 1),
        })

    return spread(daily, "station").groupBy("station").applyInPandas(run, SCHEMA)
