"""Carrying fitted smoothing models over later hours, for forecasts and backtests without refitting.

A model's level and weekly season are updated with each hour after its training, its smoothing constants stay.
One pass over a station's hours gives the state at every later origin.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import hour_of_week
from dockflow.functions.timeparse import add_hours
from dockflow.operators.forecast import WEEK, newest_models
from dockflow.operators.partitioning import spread

STATE = "station string, last_ts timestamp_ntz, level double, seasonal array<double>"


def carry(alpha: float, gamma: float, level: float, seasonal: np.ndarray, y: np.ndarray, weekly: np.ndarray):
    """After each value of ``y``, whose hours of the week are ``weekly``: the level, and the changed seasonal value."""
    season, levels, changed = list(map(float, seasonal)), np.empty(len(y)), np.empty(len(y))
    for i, (value, hour) in enumerate(zip(y.tolist(), weekly.tolist())):
        level = alpha * (value - season[hour]) + (1 - alpha) * level
        season[hour] = gamma * (value - level) + (1 - gamma) * season[hour]
        levels[i], changed[i] = level, season[hour]
    return levels, changed


def _later_rows(registry: DataFrame, dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest models, and the hours of their stations after training."""
    models = newest_models(registry).select("station", "last_ts", "alpha", "gamma", "level", "seasonal")
    # One row per station.
    ends = F.broadcast(models.select("station", "last_ts"))
    rows = dataset.join(ends, "station").where("ts > last_ts").select("station", "ts", F.col("net").cast("double").alias("net"), "split", hour_of_week("ts").alias("hour"))
    return models, rows


def _by_station(models: DataFrame, rows: DataFrame, run, schema: str) -> DataFrame:
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread(models, "station", partitions=n).groupBy("station").cogroup(spread(rows, "station", partitions=n).groupBy("station")).applyInPandas(run, schema)


def forecast_coming_week(registry: DataFrame, dataset: DataFrame) -> DataFrame:
    """Forecasts for the 168 hours after the dataset ends, from each station's newest model carried forward to there.

    ``dataset`` has station, ts, net and split, a row for every hour. Returns station, h, ts and forecast.
    """
    models, rows = _later_rows(registry, dataset)

    def run(model: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        if model.empty:
            return pd.DataFrame({"station": [], "last_ts": [], "level": [], "seasonal": []})
        m, later = model.iloc[0], later.sort_values("ts")
        seasonal, level = np.array(m["seasonal"], float), m["level"]
        if len(later):
            levels, changed = carry(m["alpha"], m["gamma"], level, seasonal, later["net"].to_numpy(), later["hour"].to_numpy())
            level = levels[-1]
            last = later.assign(season=changed).drop_duplicates("hour", keep="last")
            seasonal[last["hour"].to_numpy()] = last["season"].to_numpy()
        return pd.DataFrame({"station": [m["station"]], "last_ts": [m["last_ts"]], "level": [level], "seasonal": [seasonal]})

    end = dataset.agg(F.max("ts").alias("end"))
    states = _by_station(models, rows, run, STATE).join(F.broadcast(end))
    ts = add_hours("end", F.col("h"))
    return (states.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(WEEK)))).withColumn("ts", ts)
            .select("station", "h", "ts", (F.col("level") + F.element_at("seasonal", hour_of_week("ts") + 1)).alias("forecast")))


def backtest_station_models(registry: DataFrame, dataset: DataFrame) -> DataFrame:
    """Errors of each station's newest model by lead time, over every validation hour as an origin.

    A forecast counts if its hour is a validation hour too. Returns station, h (1 to 168), n, mae and rmse.
    """
    models, rows = _later_rows(registry, dataset)

    def run(model: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"station": [], "h": [], "n": [], "mae": [], "rmse": []})
        if model.empty or later.empty:
            return none
        m, later = model.iloc[0], later.sort_values("ts")
        seasonal, hours = np.array(m["seasonal"], float), later["hour"].to_numpy()
        levels, changed = carry(m["alpha"], m["gamma"], m["level"], seasonal, later["net"].to_numpy(), hours)
        # Places count hours from the first one, so missing hours leave gaps that are never scored.
        place = ((later["ts"] - later["ts"].iloc[0]) // pd.Timedelta(hours=1)).to_numpy()
        level, y, counted = np.zeros(place[-1] + 1), np.zeros(place[-1] + 1), np.zeros(place[-1] + 1, bool)
        level[place], y[place], counted[place] = levels, later["net"], later["split"] == "validation"
        # An origin knows the seasonal value of each coming hour from a week before it, or from the model.
        week_before = np.full(WEEK + len(y), np.nan)
        week_before[:WEEK] = seasonal[(hours[0] + np.arange(WEEK)) % WEEK]
        week_before[WEEK + place] = changed
        week_before = pd.Series(week_before).groupby(np.arange(len(week_before)) % WEEK).ffill().to_numpy()
        out = []
        for h in range(1, min(WEEK, len(y) - 1) + 1):
            pairs = np.flatnonzero(counted[:-h] & counted[h:])
            if len(pairs):
                error = level[pairs] + week_before[pairs + h] - y[pairs + h]
                out.append((m["station"], h, len(pairs), np.abs(error).mean(), np.sqrt((error ** 2).mean())))
        return pd.DataFrame(out, columns=none.columns) if out else none

    return _by_station(models, rows, run, "station string, h int, n long, mae double, rmse double")
