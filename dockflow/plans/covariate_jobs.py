"""Jobs that turn feeds and calendar sheets into hourly covariates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timeparse import ntz_lit
from dockflow.operators import covariates as cov
from dockflow.operators import demand
from dockflow.plans import trip_jobs
from dockflow.plans.workspace import Workspace
from dockflow.sources.store import write_table

# First hour after the trip data, where forecasting covariates begin.
FUTURE_FROM = dt.datetime(2022, 7, 3, 23, 0)


def weather(ws: Workspace) -> DataFrame:
    return cov.hourly_weather(ws.table("feed_responses"))


def holidays(ws: Workspace) -> DataFrame:
    return cov.holiday_calendar(ws.table("feed_responses"), ws.table("holiday_sheet"))


def events(ws: Workspace) -> DataFrame:
    return cov.event_calendar(holidays(ws), ws.table("calendar_events"))


def raw(ws: Workspace) -> DataFrame:
    return cov.raw_covariates(weather(ws), events(ws), ws.table("school_breaks"), ws.table("strike_days"))


COVARIATE_INPUTS = ("feed_responses", "holiday_sheet", "calendar_events", "school_breaks", "strike_days")


def fitted_scaling(ws: Workspace) -> dict:
    """Scaling statistics of the training hours, saved once for each version of the weather."""
    return cov.collect_stats(ws.staged("weather_scaling", lambda: cov.fit_minmax(weather(ws)), COVARIATE_INPUTS))


def encoded(ws: Workspace, stats: dict) -> DataFrame:
    return cov.encode_covariates(weather(ws), events(ws), ws.table("school_breaks"),
                                 ws.table("strike_days"), stats)


def covariates(ws: Workspace) -> DataFrame:
    """Encoded covariates with the scaling fitted on the training hours."""
    return ws.staged("covariates", lambda: encoded(ws, fitted_scaling(ws)), COVARIATE_INPUTS)


def hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather(Workspace(spark, source_dir))


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return holidays(Workspace(spark, source_dir))


def event_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return events(Workspace(spark, source_dir))


def raw_covariates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw covariate table (repeated hours for multi-event days), written and returned."""
    ws = Workspace(spark, source_dir)
    write_table(raw(ws), ws.path("raw_covariates"))
    return ws.read("raw_covariates")


def build_covariates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the 23 covariates; saves the raw table and the fitted weather scaling."""
    ws = Workspace(spark, source_dir)
    write_table(raw(ws), ws.path("raw_covariates"))
    return covariates(ws)


def future_covariates(spark: SparkSession, source_dir: str, after: dt.datetime = FUTURE_FROM) -> DataFrame:
    """Covariates of hours after the trip data, scaled with the saved training fit."""
    ws = Workspace(spark, source_dir)
    return encoded(ws, fitted_scaling(ws)).where(F.col("ts") > ntz_lit(after))


def running_events_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and holidays running in each zone on each day."""
    return cov.running_events(events(Workspace(spark, source_dir)))


def event_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    return cov.event_one_hot(raw(Workspace(spark, source_dir)))


def demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return demand.demand_profile(demand.hourly_demand(trip_jobs.od(ws)), holidays(ws))


def weather_demand_response(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return demand.weather_demand_response(trip_jobs.od(ws), weather(ws))
