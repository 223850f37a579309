"""Jobs that fit, register, serve and score per-station forecasters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timeparse import ntz_lit
from dockflow.operators import arima, carried, daily, sarima
from dockflow.operators import forecast as fc
from dockflow.operators import series as ser
from dockflow.operators.covariates import COVARIATE_COLUMNS
from dockflow.plans import covariate_jobs, series_jobs, trip_jobs
from dockflow.plans.workspace import Workspace
from dockflow.sources.store import write_table

HORIZON = 3984
COMPARE_HOURS = 168
SEASON = 24
SARIMA_ORDER = sarima.Order(1, 1, 1, 1, 0, 1, SEASON)


def _runs_rows(df: DataFrame, kind: str, params: dict, metrics: dict) -> DataFrame:
    """Rows of the runs table: parameters and metrics per station as string and double maps."""
    pmap = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), v.cast("string"))])
    mmap = F.create_map(*[x for k, v in metrics.items() for x in (F.lit(k), v.cast("double"))])
    return df.select("station", F.col("version_ts").alias("run_ts"), F.lit(kind).alias("kind"),
                     pmap.alias("params"), mmap.alias("metrics"))


def registry(ws: Workspace) -> DataFrame:
    """The model registry, fitted once if it does not exist yet."""
    if not ws.has("model_registry"):
        _fit_and_register(ws)
    return ws.read("model_registry")


def _fit_and_register(ws: Workspace) -> dt.datetime:
    version_ts = dt.datetime.now().replace(tzinfo=None)
    models = fc.fit_station_models(series_jobs.train(ws), version_ts)
    write_table(models, ws.path("model_registry"), mode="append")
    fresh = ws.read("model_registry").where(F.col("version_ts") == ntz_lit(version_ts))
    runs = _runs_rows(fresh, "smoothing_fit",
                      {"alpha": F.col("alpha"), "gamma": F.col("gamma"), "period": F.lit(fc.WEEK)},
                      {"sse": F.col("sse"), "n_obs": F.col("n_obs")})
    write_table(runs, ws.path("runs"), mode="append")
    return version_ts


def fit_station_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit every station with enough training hours and append a new registry version."""
    ws = Workspace(spark, source_dir)
    version_ts = _fit_and_register(ws)
    return ws.read("model_registry").where(F.col("version_ts") == ntz_lit(version_ts))


def forecasts(ws: Workspace, horizon: int = HORIZON) -> DataFrame:
    return fc.forecast_from_registry(registry(ws), horizon)


def forecast_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 3,984 hours per station from its newest model; also writes one JSON array per station."""
    ws = Workspace(spark, source_dir)
    write_table(forecasts(ws), ws.path("forecasts"))
    out = ws.read("forecasts")
    write_table(fc.forecast_json(out), ws.path("forecast_json"))
    return out


def bikes_docks_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes and docks that each station needs at the start of each coming day to serve its forecast."""
    return fc.bikes_docks_required(forecasts(Workspace(spark, source_dir)))


def forecast_coming_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts for the week after the newest trips; stored, and the registry stays as it is."""
    ws = Workspace(spark, source_dir)
    write_table(carried.forecast_coming_week(registry(ws), series_jobs.dataset(ws)), ws.path("coming_week"))
    return ws.read("coming_week")


def backtest_station_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the error of each station's fitted model grows with lead time, to decide how often to renew forecasts."""
    ws = Workspace(spark, source_dir)
    return carried.backtest_station_models(registry(ws), series_jobs.dataset(ws))


def evaluate_station_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered-model forecasts scored on the validation days; metrics appended to the runs table."""
    ws = Workspace(spark, source_dir)
    validation = series_jobs.dataset(ws).where(F.col("split") == "validation")
    scores = fc.forecast_errors(forecasts(ws), validation).select("station", "n", "mae", "mse", "rmse")
    run_ts = dt.datetime.now().replace(tzinfo=None)
    write_table(scores, ws.path("stages/evaluation_latest"))
    saved = ws.read("stages/evaluation_latest")
    runs = _runs_rows(saved.withColumn("version_ts", ntz_lit(run_ts)), "smoothing_validation",
                      {"split": F.lit("validation")},
                      {"n": F.col("n"), "mae": F.col("mae"), "mse": F.col("mse"), "rmse": F.col("rmse")})
    write_table(runs, ws.path("runs"), mode="append")
    return saved


def in_sample_fitted(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return fc.in_sample_fitted(series_jobs.train(ws), fc.newest_models(registry(ws)))


def forecast_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips per station for the last 28 days, held out, and the next 28; the bends of each trend are stored."""
    ws = Workspace(spark, source_dir)
    holidays = [r.date for r in covariate_jobs.holidays(ws).select("date").distinct().collect()]
    write_table(daily.forecast_daily_demand(trip_jobs.flow(ws), holidays), ws.path("daily_demand"))
    found = ws.read("daily_demand")
    write_table(found.select("station", F.inline("bends")), ws.path("daily_demand_bends"))
    return found.drop("bends")


def harmonic_regression_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.harmonic_regression(series_jobs.train(Workspace(spark, source_dir)))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal naive (k = 1, 24), harmonic regression and the registered smoothing model,
    scored on each station's first validation week."""
    ws = Workspace(spark, source_dir)
    ds = series_jobs.dataset(ws)
    train = ser.train_series(ds)
    naive = ser.naive_seasonal_forecast(train, (1, SEASON), COMPARE_HOURS)
    candidates = {
        "naive_1": naive.where(F.col("k") == 1),
        "naive_24": naive.where(F.col("k") == SEASON),
        "harmonic": fc.harmonic_regression(train, COMPARE_HOURS),
        "smoothing": forecasts(ws),
    }
    return fc.compare_models(candidates, ds.where(F.col("split") == "validation"), COMPARE_HOURS)


def lag_regression_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """One linear model over all stations: next-hour net from the last 24 hours and covariates.

    Trained on training hours only; validation hours are predicted from
    their own windows. The fitted pipeline is saved with the stage tables.
    """
    ws = Workspace(spark, source_dir)
    return fc.lag_regression(series_jobs.dataset(ws), COVARIATE_COLUMNS, ws.path("lag_regression_model"))


def _regressors(ws: Workspace) -> sarima.HourlyRegressors:
    return sarima.HourlyRegressors(covariate_jobs.covariates(ws), COVARIATE_COLUMNS)


def sarimax_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARIMA(1,1,1)(1,0,1,24) with the 23 covariates as regressors, per station; stored as a table."""
    ws = Workspace(spark, source_dir)
    write_table(sarima.sarimax_fits(series_jobs.train(ws), _regressors(ws), SARIMA_ORDER), ws.path("sarimax_fits"))
    return ws.read("sarimax_fits")


def auto_arima_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stepwise AIC order search (p, q up to 7, d = 1, seasonal period 24) per station; stored."""
    ws = Workspace(spark, source_dir)
    fits = arima.auto_arima(series_jobs.train(ws), period=SEASON)
    write_table(fits, ws.path("auto_arima_fits"))
    return ws.read("auto_arima_fits")


def forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% forecast intervals over the first validation week from the seasonal ARIMA with covariates."""
    ws = Workspace(spark, source_dir)
    ds = series_jobs.dataset(ws)
    history = ds.where(F.col("split") == "train")
    future = fc.first_hours(ds.where(F.col("split") == "validation"), COMPARE_HOURS)
    return sarima.forecast_intervals(history, future, _regressors(ws), SARIMA_ORDER)
