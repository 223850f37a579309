"""Jobs over the per-station hourly dataset: shaping, baselines and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import diagnostics as diag
from dockflow.operators import series as ser
from dockflow.plans import covariate_jobs, trip_jobs
from dockflow.plans.workspace import Workspace
from dockflow.sources.store import write_table


DATASET_INPUTS = trip_jobs.TRIP_INPUTS + covariate_jobs.COVARIATE_INPUTS


DATASET_COLUMNS = ("station", "ts", "split", "net") + ser.COVARIATE_COLUMNS


def dataset(ws: Workspace) -> DataFrame:
    """Dense station x hour table: net flow joined onto the encoded covariates.

    Stored partitioned by split, so jobs reading only training hours prune
    the other partitions at the scan.
    """
    return ws.staged("station_dataset",
                     lambda: ser.station_dataset(trip_jobs.flow(ws), covariate_jobs.covariates(ws)),
                     DATASET_INPUTS, partition_by="split").select(*DATASET_COLUMNS)


def train(ws: Workspace) -> DataFrame:
    return ser.train_series(dataset(ws))


def build_station_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model-ready dataset, written partitioned by split (its stage table is the dataset)."""
    ws = Workspace(spark, source_dir)
    if not ws.reuse:
        write_table(dataset(ws), ws.path("station_dataset"), partition_by="split")
        return ws.read("station_dataset").select(*DATASET_COLUMNS)
    return dataset(ws)


def station_holiday_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's hourly net flow with holiday and day-of-month components."""
    ws = Workspace(spark, source_dir)
    return ser.holiday_components(dataset(ws), covariate_jobs.holidays(ws))


def next_hour_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.next_hour_target(dataset(Workspace(spark, source_dir)))


def rolling_flow_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.rolling_flow_stats(dataset(Workspace(spark, source_dir)))


def sequence_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.sequence_windows(dataset(Workspace(spark, source_dir)))


def split_by_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.split_by_ratio(dataset(Workspace(spark, source_dir)))


def last_week_per_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.last_rows(train(Workspace(spark, source_dir)), 168).select("station", "ts", "net", "steps_back")


def robust_scaled_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust-scaled net flow; the per-station statistics are saved for inverse transforms."""
    ws = Workspace(spark, source_dir)
    ds = dataset(ws)
    write_table(ser.robust_scaling_stats(ds), ws.path("robust_scaling"))
    return ser.robust_scale(ds, ws.read("robust_scaling"))


def naive_seasonal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.naive_seasonal_forecast(train(Workspace(spark, source_dir)))


def naive_shifted_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.naive_shifted_forecast(train(Workspace(spark, source_dir)))


def rolling_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ser.rolling_backtest(train(Workspace(spark, source_dir)))


def station_acf(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.acf(train(Workspace(spark, source_dir)), 48)


def station_pacf(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.pacf(diag.acf(train(Workspace(spark, source_dir)), 48))


def station_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.seasonality(diag.acf(train(Workspace(spark, source_dir)), 25))


def station_adf(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.adf(train(Workspace(spark, source_dir)))


def station_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.decompose(train(Workspace(spark, source_dir)), 24)


def residual_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.residual_diagnostics(diag.decompose(train(Workspace(spark, source_dir)), 24))
