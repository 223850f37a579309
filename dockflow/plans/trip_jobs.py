"""Jobs over trip extracts: ingest, hourly OD counts, net flow and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import flow as flow_ops
from dockflow.operators import od as od_ops
from dockflow.operators import profile as profile_ops
from dockflow.operators.partitioning import ensure_parallel
from dockflow.plans.workspace import Workspace
from dockflow.sources.store import materialize, write_table
from dockflow.sources.trips import TRIP_COLUMNS, harmonize_trips, listed_rows, split_quarantine
from dockflow.sources.trips import load_trip_csvs as read_csvs

# Default range of the warehouse extract job (dates, both inclusive at midnight).
RANGE_MIN_DATE = "2021-06-01"
RANGE_MAX_DATE = "2021-06-30"
# Maintenance workshops: bikes are taken there, nobody rides there.
WORKSHOPS = ("Depot Workshop, Tallow Wharf", "Repair Bay Annexe, Gellow")


def raw_trips(ws: Workspace) -> DataFrame:
    return ensure_parallel(ws.table("trip_records"))


def listed_trips(ws: Workspace) -> DataFrame:
    """Harmonised rows of every manifest-listed extract, before quarantine."""
    return harmonize_trips(listed_rows(raw_trips(ws), ws.table("file_manifest")))


TRIP_INPUTS = ("trip_records", "file_manifest")


def parsed_trips(ws: Workspace) -> DataFrame:
    """The rows of the trips table, read from the extracts: for jobs that need few columns once."""
    return split_quarantine(listed_trips(ws))[0]


def trips(ws: Workspace) -> DataFrame:
    """The trips table: listed rows whose start time parses."""
    return ws.staged("trips", lambda: parsed_trips(ws), TRIP_INPUTS)


def _monthly(ws: Workspace, name: str, build) -> DataFrame:
    """A stage table of hourly rows, stored by month so that range scans read only their months.

    ``build()`` returns rows that are range-split by hour: each task then has neighbouring months, and so few files.
    """
    return ws.staged(name, lambda: build().withColumn("month", F.trunc(F.to_date("start_hour"), "month")), TRIP_INPUTS, partition_by="month")


def od_by_month(ws: Workspace) -> DataFrame:
    return _monthly(ws, "od_hourly", lambda: od_ops.od_hourly_by_time(trips(ws)))


def od(ws: Workspace) -> DataFrame:
    return od_by_month(ws).select(*od_ops.OD_COLUMNS)


def flow(ws: Workspace) -> DataFrame:
    return _monthly(ws, "net_flow", lambda: flow_ops.net_flow(od(ws)).repartitionByRange("start_hour")).select(*flow_ops.FLOW_COLUMNS)


def ingest_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every listed extract into the trips table, partitioned by start month.

    Rows whose start time does not parse go to ``trips_quarantine``. Both
    tables are overwritten, so a rerun replaces rather than doubles them.
    """
    ws = Workspace(spark, source_dir)
    good, bad = split_quarantine(listed_trips(ws))
    write_table(good.withColumn("start_month", F.trunc(F.to_date("start_ts"), "month")),
                ws.path("trips"), partition_by="start_month")
    write_table(bad, ws.path("trips_quarantine"))
    return ws.read("trips").select(*TRIP_COLUMNS)


def load_trip_csvs(spark: SparkSession, root: str, manifest: DataFrame, folder: str) -> DataFrame:
    """Load the listed CSV extracts below ``root``, each by its own header, into the trips table in ``folder``.

    Rows whose start time does not parse go to the quarantine table beside it. A rerun replaces both.
    """
    # The files are read once for each table: that costs less than storing all parsed rows between.
    good, bad = split_quarantine(harmonize_trips(listed_rows(read_csvs(spark, root), manifest)))
    write_table(good, f"{folder}/trips")
    write_table(bad, f"{folder}/trips_quarantine")
    return spark.read.parquet(f"{folder}/trips")


def build_od_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly OD counts. The table is stored by month, once for each version of the trips."""
    return od(Workspace(spark, source_dir))


def build_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long net-flow table (station slug, hour), stored by month, once for each version of the trips."""
    return flow(Workspace(spark, source_dir))


def od_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    return od_ops.od_by_timestamp(trips(Workspace(spark, source_dir)))


def station_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.station_totals(flow(Workspace(spark, source_dir)))


def top_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.top_stations(flow_ops.station_totals(flow(Workspace(spark, source_dir))))


def monthly_station_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.monthly_station_flow(flow(Workspace(spark, source_dir)))


def monthly_mean_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hourly flow per station and month, comparable between months of different length."""
    return flow_ops.monthly_mean_flow(flow(Workspace(spark, source_dir)))


def summer_od_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly OD counts of ordinary summer rides."""
    return od_ops.od_hourly(od_ops.ordinary_summer_trips(trips(Workspace(spark, source_dir)), WORKSHOPS))


def station_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.station_universe(od(Workspace(spark, source_dir)))


def destination_only_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.destination_only_stations(od(Workspace(spark, source_dir)))


def ambiguous_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_ops.ambiguous_station_names(od(Workspace(spark, source_dir)))


def _range(ws: Workspace, min_date: str, max_date: str) -> DataFrame:
    months = F.col("month").between(F.trunc(F.lit(min_date).cast("date"), "month"), F.lit(max_date).cast("date"))
    return od_ops.scan_time_range(od_by_month(ws).where(months), min_date, max_date).select(*od_ops.OD_COLUMNS)


def scan_time_range(spark: SparkSession, source_dir: str,
                    min_date: str = RANGE_MIN_DATE, max_date: str = RANGE_MAX_DATE) -> DataFrame:
    return _range(Workspace(spark, source_dir), min_date, max_date)


def reuse_range_extract(spark: SparkSession, source_dir: str, min_date: str = RANGE_MIN_DATE,
                        max_date: str = RANGE_MAX_DATE, refresh: bool = False) -> DataFrame:
    """The range extract, saved under a key of all its parameters and reused when complete."""
    ws = Workspace(spark, source_dir)
    return materialize(
        spark, lambda: _range(ws, min_date, max_date),
        ws.path("range_extracts"), refresh=refresh,
        source=ws.source_dir, table="od_hourly", min_date=min_date, max_date=max_date)


def hourly_od_norms(spark: SparkSession, source_dir: str) -> DataFrame:
    return od_ops.hourly_od_norms(od(Workspace(spark, source_dir)))


def trip_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule breaks per file over every raw row, listed in the manifest or not."""
    ws = Workspace(spark, source_dir)
    return profile_ops.trip_quality_report(harmonize_trips(raw_trips(ws)))


def trip_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.trip_distinct_counts(trips(Workspace(spark, source_dir)))


def profile_trip_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    t = trips(Workspace(spark, source_dir))
    return profile_ops.profile_columns(spark, t, ("duration_s", "bike_id", "rental_id"))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.approx_duration_quantiles(trips(Workspace(spark, source_dir)))


def approx_distinct_bikes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.approx_distinct_bikes_daily(trips(Workspace(spark, source_dir)))
