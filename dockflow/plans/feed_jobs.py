"""Jobs over the live station feed and the zone views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import identities as ids
from dockflow.operators import nearest
from dockflow.operators import stations as st
from dockflow.plans import covariate_jobs, model_jobs, stream_jobs, trip_jobs
from dockflow.plans.workspace import Workspace
from dockflow.sources.polls import batch_snapshots, latest_places
from dockflow.streaming.station_status import compact_snapshots, read_snapshots, station_status_stream


def snapshots(ws: Workspace) -> DataFrame:
    """Snapshot rows of a batch read of the polls (equal to the stream's final table)."""
    return ws.staged("snapshots", lambda: batch_snapshots(ws.table("station_polls")), ("station_polls",))


def zones(ws: Workspace) -> DataFrame:
    return st.station_zones(snapshots(ws))


def _stream_snapshots(ws: Workspace) -> str:
    """Run the snapshot stream over every landed poll and return the place of its table."""
    table = ws.path("streams/station_snapshots")
    station_status_stream(ws.spark, ws.landed("station_polls"), table,
                          ws.path("streams/station_polls_quarantine"),
                          ws.checkpoint("station_snapshots"))
    return table


def stream_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the snapshot stream over every landed poll, then return the snapshot table."""
    return read_snapshots(spark, _stream_snapshots(Workspace(spark, source_dir)))


def compact_status_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the small files of the snapshot table into few per day; returns what each day holds."""
    return compact_snapshots(spark, _stream_snapshots(Workspace(spark, source_dir)))


def current_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.current_station_status(snapshots(Workspace(spark, source_dir)))


def station_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return zones(Workspace(spark, source_dir))


def dock_occupancy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.dock_occupancy_profile(snapshots(Workspace(spark, source_dir)))


def zone_hourly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return st.zone_hourly_flow(trip_jobs.flow(ws), zones(ws))


def zone_od_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return st.zone_od_daily(trip_jobs.od(ws), zones(ws))


def zone_od_matrix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly zone-to-zone trips and shares."""
    ws = Workspace(spark, source_dir)
    return st.zone_od_monthly(trip_jobs.od(ws), zones(ws))


def event_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    return st.event_impact(trip_jobs.od(ws), zones(ws), covariate_jobs.events(ws))


def projected_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir)
    snaps = snapshots(ws)
    return st.projected_availability(st.current_station_status(snaps), st.station_zones(snaps),
                                     model_jobs.forecasts(ws))


def station_capacity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily dock and fleet means per station from the snapshots."""
    return st.station_capacity_trend(snapshots(Workspace(spark, source_dir)))


def availability_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected bikes and docks at every station and coming hour, with the nearest alternative when there are none."""
    ws = Workspace(spark, source_dir)
    return nearest.availability_advice(projected_availability(spark, source_dir), st.current_station_status(snapshots(ws)))


def identities(ws: Workspace) -> DataFrame:
    return ws.staged("station_identities", lambda: ids.link_station_identities(trip_jobs.parsed_trips(ws), latest_places(ws.table("station_polls"))),
                     (*trip_jobs.TRIP_INPUTS, "station_polls"))


def link_station_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lasting id of every station number used in trips."""
    return identities(Workspace(spark, source_dir))


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes that were moved between stations without a trip, such as by vans."""
    ws = Workspace(spark, source_dir)
    rentals = stream_jobs.incremental_trip_merge(spark, source_dir)
    return ids.bike_relocations(ids.with_lasting_ids(rentals, identities(ws)))


def trip_time_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical riding time between every pair of stations."""
    ws = Workspace(spark, source_dir)
    return ids.trip_time_matrix(ids.with_lasting_ids(trip_jobs.trips(ws), identities(ws)))


def station_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spell in which a station had no bikes or no free docks."""
    return st.station_outages(Workspace(spark, source_dir).table("status_log"))
