"""Streaming jobs over landed trip extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans.workspace import Workspace
from dockflow.streaming.trips import od_upsert_stream, read_merged_trips, read_od, trip_merge_stream


def stream_od_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold every landed trip file into the hourly OD table and return the table."""
    ws = Workspace(spark, source_dir)
    table = ws.path("streams/od_hourly_by_extract")
    od_upsert_stream(spark, ws.landed("trip_records"), table, ws.checkpoint("od_hourly_by_extract"))
    return read_od(spark, table, ws.table("file_manifest"))


def incremental_trip_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every landed trip file into the rental-keyed trips table and return it."""
    ws = Workspace(spark, source_dir)
    table = ws.path("streams/trips_by_rental")
    trip_merge_stream(spark, ws.landed("trip_records"), table, ws.path("streams/trips_by_rental_quarantine"),
                      ws.checkpoint("trips_by_rental"))
    return read_merged_trips(spark, table, ws.table("file_manifest"))
