"""Stream of station snapshots from landed feed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.polls import POLL_SCHEMA, SNAPSHOT_COLUMNS, invalid_polls, snapshot_rows
from dockflow.streaming.compaction import compact, read_log
from dockflow.streaming.sinks import run_stream, write_batch


def station_status_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append one row per station per snapshot to ``table``.

    Polls are read in landing order with a declared schema; a poll id that
    lands again is dropped (the stream keeps one small state entry per poll
    id); snapshots whose payload is not a complete JSON array go to
    ``quarantine``.
    """
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(source).dropDuplicates(["poll_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(snapshot_rows(batch), table, batch_id)
        write_batch(invalid_polls(batch), quarantine, batch_id)
        batch.unpersist()

    writer = polls.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_stream(writer, trigger or {"availableNow": True})


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table, SNAPSHOT_COLUMNS)


def compact_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Store the snapshot table by the day of capture, in few files, and return what each day holds."""
    compact(spark, table, SNAPSHOT_COLUMNS, "captured_at")
    return (read_snapshots(spark, table).groupBy(F.to_date("captured_at").alias("day"))
            .agg(F.count_distinct("poll_id").alias("snapshots"), F.count("*").alias("station_rows"),
                 F.min("captured_at").alias("first_captured_at"), F.max("captured_at").alias("last_captured_at")))
