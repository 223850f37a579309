"""Streams over landed trip extract files: hourly OD upserts and a rental-keyed trips table.

Both keep a merge-on-read log: each micro-batch writes its own partition
(partial OD counts of each extract, or its trips), and readers
fold the log with one aggregation. Folding is commutative, so the result does
not depend on the order in which files land, and a late row for any hour is
simply added to that hour's count.

Every landed row is logged. Readers keep the extracts that the bucket listing
names at that time, so a file that is listed only after it was read still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.od import OD_COLUMNS, od_hourly
from dockflow.operators.text_numbers import numbered_texts, to_numbers, to_texts
from dockflow.sources.trips import RAW_SCHEMA, TRIP_COLUMNS, harmonize_trips, listed_rows
from dockflow.streaming.sinks import read_batches, run_stream, write_batch


# Bytes of landed files that one micro-batch takes: a long backlog then needs more batches, not larger tasks.
BATCH_SIZE = 256 * 1024 ** 2


def _trip_stream(spark: SparkSession, source: str, max_files_per_trigger):
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_SIZE}
    return spark.readStream.schema(RAW_SCHEMA).options(**limit).parquet(source)


def od_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Add each landed batch's hourly OD counts to the OD log (no row is ever too late)."""
    rows = _trip_stream(spark, source, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        trips = harmonize_trips(batch).where(F.col("start_ts").isNotNull())
        write_batch(od_hourly(trips, "source_file"), table, batch_id)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_stream(writer, trigger or {"availableNow": True})


def read_od(spark: SparkSession, table: str, manifest: DataFrame) -> DataFrame:
    """The OD table: the log's partial counts of listed extracts, summed per (hour, pair)."""
    log = listed_rows(read_batches(spark, table), manifest)
    return (log.groupBy("start_hour", "origin", "dest").agg(F.sum("trips").cast("bigint").alias("trips"))
            .select(*OD_COLUMNS))


def trip_merge_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                      checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Upsert landed trips on rental_id; the row from the file that sorts last wins."""
    rows = _trip_stream(spark, source, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Rows go to the log as they land: readers merge them by rental, and a merge here would shuffle every trip once more.
        trips = harmonize_trips(batch)
        ok = F.col("rental_id").isNotNull() & F.col("start_ts").isNotNull()
        write_batch(trips.where(ok), table, batch_id)
        write_batch(trips.where(~ok), quarantine, batch_id)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_stream(writer, trigger or {"availableNow": True})


def newest_per_rental(trips: DataFrame) -> DataFrame:
    """One row per rental_id: the one whose source_file sorts last (by code point).

    Rows of one rental in one file can still differ (a re-sent row with a
    corrected duration, say); the largest row by the remaining columns in
    schema order wins, so the choice never depends on arrival order. Most
    rentals have one row, so rows are dealt by rental before they are sorted
    and compared, not sorted on both sides of the shuffle.
    """
    rest = [c for c in TRIP_COLUMNS if c not in ("rental_id", "source_file")]
    best = F.max(F.struct("source_file", *rest))
    return (trips.repartition("rental_id").groupBy("rental_id").agg(best.alias("r"))
            .select("rental_id", *[F.col(f"r.{c}").alias(c) for c in TRIP_COLUMNS if c != "rental_id"])
            .select(*TRIP_COLUMNS))


def read_merged_trips(spark: SparkSession, table: str, manifest: DataFrame) -> DataFrame:
    """The trips table: one row per rental over all listed extracts.

    Rows are shuffled and compared with numbers for their station and file names, which sort alike.
    """
    rows, named = listed_rows(read_batches(spark, table), manifest), ("source_file", "origin", "dest")
    texts = numbered_texts(rows, *named)
    return to_texts(newest_per_rental(to_numbers(rows, texts, *named)), texts, *named).select(*TRIP_COLUMNS)
