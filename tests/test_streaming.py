"""Streams: restart without lost or repeated rows, and equality with the batch jobs."""

import os

from pyspark.sql import functions as F

from dockflow.operators.od import od_hourly
from dockflow.sources.polls import POLL_SCHEMA, SNAPSHOT_COLUMNS, batch_snapshots
from dockflow.sources.trips import RAW_COLUMNS, harmonize_trips, listed_rows
from dockflow.streaming import compaction
from dockflow.streaming import trips as trip_streams
from dockflow.streaming.station_status import compact_snapshots, read_snapshots, station_status_stream
from dockflow.streaming.trips import (newest_per_rental, od_upsert_stream, read_merged_trips, read_od,
                                      trip_merge_stream)
from tests.helpers import assert_same_rows


def land(df, folder, name):
    """Write one landed file (a single Parquet part) into ``folder``."""
    tmp = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def test_poll_stream_restarts_without_repeats(spark, small_dir, scratch_dir):
    polls = spark.read.parquet(f"{small_dir}/station_polls.parquet")
    first = polls.orderBy("poll_id").limit(1).collect()[0]
    # Made-up extra polls: a cut-off payload and a copy of an existing poll.
    extra = spark.createDataFrame([
        (999001, first.fetched_at, first.landed_at, first.payload[: len(first.payload) // 2]),
        (first.poll_id, first.fetched_at, first.landed_at, first.payload),
    ], POLL_SCHEMA)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("table", "quarantine", "ckpt"))
    land(polls, landing, "part-0")
    station_status_stream(spark, landing, table, quarantine, ckpt)
    n_first = read_snapshots(spark, table).count()
    land(extra, landing, "part-1")
    station_status_stream(spark, landing, table, quarantine, ckpt)
    station_status_stream(spark, landing, table, quarantine, ckpt)  # nothing new: no repeats
    got = read_snapshots(spark, table)
    assert got.count() == n_first
    want = batch_snapshots(polls.unionByName(extra))
    assert_same_rows(got.toPandas(), want.toPandas())
    assert spark.read.parquet(quarantine).where(F.col("poll_id") == 999001).count() == 1


def _split_trip_files(spark, source, landing):
    raw = spark.read.parquet(f"{source}/trip_records.parquet")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    for n, f in enumerate(files):
        land(raw.where(F.col("source_file") == f).select(*RAW_COLUMNS), landing, f"file-{n:04d}")
    return raw, files


def test_od_stream_equals_batch_after_restarts(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    raw, _ = _split_trip_files(spark, small_dir, landing)
    manifest = spark.read.parquet(f"{small_dir}/file_manifest.parquet")
    table, ckpt = os.path.join(scratch_dir, "od"), os.path.join(scratch_dir, "ckpt")
    # Several short runs of a few files each stand in for stops and restarts.
    for _ in range(4):
        od_upsert_stream(spark, landing, table, ckpt, max_files_per_trigger=7)
    od_upsert_stream(spark, landing, table, ckpt)
    batch = od_hourly(harmonize_trips(listed_rows(raw, manifest)).where(F.col("start_ts").isNotNull()))
    assert_same_rows(read_od(spark, table, manifest).toPandas(), batch.toPandas())


def test_trip_merge_is_order_independent(spark, small_dir, scratch_dir):
    manifest = spark.read.parquet(f"{small_dir}/file_manifest.parquet")
    forward, backward = os.path.join(scratch_dir, "fwd"), os.path.join(scratch_dir, "bwd")
    os.makedirs(forward)
    os.makedirs(backward)
    raw, files = _split_trip_files(spark, small_dir, forward)
    for n, f in enumerate(reversed(files)):
        land(raw.where(F.col("source_file") == f).select(*RAW_COLUMNS), backward, f"file-{n:04d}")
    results = []
    for folder in (forward, backward):
        out = os.path.join(folder + "_table")
        trip_merge_stream(spark, folder, out, out + "_q", folder + "_ckpt", max_files_per_trigger=10)
        trip_merge_stream(spark, folder, out, out + "_q", folder + "_ckpt")
        results.append(read_merged_trips(spark, out, manifest).toPandas())
    assert_same_rows(results[0], results[1])
    trips = harmonize_trips(listed_rows(raw, manifest))
    want = newest_per_rental(trips.where(F.col("rental_id").isNotNull() & F.col("start_ts").isNotNull()))
    assert_same_rows(results[0], want.toPandas())
    assert results[0]["rental_id"].is_unique


def test_snapshot_log_is_merged_by_day_while_the_stream_goes_on(spark, small_dir, scratch_dir):
    polls = spark.read.parquet(f"{small_dir}/station_polls.parquet")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("table", "quarantine", "ckpt"))
    run = lambda: station_status_stream(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1)
    rows = lambda: read_snapshots(spark, table).toPandas()
    for part in range(4):
        land(polls.where(F.pmod("poll_id", F.lit(5)) == part), landing, f"part-{part}")
    run()
    before = rows()
    days = compact_snapshots(spark, table).toPandas()
    assert_same_rows(rows(), before)
    assert days["station_rows"].sum() == len(before) and days["day"].is_unique
    merged = spark.read.parquet(f"{table}/_by_day/upto=3")
    assert merged.select("day", F.to_date("captured_at").alias("day2")).where("day <> day2").isEmpty()
    assert len(merged.inputFiles()) == len(days)

    # A second run has nothing to do; a run that stopped halfway left an incomplete folder, which nobody reads.
    written = sorted(os.listdir(f"{table}/_by_day"))
    assert not compaction.compact(spark, table, SNAPSHOT_COLUMNS, "captured_at") and sorted(os.listdir(f"{table}/_by_day")) == written
    merged.where("day is not null").limit(3).drop("day").write.parquet(f"{table}/_by_day/upto=4/day=2021-01-01")
    os.makedirs(f"{table}/_by_day/upto=4", exist_ok=True)
    assert_same_rows(rows(), before)

    # Later snapshots of the same days, and of a new one, are read at once and merged by the next run.
    land(polls.where(F.pmod("poll_id", F.lit(5)) == 4), landing, "part-4")
    run()
    want = batch_snapshots(polls).toPandas()
    assert_same_rows(rows(), want)
    assert compact_snapshots(spark, table).agg(F.sum("station_rows")).first()[0] == len(want)
    assert_same_rows(rows(), want)
    unread = compaction.superseded(spark, table)
    read = read_snapshots(spark, table).inputFiles()
    assert any("batch_id=0" in f for f in unread) and not any(file.startswith("file://" + f.removeprefix("file:") + "/") for f in unread for file in read)


def test_a_long_backlog_is_read_in_bounded_batches(spark, small_dir, scratch_dir, monkeypatch):
    """A task's memory must not grow with the number of files that landed since the last run."""
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "od")
    os.makedirs(landing)
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    for i in range(4):
        land(raw.where(F.abs(F.hash("source_file")) % 4 == i), landing, f"f{i}")
    monkeypatch.setattr(trip_streams, "BATCH_SIZE", 1)
    od_upsert_stream(spark, landing, table, os.path.join(scratch_dir, "ckpt"))
    assert sum(name.startswith("batch_id=") for name in os.listdir(table)) == 4
    manifest = spark.read.parquet(f"{small_dir}/file_manifest.parquet")
    batch = od_hourly(harmonize_trips(listed_rows(raw, manifest)).where(F.col("start_ts").isNotNull()))
    assert_same_rows(read_od(spark, table, manifest).toPandas(), batch.toPandas())


def test_trips_are_sorted_once_to_merge_them(spark):
    """Rentals seldom repeat, so sorting before the shuffle as well would only cost time and disk."""
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    plan = newest_per_rental(harmonize_trips(raw.union(spark.range(9).select(*[F.col("id").cast("string")] * len(RAW_COLUMNS)))))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange ") == 1 and text.count(" Sort [") == 1
