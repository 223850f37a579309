"""Station and file names travel through shuffles of trips as numbers."""

import datetime as dt
import os

from dockflow.operators import od
from dockflow.operators.text_numbers import numbered_texts, to_numbers, to_texts
from dockflow.plans import feed_jobs, stream_jobs
from dockflow.plans.workspace import Workspace
from dockflow.streaming import trips as trip_streams
from tests.helpers import assert_same_rows


def test_numbers_sort_like_their_texts_and_lead_back_to_them(spark):
    rows = [("b", "é"), ("Z", None), (None, "a b"), ("a", "b"), ("b", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    texts = numbered_texts(df, "x", "y")
    assert [r.text for r in texts.sort("number").collect()] == ["", "Z", "a", "a b", "b", "é"]
    numbered = to_numbers(df, texts, "x", "y")
    assert {tuple(r) for r in numbered.collect()} == {(4, 5), (1, None), (None, 3), (2, 4), (4, 0)}
    assert_same_rows(to_texts(numbered, texts, "x", "y").toPandas(), df.toPandas())


def test_trips_are_counted_by_time_without_their_names(spark, monkeypatch):
    seen, count = [], od.od_hourly
    monkeypatch.setattr(od, "od_hourly", lambda trips, **how: seen.append(dict(trips.dtypes)) or count(trips, **how))
    at = dt.datetime(2021, 5, 1, 9, 30)
    rows = [(at, "A", "B", 60.0), (at, "A", "B", None), (at, "B", "A", None), (at, None, "A", 60.0), (at, "A", None, 60.0)]
    trips = spark.createDataFrame(rows, "start_ts timestamp_ntz, origin string, dest string, duration_s double")
    found = od.od_hourly_by_time(trips)
    assert seen[0]["origin"] == seen[0]["dest"] == "int"
    assert sorted((r.origin, r.dest, r.trips) for r in found.collect()) == [("A", "B", 1), ("B", "A", 0)]


def test_moved_bikes_need_neither_stored_trips_nor_shuffled_names(spark, small_dir, tmp_path, monkeypatch):
    for name in os.listdir(small_dir):
        os.symlink(f"{small_dir}/{name}", tmp_path / name)
    seen, merge = [], trip_streams.newest_per_rental
    monkeypatch.setattr(trip_streams, "newest_per_rental", lambda trips: seen.append(trips) or merge(trips))
    merged = stream_jobs.incremental_trip_merge(spark, str(tmp_path))
    types = dict(seen[0].dtypes)
    assert types["source_file"] == types["origin"] == types["dest"] == "int"
    ws = Workspace(spark, str(tmp_path))
    log = trip_streams.listed_rows(trip_streams.read_batches(spark, ws.path("streams/trips_by_rental")), ws.table("file_manifest"))
    assert_same_rows(merged.toPandas(), merge(log).toPandas())
    assert feed_jobs.bike_relocations(spark, str(tmp_path)).count()
    assert not os.path.exists(ws.path("stages/trips"))
