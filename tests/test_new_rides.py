"""Summer rides, monthly means, zone shares, running events and holiday components on made-up rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from dockflow.operators import arima, covariates, diagnostics, flow, od, series
from dockflow.plans import stream_jobs, trip_jobs
from dockflow.sources.store import materialize
from dockflow.sources.trips import harmonize_trips, load_trip_csvs, read_trip_csv
from tests.helpers import assert_same_rows


def at(text):
    return dt.datetime.fromisoformat(text)


def test_ordinary_summer_trips(spark):
    cases = [("2021-06-20T23:59", 1, 60.0, "b"), ("2021-06-21T00:00", 2, 60.0, "b"), ("2022-09-23T23:00", 3, 0.0, "b"), ("2021-09-24T00:00", 4, 60.0, "b"),
             ("2021-07-01T10:00", 5, 3600.0, "b"), ("2021-07-01T10:00", 6, 60.0, "shop"), ("2021-07-01T10:00", None, 60.0, "b"), ("2021-07-01T10:00", 7, None, "b")]
    trips = spark.createDataFrame([(at(t), i, d, "a", e) for t, i, d, e in cases], "start_ts timestamp_ntz, rental_id long, duration_s double, origin string, dest string")
    assert sorted(r.rental_id for r in od.ordinary_summer_trips(trips, ("shop",)).collect()) == [2, 3]


def test_monthly_means_count_empty_hours(spark):
    rows = [("a", at("2021-01-31T22:00"), 4, 0, -4), ("b", at("2021-02-01T01:00"), 0, 6, 6)]
    found = flow.monthly_mean_flow(spark.createDataFrame(rows, "station string, start_hour timestamp_ntz, departures long, arrivals long, net long")).collect()
    assert {(r.station, r.month_start.month): (r.hours, r.mean_departures, r.mean_arrivals, r.mean_net) for r in found} == {
        ("a", 1): (2, 2, 0, -2), ("a", 2): (2, 0, 0, 0), ("b", 1): (2, 0, 0, 0), ("b", 2): (2, 0, 3, 3)}


def test_running_events_mark_all_their_days(spark):
    day = dt.date(2021, 5, 1)
    rows = [(day, day + dt.timedelta(2), False, "South_East"), (day, None, True, "x"), (day, day - dt.timedelta(1), False, "Other"), (None, day, True, "x")]
    found = covariates.running_events(spark.createDataFrame(rows, "start_date date, end_date date, citywide boolean, zone string")).sort("date")
    assert found.columns == ["date", "zone_central", "zone_north", "zone_west", "zone_south_west", "zone_south_east", "zone_east", "event"]
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 1, 1, 1, 2, 1, 3), (0, 0, 0, 0, 1, 0, 1), (0, 0, 0, 0, 1, 0, 1)]


def test_covariates_keep_their_order():
    assert covariates.COVARIATE_COLUMNS[5:12] == ("zone_central", "zone_north", "zone_west", "zone_south_west", "zone_south_east", "zone_east", "event")


def test_holiday_components(spark):
    data = spark.createDataFrame([("a", at("2021-12-25T23:00"), 3), ("a", at("2021-12-26T00:00"), 0)], "station string, ts timestamp_ntz, net long")
    holidays = spark.createDataFrame([(dt.date(2021, 12, 25), "x")] * 2, "date date, title string")
    assert sorted((r.net, r.holiday, r.day) for r in series.holiday_components(data, holidays).collect()) == [(0, 0, 26), (3, 1, 25)]


def test_flat_series_has_a_band_at_the_first_lag(spark):
    flat = spark.createDataFrame([("a", at("2021-01-01T00:00") + dt.timedelta(hours=i), 5) for i in range(25)], "station string, ts timestamp_ntz, net long")
    found = {r.lag: r.band for r in diagnostics.acf(flat, 2).collect()}
    assert found[1] == pytest.approx(1.96 / 5, rel=1e-3) and found[2] is None


def test_refresh_replaces_a_saved_result_by_an_empty_one(spark, scratch_dir):
    many, none = (lambda n=n: spark.range(n) for n in (5, 0))
    assert materialize(spark, many, scratch_dir, day=1).count() == 5
    assert materialize(spark, none, scratch_dir, refresh=True, day=1).count() == 0
    assert materialize(spark, many, scratch_dir, day=1).count() == 0


def test_stations_without_a_fit_are_reported(spark):
    short = spark.createDataFrame([("a", at("2021-01-01T00:00"), 5), ("a", at("2021-01-01T01:00"), 4)], "station string, ts timestamp_ntz, net long")
    row = arima.auto_arima(short).first()
    assert (row.station, row.p, row.nobs, row.models_tried) == ("a", None, 2, 0)
    with pytest.raises(ValueError):
        arima.fit_arima(np.arange(100.0), d=2)


def test_csv_extracts_keep_the_key_of_the_listing(spark, tmp_path):
    folder = tmp_path / "usage stats+x"
    folder.mkdir()
    pd.DataFrame([[1, 60, 7, "04/01/2021 08:00", "04/01/2021 08:01", 1, "A, b", 2, "C"]], columns=trip_columns()).to_csv(folder / "1 Jan.csv", index=False)
    row = harmonize_trips(read_trip_csv(spark, str(tmp_path), {"classic": [str(folder)]})).first()
    assert (row.source_file, row.rental_id, row.origin) == ("usage stats+x/1 Jan.csv", 1, "A, b")


def test_csv_extracts_of_all_headers_load_together(spark, tmp_path):
    """Made-up extracts: classic, variant with its columns in another order, and e-bike."""
    (tmp_path / "stats").mkdir()
    files = {
        "1.csv": "Rental Id,Duration,Bike Id,End Date,EndStation_Id,EndStation_Name,Start Date,StartStation_Id,StartStation_Name\n"
                 '1,60,7,04/01/2021 08:01,2,C,04/01/2021 08:00,1,"A, b"\n',
        "2 b.csv": "Rental Id,Duration_Seconds,Bike Id,Start Date,End Date,Start Station Id,Start Station Name,End Station Id,End Station Name\n"
                   "2,120,7,06/09/2021 08:00,06/09/2021 08:02,1,D,2,E\n",
        "3.CSV": '"Number","Start date","Start station number","Start station","End date","End station number","End station","Bike number","Bike model","Total duration","Total duration (ms)"\n'
                 '"3","2022-02-01 07:15","006153","F","2022-02-01 07:29","006154","G","9","EBIKE","14m 5s","845000"\n',
    }
    for name, text in files.items():
        (tmp_path / "stats" / name).write_text(text)
    found = harmonize_trips(load_trip_csvs(spark, str(tmp_path))).sort("rental_id").collect()
    assert [(r.source_file, r.rental_id, r.duration_s, r.origin, r.dest) for r in found] == [
        ("stats/1.csv", 1, 60.0, "A, b", "C"), ("stats/2 b.csv", 2, 120.0, "D", "E"), ("stats/3.CSV", 3, 845.0, "F", "G")]
    assert found[0].start_ts == at("2021-01-04T08:00") and found[2].end_ts == at("2022-02-01T07:29")
    (tmp_path / "stats" / "4.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError):
        load_trip_csvs(spark, str(tmp_path))


def test_csv_fields_with_line_breaks_quotes_and_nameless_columns(spark, tmp_path):
    """Made-up extract whose header ends with a column without a name; one file is not listed."""
    head = "Rental Id,Duration,Bike Id,Start Date,End Date,StartStation Name,Weather,EndStation Name,\n"
    (tmp_path / "a.csv").write_text(
        "\ufeff" + head + '1,60,7,04/01/2021 08:00,,"Rose, ""Old""\nLane ",wet,  Hill,\n2,,"",04/01/2021 09:00,,"",dry,"He said ""no""",\n3,5,7,soon,,A,dry,B,\n')
    (tmp_path / "b.csv").write_text(head + "9,60,7,04/01/2021 08:00,,A,dry,B,\n")
    manifest = spark.createDataFrame([(" a.csv ",), ("c.csv",)], "entry string")
    for _ in range(2):
        found = trip_jobs.load_trip_csvs(spark, str(tmp_path), manifest, str(tmp_path / "out"))
    rows = [(r.rental_id, r.duration_s, r.bike_id, r.origin, r.dest, r.source_file) for r in found.sort("rental_id").collect()]
    assert rows == [(1, 60.0, 7, 'Rose, "Old"\nLane ', "  Hill", "a.csv"), (2, None, None, None, 'He said "no"', "a.csv")]
    assert [r.rental_id for r in spark.read.parquet(str(tmp_path / "out/trips_quarantine")).collect()] == [3]
    # Nothing is stored beside the two tables.
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"trips", "trips_quarantine"}


def trip_columns():
    from dockflow.sources.trips import CLASSIC_COLUMNS

    return list(CLASSIC_COLUMNS)


def test_stream_jobs_take_in_later_files_and_later_listings(spark, small_dir, tmp_path):
    """Half of the extracts land in a folder first, the rest beside it; half of the files are listed late."""
    raw, manifest = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("trip_records", "file_manifest"))
    early = "pmod(xxhash64(source_file), 2) = 0"
    raw.where(early).write.parquet(str(tmp_path / "trip_records.parquet"))
    manifest.where("pmod(xxhash64(entry), 2) = 0").write.parquet(str(tmp_path / "file_manifest.parquet"))
    stream_jobs.stream_od_hourly(spark, str(tmp_path)).count()
    stream_jobs.incremental_trip_merge(spark, str(tmp_path)).count()
    raw.where(f"not ({early})").write.parquet(str(tmp_path / "trip_records-later.parquet"))
    manifest.write.mode("overwrite").parquet(str(tmp_path / "file_manifest.parquet"))
    assert_same_rows(stream_jobs.stream_od_hourly(spark, str(tmp_path)).toPandas(), trip_jobs.build_od_hourly(spark, small_dir).toPandas())
    rentals = trip_jobs.ingest_trip_files(spark, small_dir).where("rental_id is not null").select("rental_id").distinct().count()
    assert stream_jobs.incremental_trip_merge(spark, str(tmp_path)).count() == rentals
