"""Operators on small made-up tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest

from dockflow.functions.zones import ZONES
from dockflow.operators import covariates as cov
from dockflow.operators import demand, diagnostics, flow, forecast, od, profile, series, stations
from dockflow.plans.model_jobs import _runs_rows
from dockflow.sources.calendars import clean_events
from dockflow.sources.store import export_csv, write_table

DAY = dt.datetime(2021, 6, 1)
TRAIN_END = dt.datetime(2022, 1, 1, 23)
hour = lambda h: DAY + dt.timedelta(hours=h)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


@pytest.fixture(scope="module")
def hours(spark):
    """Net flow of two stations over five hours each."""
    values = {"a": [1, 2, 4, 8, 16], "b": [0, 0, 5, 0, 0]}
    held = [(s, hour(h), "train" if h < 4 else "validation", v) for s, own in values.items() for h, v in enumerate(own)]
    return spark.createDataFrame(held, "station string, ts timestamp_ntz, split string, net long")


@pytest.fixture(scope="module")
def counts(spark):
    """Hourly counts between three stations."""
    held = [(hour(0), "A, x", "B, x", 2), (hour(0), "B, x", "B, x", 1), (hour(2), "A, x", "C", 0), (hour(2), "A, x", "B, x", 3), (hour(30), "B, x", "A, x", 4)]
    return spark.createDataFrame(held, "start_hour timestamp_ntz, origin string, dest string, trips long")


def test_next_hour_is_the_label(hours):
    assert rows(series.next_hour_target(hours).where("station = 'a'"), "net", "target") == [(1, 2), (2, 4), (4, 8), (8, 16)]


def test_windows_hold_the_hours_before(hours):
    full = hours.withColumns({c: series.F.lit(i) for i, c in enumerate(cov.COVARIATE_COLUMNS)})
    found = series.sequence_windows(full, 3).where("station = 'a'").sort("ts").collect()
    assert [r.target for r in found] == [8, 16]
    assert [row[-1] for row in found[0].window] == [1, 2, 4] and found[1].window[0][:-1] == [float(i) for i in range(23)]


def test_scaling_by_training_quartiles(hours):
    """Training hours of a are 1, 2, 4 and 8: median 3, quartiles 1.75 and 5. Three quarters of b's are 0."""
    scaled = series.robust_scale(hours, series.robust_scaling_stats(hours))
    assert [r[0] for r in rows(scaled.where("station = 'a' and net = 16"), "scaled")] == [pytest.approx(13 / 3.25)]
    assert rows(scaled.where("station = 'b' and net = 5"), "median", "iqr", "scaled") == [(0.0, 1.25, 4.0)]


def test_dataset_has_every_hour_with_zeros_and_splits(spark):
    trips = [("a", TRAIN_END, 3), ("a", TRAIN_END + dt.timedelta(hours=2), -1), ("b", TRAIN_END + dt.timedelta(hours=1), 2)]
    net = spark.createDataFrame(trips, "station string, start_hour timestamp_ntz, net long")
    weather = spark.createDataFrame([(TRAIN_END + dt.timedelta(hours=h),) for h in range(-1, 4)], "ts timestamp_ntz")
    weather = weather.withColumns({c: series.F.lit(0) for c in cov.COVARIATE_COLUMNS})
    found = series.station_dataset(net, weather).sort("station", "ts").collect()
    assert [(r.station, r.split, r.net) for r in found] == [
        ("a", "train", 3), ("a", "validation", 0), ("a", "validation", -1), ("b", "train", 0), ("b", "validation", 2), ("b", "validation", 0)]
    last = series.split_label("ts")
    days = spark.createDataFrame([(dt.datetime(2022, 7, 1, 23),), (dt.datetime(2022, 7, 2),)], "ts timestamp_ntz")
    assert rows(days.select(last.alias("split"))) == [("test",), ("validation",)]


@pytest.fixture(scope="module")
def raw(spark):
    """Two hours on each of two days; the first day has a fair, a holiday and a school break under two labels."""
    at = [hour(10), hour(11), hour(34)]
    weather = spark.createDataFrame([(t, *map(float, range(6)), True) for t in at], "ts timestamp_ntz, " + ", ".join(f"{c} double" for c in cov.WEATHER_COLUMNS) + ", daytime boolean")
    day = DAY.date()
    events = spark.createDataFrame([("Fair", day, day, "Park", 51.6, -0.1, False, "North"), ("Fair", day, day, "Quay", 51.4, 0.0, False, "South_East"), ("Holiday", day, day, None, None, None, True, "London_all")],
                                   "title string, start_date date, end_date date, location string, latitude double, longitude double, citywide boolean, zone string")
    school = spark.createDataFrame([(day, "Half-term"), (day, "Inset")], "break_date date, school_holidays string")
    strikes = spark.createDataFrame([(day + dt.timedelta(days=1), "Drivers")], "strike_date date, strike string")
    return cov.raw_covariates(weather, events, school, strikes)


def test_raw_covariates_repeat_hours_per_event(raw):
    assert rows(raw, "ts", "event_title", "event_zone", "strike") == sorted(
        [(hour(h), *e, None) for h in (10, 11) for e in (("Fair", "North"), ("Fair", "South_East"), ("Holiday", "London_all"))] + [(hour(34), None, None, "Drivers")], key=str)


def test_events_by_title(raw):
    assert rows(cov.event_one_hot(raw)) == sorted([(hour(h), *e) for h in (10, 11) for e in (("Fair", 2), ("Holiday", 1))] + [(hour(34), "no_event", 1)], key=str)


def test_cancelled_and_incomplete_events_are_left_out(spark):
    held = [("Fair", "2021-06-01", "2021-06-02", "Park", "51.6", "-0.1"), ("Gone", "Cancelled", "2021-06-02", "Park", "51.6", "-0.1"),
            ("Half", "2021-06-01", None, "Park", "51.6", "-0.1"), ("All", "2021-06-03", "2021-06-03", "London-wide", "London-wide", "London-wide")]
    found = clean_events(spark.createDataFrame(held, "title string, start_date string, end_date string, location string, latitude string, longitude string"))
    assert rows(found, "title", "start_date", "citywide", "zone") == [("All", dt.date(2021, 6, 3), True, "London_all"), ("Fair", dt.date(2021, 6, 1), False, "North")]


def test_residual_moments_and_autocorrelation(spark):
    values = [1.0, -1.0, 3.0, -3.0, None]
    held = [("a", hour(i), v) for i, v in enumerate(values)] + [("flat", hour(i), 2.0) for i in range(3)]
    found = {r.station: r for r in diagnostics.residual_diagnostics(spark.createDataFrame(held, "station string, ts timestamp_ntz, residual double"), 2).collect()}
    a = found["a"]
    assert (a.n, a.mean, a.skewness) == (4, 0.0, 0.0) and a.std == pytest.approx(math.sqrt(20 / 3)) and a.kurtosis == pytest.approx(4 * 164 / 400 - 3)
    assert a.max_abs_z == pytest.approx(3 / math.sqrt(20 / 3)) and a.acf == pytest.approx([-13 / 20, 6 / 20])
    assert found["flat"].max_abs_z is None and found["flat"].acf == [None, None]


def test_counts_by_second_and_distinct_counts(spark):
    at = [hour(0), hour(0), hour(0.5), hour(3)]
    trips = spark.createDataFrame([(t, *x) for t, x in zip(at, [("A", "B", 1, 5.0), ("A", "B", 1, None), ("A", "B", 2, 5.0), (None, "C", None, 5.0)])],
                                  "start_ts timestamp_ntz, origin string, dest string, bike_id long, duration_s double")
    assert rows(od.od_by_timestamp(trips)) == [(hour(0), "A", "B", 1), (hour(0.5), "A", "B", 1)]
    assert dict(rows(profile.trip_distinct_counts(trips))) == {"trips": 4, "origins": 1, "dests": 2, "stations": 3, "bikes": 2, "hours": 2}
    assert rows(profile.approx_distinct_bikes_daily(trips)) == [(DAY.date(), 4, 2)]


def test_approximate_durations_are_near_exact_ones(spark):
    held = [("A", float(i)) for i in range(1, 10_001)] + [("B", 7.0), (None, 1.0), ("B", None)]
    found = {r.origin: tuple(r)[1:] for r in profile.approx_duration_quantiles(spark.createDataFrame(held, "origin string, duration_s double")).collect()}
    assert found["B"] == (1, 7.0, 7.0, 7.0) and found["A"] == pytest.approx((10_000, 5000, 9000, 9900), abs=2)


def test_stations_by_side(counts):
    assert rows(flow.station_universe(counts)) == [("A, x", True, True), ("B, x", True, True), ("C", False, True)]
    assert rows(flow.destination_only_stations(counts)) == [("C", 0)]


def test_demand_by_hour_and_weekday(spark, counts):
    """31 hours from Tuesday on: 3 trips at 0:00 and 2:00, 4 at 6:00 of the holiday on Wednesday."""
    found = demand.demand_profile(demand.hourly_demand(counts), spark.createDataFrame([(DAY.date() + dt.timedelta(days=1),)], "date date"))
    by_hour = {(r.hour, r.is_holiday): (r.mean_trips, r.hours) for r in found.where("profile = 'hour_holiday'").collect()}
    assert by_hour[0, False] == (3.0, 1) and by_hour[6, True] == (4.0, 1) and by_hour[7, False] == (0.0, 1) and len(by_hour) == 31
    assert {r.weekday: (r.mean_trips, r.hours) for r in found.where("profile = 'weekday'").collect()} == {1: (6 / 24, 24), 2: (4 / 7, 7)}


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("1", "A, x", "a__x", "North"), ("2", "B, x", "b__x", "East")], "station_id string, station_name string, slug string, zone string")


def test_trips_between_zones(counts, zones):
    june = DAY.date()
    assert rows(stations.zone_od_monthly(counts, zones), "month", "origin_zone", "dest_zone", "trips", "share") == [
        (june, "East", "East", 1, 0.1), (june, "East", "North", 4, 0.4), (june, "North", "East", 5, 0.5), (june, "North", "Unknown", 0, 0.0)]


def test_event_days_against_other_hours(spark, counts, zones):
    """Only the North has an event, on the second day, which has seven hours."""
    events = spark.createDataFrame([(DAY.date() + dt.timedelta(days=1), False, "North")], "start_date date, citywide boolean, zone string")
    assert rows(stations.event_impact(counts, zones, events)) == [("East", False, 31, 5 / 31), ("North", False, 24, 5 / 24), ("North", True, 7, 0.0)]


def test_flow_by_zone(spark, zones):
    net = spark.createDataFrame([("a__x", hour(0), 1, 2, 1), ("b__x", hour(0), 5, 0, -5), ("other", hour(0), 1, 1, 0)], "station string, start_hour timestamp_ntz, departures long, arrivals long, net long")
    assert rows(stations.zone_hourly_flow(net, zones)) == [("East", hour(0), 5, 0, -5), ("North", hour(0), 1, 2, 1), ("Unknown", hour(0), 1, 1, 0)]


def test_shifted_naive_forecast_starts_from_the_last_value(hours):
    found = series.naive_shifted_forecast(hours.where("station = 'a'"), (1, 2), 3)
    assert rows(found, "k", "h", "forecast") == [(1, 1, 0.0), (1, 2, 0.0), (1, 3, 0.0), (2, 1, -8.0), (2, 2, 0.0), (2, 3, -8.0)]


def test_forecasts_as_json_in_time_order(spark):
    held = spark.createDataFrame([("a", hour(1), 2.5), ("a", hour(0), -1.0)], "station string, ts timestamp_ntz, forecast double")
    items = json.loads(forecast.forecast_json(held).first().forecast_json)
    assert [i["forecast"] for i in items] == [-1.0, 2.5] and items[0]["ts"].startswith("2021-06-01T00:00")


def test_runs_keep_parameters_and_metrics(spark):
    fits = spark.createDataFrame([("a", DAY, 0.5, 12)], "station string, version_ts timestamp_ntz, alpha double, n long")
    assert rows(_runs_rows(fits, "fit", {"alpha": series.F.col("alpha")}, {"n": series.F.col("n")})) == [("a", DAY, "fit", {"alpha": "0.5"}, {"n": 12.0})]


def test_tables_are_replaced_or_added_to(spark, counts, scratch_dir):
    place = f"{scratch_dir}/table"
    write_table(counts, place, partition_by="dest")
    write_table(counts.where("trips > 1"), place, partition_by="dest")
    assert spark.read.parquet(place).count() == 3
    write_table(counts.limit(1), place, mode="append", partition_by="dest")
    assert spark.read.parquet(place).count() == 4
    export_csv(counts.coalesce(1), f"{scratch_dir}/csv", single_file=True)
    assert rows(spark.read.option("header", True).csv(f"{scratch_dir}/csv"), "origin", "trips") == [("A, x", "0"), ("A, x", "2"), ("A, x", "3"), ("B, x", "1"), ("B, x", "4")]


def test_zone_columns_cover_every_zone():
    assert sorted(cov.ZONE_COLUMNS) == sorted(f"zone_{z.lower()}" for z in ZONES)
