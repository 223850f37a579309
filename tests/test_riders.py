"""Advice for riders and the fleet: nearest stations, lasting ids, moved bikes, riding times and daily needs."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

from dockflow.operators import identities, stations
from dockflow.operators.forecast import bikes_docks_required
from dockflow.operators.nearest import availability_advice, nearest_other
from dockflow.sources.polls import latest_places


def km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_station_matches_brute_force(spark):
    """Made-up stations: a dense town, far ones, others across the date line and at a pole, shared places and unknown ones."""
    draw = random.Random(3)
    places = [(51.5 + draw.gauss(0, 0.02), -0.1 + draw.gauss(0, 0.03)) for _ in range(60)]
    places += [places[0], places[1], places[1], (0.0, 179.999), (0.0, -179.999), (90.0, 10.0), (89.99, -170.0), (-45.0, 30.0), (None, 1.0)]
    rows = [(h, f"s{i:02d}", lat, lon) for h in range(3) for i, (lat, lon) in enumerate(places)]
    asks = [r for r in rows if draw.random() < 0.5 or r[2] is None] + [(9, "alone", 1.0, 1.0)]
    answers = [r for r in rows if draw.random() < 0.2 and r[0] < 2] + [(2, "s64", 0.0, -179.999), (9, "alone", 1.0, 1.0)]
    columns = "hour int, station_id string, lat double, lon double"
    found = nearest_other(spark.createDataFrame(asks, columns), spark.createDataFrame(answers, columns), "hour")
    want = {}
    for hour, station, *at in asks:
        options = [(round(km(at, o[2:]), 6), o[1]) for o in answers if None not in at and o[2] is not None and o[0] == hour and o[1] != station]
        if options:
            want[hour, station] = min(options)
    assert {(r.hour, r.station_id): (round(r.km, 6), r.nearest_id) for r in found.collect()} == want


def test_advice_for_empty_and_full_stations(spark):
    projections = spark.createDataFrame([("a", 1, 0.9), ("b", 1, 3.2), ("c", 1, 5.0), ("d", 1, 0.0), ("a", 2, 0.0)], "station_id string, ts int, clipped double")
    status = spark.createDataFrame([("a", 4, 0.0, 0.0), ("b", 3, 0.0, 0.2), ("c", None, 0.0, 0.1), ("d", 6, None, 0.0)], "station_id string, num_docks int, lat double, lon double")
    found = {(r.station_id, r.ts): tuple(r)[2:] for r in availability_advice(projections, status).collect()}
    near = lambda degrees: 6371 * math.radians(degrees)
    assert found["a", 1][:3] == (0, 4, "c") and math.isclose(found["a", 1][3], near(0.1)) and found["a", 1][4:] == (None, None)
    assert found["b", 1][:4] == (3, 0, None, None) and found["b", 1][4] == "a" and math.isclose(found["b", 1][5], near(0.2))
    assert found["c", 1] == (5, None) + (None,) * 4 and found["d", 1] == (0, 6) + (None,) * 4 and found["a", 2] == (0, 4) + (None,) * 4


def place(number, terminal, name):
    properties = [{"category": "Description", "key": "TerminalName", "value": terminal}] if terminal else []
    return {"id": f"BikePoints_{number}", "commonName": name, "lat": 1.0, "lon": 2.0, "additionalProperties": properties}


def test_renumbered_and_renamed_stations_keep_one_id(spark):
    """Made-up feed and trips: Mill Lane had number 7 and was Mill Road; number 9 is a workshop."""
    at = lambda hour: dt.datetime(2022, 3, 1, hour)
    snapshots = [(1, at(1), [place(7, "0070", "Mill Road"), place(8, "0080", "Quay"), place(3, None, "Lost")]), (2, at(2), [place(7, "0070", "Mill Lane")]),
                 (3, at(0), [place(7, "0070", "Mill")]), (4, at(1), [place(8, "0010", "Old Quay")])]
    polls = spark.createDataFrame([(i, t, t, json.dumps(p)) for i, t, p in snapshots] + [(5, at(9), at(9), '[{"id"')],
                                  "poll_id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, payload string")
    columns = "rental_id long, bike_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, origin_id string, origin string, dest_id string, dest string, duration_s double"
    trips = spark.createDataFrame([
        (1, 5, at(1), at(2), "7", "Mill Road", "8", "Quay", 60.0), (2, 5, at(3), at(4), "0080", "Quay", "0070", "Mill Lane", 90.0),
        (3, 5, at(5), None, "7", "Mill Road ", "9", "Workshop", 30.0), (4, 5, at(7), at(8), "0070", "Mill Lane", None, None, 4000.0),
        (5, 5, at(9), at(10), "8", None, "8", "Quay", 50.0), (6, None, at(9), at(10), "7", None, "8", "Quay", 100.0), (7, 6, at(9), at(10), "70", None, "8", "Quay", 3600.0),
    ], columns)
    ids = identities.link_station_identities(trips, latest_places(polls))
    assert {tuple(r)[:3] + (tuple(r.trip_names),) for r in ids.collect()} == {
        ("7", "0070", "Mill Lane", ("Mill Road", "Mill Road ")), ("0070", "0070", "Mill Lane", ("Mill Lane",)), ("8", "0010", "Old Quay", ("Quay",)),
        ("0080", "0080", "Quay", ("Quay",)), ("9", "9", None, ("Workshop",)), ("70", "70", None, ())}
    lasting = identities.with_lasting_ids(trips, ids)
    assert [tuple(r) for r in identities.bike_relocations(lasting).sort("rental_id").collect()] == [
        (2, 5, "0010", "0080", at(2), at(3)), (4, 5, "9", "0070", None, at(7))]
    times = {(r.origin_station, r.dest_station): (r.trips, r.median_s) for r in identities.trip_time_matrix(lasting).collect()}
    assert times == {("0070", "0010"): (2, 80.0), ("0080", "0070"): (1, 90.0), ("0070", "9"): (1, 30.0), ("0010", "0010"): (1, 50.0)}


def test_riding_times_are_exact_medians(spark):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), draw.choice("ab"), draw.choice([None, 0.0, draw.random() * 5000])) for _ in range(500)]
    want = {}
    for a, b, seconds in rows:
        if seconds is not None and seconds < 3600:
            want.setdefault((a, b), []).append(seconds)
    found = identities.trip_time_matrix(spark.createDataFrame(rows, "origin_station string, dest_station string, duration_s double"))
    assert {(r[0], r[1]): (r.trips, r.median_s) for r in found.collect()} == {k: (len(v), statistics.median(v)) for k, v in want.items()}


def test_daily_needs_follow_the_running_total(spark):
    start = dt.datetime(2022, 1, 1, 22)
    flows = [-1.5, -1.0, 2.0, 1.0, -4.0, 0.5]
    rows = [("a", start + dt.timedelta(hours=i), x) for i, x in enumerate(flows)]
    found = bikes_docks_required(spark.createDataFrame(rows[::-1], "station string, ts timestamp_ntz, forecast double")).sort("date").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 2.5, 0.0, -2.5), (4, 1.0, 3.0, -0.5)]


def test_spells_without_bikes_or_docks(spark):
    """Made-up log: a copy, a corrected reading, a missing count, and a spell that is still open."""
    at = lambda minute: dt.datetime(2022, 7, 1, 8, minute)
    log = [(1, at(0), "a", 0, 5), (1, at(0), "a", 0, 5), (2, at(10), "a", None, 0), (3, at(20), "a", 0, 3), (4, at(30), "a", 4, 3), (5, at(30), "a", 2, 0),
           (6, at(45), "a", 0, 0), (7, at(0), "b", 1, 1)]
    found = stations.station_outages(spark.createDataFrame(log[::-1], "reading_id long, logged_at timestamp_ntz, station_id string, num_bikes int, num_empty_docks int"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        ("a", "empty", at(0), at(30), 2, 30.0), ("a", "empty", at(45), None, 1, None), ("a", "full", at(10), at(20), 1, 10.0), ("a", "full", at(30), None, 2, None)], key=str)
