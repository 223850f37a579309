"""Station-feed snapshots, latest status, zones and projections on made-up polls."""

import datetime as dt
import json

from dockflow.operators import stations as st
from dockflow.sources.polls import POLL_SCHEMA, batch_snapshots

T = dt.datetime


def place(terminal, name, lat, lon, **props):
    # Made-up feed entry in the live feed's shape.
    extra = [{"category": "Description", "key": k, "sourceSystemKey": "Dock", "value": v} for k, v in props.items()]
    return {"id": f"P_{terminal}", "url": "/x", "commonName": name, "placeType": "BikePoint", "lat": lat, "lon": lon,
            "additionalProperties": [{"category": "Description", "key": "TerminalName",
                                      "sourceSystemKey": "Dock", "value": terminal}] + extra}


def polls(spark):
    p1 = json.dumps([place("001", "Alpha Road, Here", 51.51, -0.15, NbBikes="3", NbEmptyDocks="7", NbDocks="12"),
                     place("002", "Beta Street", 51.48, -0.05, NbBikes="", NbEmptyDocks="4")])
    p2 = json.dumps([place("001", "Alpha Road, Here", 51.51, -0.15, NbBikes="0", NbEmptyDocks="10", NbEBikes="x")])
    cut = p2[:40]
    return spark.createDataFrame([
        (1, T(2022, 1, 1, 9, 5), T(2022, 1, 1, 9, 6), p1),
        (1, T(2022, 1, 1, 9, 5), T(2022, 1, 1, 9, 6), p1),
        (2, T(2022, 1, 1, 10, 5), T(2022, 1, 1, 13, 0), p2),
        (3, T(2022, 1, 1, 11, 5), T(2022, 1, 1, 11, 6), cut),
    ], POLL_SCHEMA)


def test_snapshot_rows(spark):
    rows = {(r.poll_id, r.station_id): r for r in batch_snapshots(polls(spark)).collect()}
    assert set(rows) == {(1, "001"), (1, "002"), (2, "001")}
    a = rows[(1, "001")]
    assert (a.num_bikes, a.num_empty_docks, a.num_docks, a.num_docks_reported) == (3, 7, 10, 12)
    b = rows[(1, "002")]
    assert b.num_bikes is None and b.num_docks is None and b.num_ebikes is None
    assert rows[(2, "001")].num_ebikes is None and rows[(2, "001")].captured_at == T(2022, 1, 1, 10, 5)


def test_latest_status_zone_and_occupancy(spark):
    snaps = batch_snapshots(polls(spark))
    status = {r.station_id: r for r in st.current_station_status(snaps).collect()}
    assert status["001"].num_bikes == 0 and status["001"].captured_at == T(2022, 1, 1, 10, 5)
    zones = {r.station_id: (r.zone, r.slug) for r in st.station_zones(snaps).collect()}
    assert zones == {"001": ("Central", "alpha_road__here"), "002": ("South_East", "beta_street")}
    occ = {(r.station_id, r.hour): (r.snapshots, r.empty_share) for r in st.dock_occupancy_profile(snaps).collect()}
    assert occ == {("001", 9): (1, 0.0), ("001", 10): (1, 1.0)}


def test_projection_is_clipped_to_capacity(spark):
    snaps = batch_snapshots(polls(spark))
    fc = spark.createDataFrame([("alpha_road__here", T(2022, 1, 1, 11, 0), 4.0),
                                ("alpha_road__here", T(2022, 1, 1, 12, 0), 8.0),
                                ("alpha_road__here", T(2022, 1, 1, 13, 0), -30.0)],
                               "station string, ts timestamp_ntz, forecast double")
    out = {r.h: r for r in st.projected_availability(st.current_station_status(snaps), st.station_zones(snaps),
                                                     fc, 4).collect()}
    assert [out[h].projected for h in (1, 2, 3, 4)] == [4.0, 12.0, -18.0, -18.0]
    assert [out[h].clipped for h in (1, 2, 3, 4)] == [4.0, 10.0, 0.0, 0.0]


def test_capacity_trend(spark):
    snaps = batch_snapshots(polls(spark))
    rows = {r.station_id: r for r in st.station_capacity_trend(snaps).collect()}
    assert rows["001"].snapshots == 2 and rows["001"].mean_bikes == 1.5
    assert rows["001"].mean_docks_reported == 12.0 and rows["001"].mean_unusable_docks == 2.0
