"""OD counts and net flow on small hand-built trips."""

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators.flow import ambiguous_station_names, net_flow, station_totals, top_stations
from dockflow.operators.od import od_hourly, scan_time_range

T = dt.datetime
TRIP_SCHEMA = "start_ts timestamp_ntz, origin string, dest string, duration_s double"


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_arrivals_count_in_start_hour(spark):
    df = trips(spark, [
        (T(2021, 5, 1, 8, 5), "A", "B", 600.0),
        (T(2021, 5, 1, 8, 50), "A", "B", 1200.0),  # ends 09:10, still counted at 08:00
        (T(2021, 5, 1, 8, 30), "B", "A", 300.0),
        (T(2021, 5, 1, 10, 0), "A", "A", 60.0),
    ])
    flow = {(r.station, r.start_hour.hour): r.net for r in net_flow(od_hourly(df)).collect()}
    assert flow == {("a", 8): -1, ("b", 8): 1, ("a", 10): 0}


def test_counts_are_64_bit_and_skip_null_durations(spark):
    rows = [(T(2021, 5, 1, 9, 0), "A", "B", 60.0)] * 200 + [(T(2021, 5, 1, 9, 1), "A", "B", None)]
    od = od_hourly(trips(spark, rows)).collect()
    assert len(od) == 1 and od[0].trips == 200
    assert od_hourly(trips(spark, rows)).schema["trips"].dataType.typeName() == "long"


def test_null_station_rows_are_left_out(spark):
    df = trips(spark, [(T(2021, 5, 1, 9, 0), "A", None, 60.0), (T(2021, 5, 1, 9, 0), None, "B", 60.0)])
    assert od_hourly(df).count() == 0


def test_shared_slug_drops_both_names_per_side(spark):
    df = trips(spark, [
        (T(2021, 5, 1, 9, 0), "St. Mary", "Z", 60.0),
        (T(2021, 5, 1, 9, 0), "St Mary", "Z", 60.0),
        (T(2021, 5, 1, 9, 0), "Y", "St Mary", 60.0),
    ])
    od = od_hourly(df)
    flow = {(r.station): (r.departures, r.arrivals) for r in net_flow(od).collect()}
    assert flow["st_mary"] == (0, 1)  # dropped as an origin only
    amb = ambiguous_station_names(od).collect()
    assert sorted((r.side, r.raw_name, r.names) for r in amb) == [("origin", "St Mary", 2), ("origin", "St. Mary", 2)]
    merged = {r.station: r.departures for r in net_flow(od, on_collision="merge").collect()}
    assert merged["st_mary"] == 2


def test_net_sums_to_zero_each_hour(spark):
    rows = [(T(2021, 5, 1, h, m), o, d, 60.0) for h in range(3) for m in range(0, 60, 7)
            for o, d in (("A", "B"), ("B", "C"), ("C", "A"))]
    sums = net_flow(od_hourly(trips(spark, rows))).groupBy("start_hour").agg(F.sum("net").alias("s")).collect()
    assert all(r.s == 0 for r in sums)


def test_top_stations_ties_go_to_smaller_slug(spark):
    totals = spark.createDataFrame([("b", 5, 0), ("a", 5, 1), ("c", 1, 9)], "station string, departures long, arrivals long")
    totals = totals.withColumn("total", F.col("departures") + F.col("arrivals"))
    top = {(r.measure, r.rank): r.station for r in top_stations(totals, 2).collect()}
    assert top[("departures", 1)] == "a" and top[("departures", 2)] == "b"
    assert top[("total", 1)] == "c"
    assert station_totals(spark.createDataFrame(
        [("a", T(2021, 1, 1), 1, 2, 1)], "station string, start_hour timestamp_ntz, departures long, arrivals long, net long")
    ).first().total == 3


def test_scan_keeps_only_midnight_of_last_day(spark):
    od = spark.createDataFrame([(T(2023, 1, 1, 0, 0), "A", "B", 1), (T(2023, 1, 1, 1, 0), "A", "B", 1),
                                (T(2022, 12, 31, 23, 0), "A", "B", 1)],
                               "start_hour timestamp_ntz, origin string, dest string, trips long")
    kept = sorted(r.start_hour for r in scan_time_range(od, "2022-12-31", "2023-01-01").collect())
    assert kept == [T(2022, 12, 31, 23, 0), T(2023, 1, 1, 0, 0)]


def test_trips_are_shuffled_once_to_count_them_by_hour(spark):
    """The hourly table is stored by time, so trips are dealt by time before they are counted, not again after."""
    one = trips(spark, [(T(2021, 5, 1, 9, m), "A", "B", 60.0) for m in range(9)])
    od = od_hourly(one, by_time=True)
    text = od._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange ") == 1 and "Exchange rangepartitioning" in text
    assert [r.trips for r in od.collect()] == [9]


def test_slugs_are_made_once_for_each_name(spark):
    """Slugs cost more than all else in net flow, and there are far fewer names than OD rows."""
    rows = [(T(2021, 5, 1, h, 0), "A", "B", 60.0) for h in range(20)]
    plan = net_flow(od_hourly(trips(spark, rows)))._jdf.queryExecution().optimizedPlan().toString()
    made = [line for line in plan.splitlines() if "translate(" in line]
    assert len(made) == 1 and "Aggregate [side" in made[0]
