"""Harmonising the three extract layouts, quarantine and quality rules."""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrameWriter

from dockflow.operators.profile import exact_quantiles, trip_quality_report
from dockflow.sources.store import write_table
from dockflow.sources.trips import RAW_COLUMNS, RAW_SCHEMA, harmonize_trips, listed_rows, split_quarantine


def raw(spark, rows):
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Made-up extract rows, one per layout plus broken ones.
ROWS = [
    {"source_file": "usage-stats/1A.csv", "rental_id": "11", "duration": "300", "bike_id": "7",
     "start_date": "04/01/2021 08:00", "end_date": "04/01/2021 08:05", "startstation_id": "1",
     "startstation_name": "Alpha Road, Here", "endstation_id": "2", "endstation_name": "Beta Street, There"},
    {"source_file": "usage-stats/2B.csv", "rental_id": "12", "duration_seconds": "", "bike_id": "x",
     "start_date": "06/09/2021 10:00:30", "end_date": None, "start_station_id": "3",
     "start_station_name": " Gamma Way ", "end_station_id": None, "end_station_name": None},
    {"source_file": "usage-stats/3C.csv", "number": "13", "total_duration_ms": "845123", "bike_number": "99",
     "start_date": "2022-02-01 07:15", "end_date": "2022-02-01 07:29", "start_station_number": "006153",
     "start_station": "Alpha Road, Here", "end_station_number": "006154", "end_station": "Delta Yard",
     "bike_model": "EBIKE", "total_duration": "14m 5s"},
    {"source_file": "usage-stats/3C.csv", "number": "14", "total_duration_ms": "1000",
     "start_date": "not a time", "start_station": "Alpha Road, Here", "end_station": "Delta Yard"},
]


def test_three_layouts_map_to_one_schema(spark):
    trips = {r.rental_id: r for r in harmonize_trips(raw(spark, ROWS)).collect()}
    assert trips[11].duration_s == 300.0 and trips[11].start_ts == dt.datetime(2021, 1, 4, 8, 0)
    assert trips[11].origin == "Alpha Road, Here" and trips[11].dest_id == "2"
    assert trips[12].duration_s is None and trips[12].bike_id is None
    assert trips[12].start_ts == dt.datetime(2021, 9, 6, 10, 0, 30) and trips[12].origin == " Gamma Way "
    assert trips[13].duration_s == 845.123 and trips[13].bike_id == 99 and trips[13].origin_id == "006153"
    assert trips[14].start_ts is None


def test_quarantine_and_manifest(spark):
    manifest = spark.createDataFrame([("  usage-stats/1A.csv ", ), ("usage-stats/3C.CSV",), ("usage-stats/",),
                                      ("usage-stats/3C.csv",)], "entry string")
    listed = harmonize_trips(listed_rows(raw(spark, ROWS), manifest))
    good, bad = split_quarantine(listed)
    assert sorted(r.rental_id for r in good.collect()) == [11, 13]
    assert [r.rental_id for r in bad.collect()] == [14]


def test_quality_rules(spark):
    base = dict(ROWS[0])
    late = dict(base, source_file="usage-stats/9Z.csv")
    long = dict(base, rental_id="21", duration="3600")
    short = dict(base, rental_id="22", duration="3599")
    rows = [base, base, late, long, short]
    report = {(r.source_file, r.rule): r.rows for r in trip_quality_report(harmonize_trips(raw(spark, rows))).collect()}
    assert report[("usage-stats/1A.csv", "duplicate_row")] == 1
    assert report[("usage-stats/9Z.csv", "repeated_rental")] == 1
    assert report[("usage-stats/1A.csv", "long_duration")] == 1
    assert ("usage-stats/1A.csv", "repeated_rental") not in report


def test_quality_report_holds_no_rows_before_they_are_dealt(spark):
    """Nearly all rows differ, so counting equal ones before the shuffle would fill a task's memory; one shuffle and one sort do."""
    lost = {k: v for k, v in ROWS[0].items() if k != "rental_id"}
    rows = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in (lost, lost, lost, dict(lost, duration="301"))], RAW_SCHEMA)
    report = trip_quality_report(harmonize_trips(rows))
    assert {(r.rule, r.rows) for r in report.collect()} == {("duplicate_row", 2)}
    text = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in text and text.count("Aggregate") == 1 and text.count("RepartitionByExpression") == 1
    assert report._jdf.queryExecution().sparkPlan().toString().count("Window") == 1


def test_exact_quantiles_match_numpy(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(0, 50, 997)] + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", (0.25, 0.5, 0.75))
    arr = np.array([v for v in values if v is not None])
    for p in (0.25, 0.5, 0.75):
        assert abs(got[p] - np.quantile(arr, p)) < 1e-9


def test_exact_quantiles_of_repeated_values(spark):
    values = [5.0] * 900 + [1.0] * 50 + [9.0, 11.0, 12.0] * 20
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    got = exact_quantiles(df, "v", (0.0, 0.05, 0.5, 0.951, 1.0))
    for p, q in got.items():
        assert abs(q - np.quantile(values, p)) < 1e-9


def test_partitioned_writes_need_no_sort(spark, scratch_dir, monkeypatch):
    """Tasks keep a file open for each month instead of holding and sorting all their rows."""
    name, seen, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def watched(writer, path, **options):
        seen.append(int(spark.conf.get(name)))
        parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(name)
    write_table(spark.range(100).selectExpr("id", "id % 70 as month"), scratch_dir + "/t", partition_by="month")
    assert seen[0] > 12 and spark.conf.get(name) == before
    assert spark.read.parquet(scratch_dir + "/t").groupBy("month").count().count() == 70
