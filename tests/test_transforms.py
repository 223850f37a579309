"""Row-level transforms and the calendar CSV reader."""

import datetime as dt
import os

import pytest

from dockflow.operators import covariates as cov
from dockflow.operators import transforms as tr
from dockflow.sources.calendars import read_calendar_csv

T = dt.datetime


def test_clean_od_and_headers(spark):
    df = spark.createDataFrame([("2021-05-01 08:00:00", "A", "B", "3")],
                               "_StartDate string, _StartStationName string, _EndStationName string, _Nooftrips string")
    row = tr.clean_od(df).first()
    assert row.start_hour == T(2021, 5, 1, 8) and row.trips == 3
    assert tr.normalize_headers(spark.createDataFrame([(1,)], "`Start Station_Id` int")).columns == ["StartStationId"]


def test_filters(spark):
    trips = spark.createDataFrame([(T(2021, 6, 1), "A", "W", 3599.0), (T(2021, 9, 1), "A", "B", 3600.0),
                                   (T(2021, 6, 2), None, "B", None)],
                                  "start_ts timestamp_ntz, origin string, dest string, duration_s double")
    assert tr.filter_duration(trips).count() == 1
    assert tr.drop_incomplete(trips).count() == 2
    assert tr.exclude_stations(trips, ["W"]).count() == 2
    assert tr.filter_season(trips, "2021-06-01", "2021-09-01").count() == 2


def test_min_rows_mode_and_split(spark):
    df = spark.createDataFrame([("a", T(2021, 1, 1, h), h % 2) for h in range(12)] + [("b", T(2021, 1, 1), 5)],
                               "station string, ts timestamp_ntz, net long")
    assert {r.station for r in tr.require_min_rows(df, 10).collect()} == {"a"}
    modes = tr.collapse_mode(spark.createDataFrame([(1, 2), (1, 3), (1, 3), (2, 7)], "ts int, v int")).collect()
    assert {r.ts: r.v for r in modes} == {1: 3, 2: 7}
    before, after = tr.split_before(df.where("station = 'a'"), T(2021, 1, 1, 6))
    assert before.count() == 6 and after.agg({"ts": "min"}).first()[0] == T(2021, 1, 1, 6)
    assert tr.append_series(before, after).count() == 12
    with pytest.raises(ValueError):
        tr.append_series(before, after.where("ts > '2021-01-01 06:00:00'"))


def test_scaling_round_trips(spark):
    df = spark.createDataFrame([(T(2021, 1, 1, h), float(h), 2.0) for h in range(5)],
                               "ts timestamp_ntz, temperature double, rainfall double")
    stats = cov.collect_stats(cov.fit_minmax(df, ("temperature",)))
    back = tr.invert_minmax(cov.apply_minmax(df, stats), stats)
    assert sorted(r.temperature for r in back.collect()) == [0.0, 1.0, 2.0, 3.0, 4.0]
    ts = spark.createDataFrame([(dt.date(2021, 1, 2), 5)], "d date, h int").select(
        tr.compose_timestamp("d", "h").alias("t")).first().t
    assert ts == T(2021, 1, 2, 5)


def test_read_calendar_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "strikes.csv")
    with open(path, "w") as f:
        # Made-up sheet rows.
        f.write("strike_date,strike\n2021-01-18,Made-up walkout\n2021-02-05,Another made-up walkout\n")
    rows = read_calendar_csv(spark, path, "strike_days").collect()
    assert rows[0].strike_date == dt.date(2021, 1, 18) and len(rows) == 2
