"""Column functions: slugs, display names, zones, timestamp parsing and calendar flags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.functions import display_name, in_lockdown, parse_trip_timestamp, station_slug, zone_of
from dockflow.functions.timeparse import hour_floor, ntz_lit


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("name,slug", [
    ("Abbey Orchard Street, Westminster", "abbey_orchard_street__westminster"),
    ("Wenlock Road , Hoxton", "wenlock_road___hoxton"),
    ("St. John's Road (North), Elephant & Castle", "st_johns_road_north__elephant__castle"),
    ("  Padded Place, Somewhere ", "padded_place__somewhere"),
    ("St. Mary", "st_mary"),
    ("St Mary", "st_mary"),
    ("Café Row, Östen", "café_row__östen"),
])
def test_station_slug(spark, name, slug):
    assert one(spark, station_slug("x"), name) == slug


def test_display_name(spark):
    assert one(spark, display_name("x"), "abbey_orchard_street__westminster") == "Abbey Orchard Street, Westminster"


@pytest.mark.parametrize("lat,lon,zone", [
    (51.51, -0.15, "Central"),
    (51.5013, -0.15, "Central"),
    (51.55, -0.10, "North"),
    (51.52, -0.20, "West"),
    (51.48, -0.15, "South_West"),
    (51.55, 0.00, "East"),
    (51.48, -0.05, "South_East"),
    (51.523811, -0.15, "Other"),
    (None, None, "Other"),
])
def test_zone_rules(spark, lat, lon, zone):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(zone_of("lat", "lon").alias("z")).first()["z"] == zone


@pytest.mark.parametrize("text,expected", [
    ("04/01/2015 00:01", dt.datetime(2015, 1, 4, 0, 1)),
    ("13/01/2015 08:30", dt.datetime(2015, 1, 13, 8, 30)),
    ("24/06/2021 06:41:07", dt.datetime(2021, 6, 24, 6, 41, 7)),
    ("2022-04-12 08:44", dt.datetime(2022, 4, 12, 8, 44)),
    ("31/02/2021 10:00", None),
    ("junk", None),
    ("", None),
    (None, None),
])
def test_parse_trip_timestamp(spark, text, expected):
    assert one(spark, parse_trip_timestamp("x"), text) == expected


def test_parsed_type_has_no_zone(spark):
    df = spark.createDataFrame([("2022-04-12 08:44",)], "x string").select(parse_trip_timestamp("x").alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"
    floored = df.select(hour_floor("t").alias("h"))
    assert floored.schema["h"].dataType.typeName() == "timestamp_ntz"
    assert floored.first()["h"] == dt.datetime(2022, 4, 12, 8, 0)


def test_ntz_literal(spark):
    v = spark.range(1).select(ntz_lit(dt.datetime(2021, 3, 28, 1, 30)).alias("t"))
    assert v.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert v.first()["t"] == dt.datetime(2021, 3, 28, 1, 30)


@pytest.mark.parametrize("day,flag", [
    (dt.date(2020, 3, 24), False), (dt.date(2020, 3, 25), True),
    (dt.date(2020, 5, 28), True), (dt.date(2020, 5, 29), False),
])
def test_lockdown_excludes_first_day(spark, day, flag):
    assert one(spark, in_lockdown(F.col("x")), day, "x date") is flag
