"""Stored responses of the weather, sun-time and bank-holiday web feeds.

Each response is one row with the JSON body in ``payload``; the parsers
below turn bodies into rows with ``from_json`` and ``arrays_zip``, entirely
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.timeparse import parse_feed_minute

# Hourly measures of the weather feed, and the names used downstream.
WEATHER_FIELDS = (
    ("temperature_2m", "temperature"),
    ("rain", "rainfall"),
    ("snowfall", "snowfall"),
    ("cloudcover", "cloudcover"),
    ("windspeed_10m", "wind_speed"),
    ("winddirection_10m", "wind_direction"),
)
WEATHER_COLUMNS = tuple(name for _, name in WEATHER_FIELDS)

HOURLY_SCHEMA = T.StructType([T.StructField("hourly", T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(src, T.ArrayType(T.DoubleType())) for src, _ in WEATHER_FIELDS]))])

DAILY_SUN_SCHEMA = T.StructType([T.StructField("daily", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("sunrise", T.ArrayType(T.StringType())),
    T.StructField("sunset", T.ArrayType(T.StringType())),
]))])

HOLIDAY_EVENT = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("bunting", T.BooleanType()),
])


def _holiday_schema(division: str) -> T.StructType:
    return T.StructType([T.StructField(division, T.StructType([
        T.StructField("division", T.StringType()),
        T.StructField("events", T.ArrayType(HOLIDAY_EVENT)),
    ]))])


def parse_hourly_weather(responses: DataFrame) -> DataFrame:
    """One row per hour and response: ``ts`` and the six measures (nulls kept)."""
    body = F.from_json("payload", HOURLY_SCHEMA)
    zipped = F.arrays_zip(*[body["hourly"][src].alias(src) for src in ("time",) + tuple(s for s, _ in WEATHER_FIELDS)])
    rows = (responses.where(F.col("feed") == "hourly_weather")
            .select(F.inline(zipped)))
    return rows.select(parse_feed_minute("time").alias("ts"),
                       *[F.col(src).alias(name) for src, name in WEATHER_FIELDS]).where(F.col("ts").isNotNull())


def parse_sun_times(responses: DataFrame) -> DataFrame:
    """One row per day and response: ``date`` (taken from sunrise), ``sunrise``, ``sunset``."""
    body = F.from_json("payload", DAILY_SUN_SCHEMA)
    zipped = F.arrays_zip(body["daily"]["time"].alias("time"), body["daily"]["sunrise"].alias("sunrise"),
                          body["daily"]["sunset"].alias("sunset"))
    rows = responses.where(F.col("feed") == "daily_sun").select(F.inline(zipped))
    out = rows.select(parse_feed_minute("sunrise").alias("sunrise"), parse_feed_minute("sunset").alias("sunset"))
    return out.select(F.to_date("sunrise").alias("date"), "sunrise", "sunset").where(F.col("date").isNotNull())


def parse_holiday_feed(responses: DataFrame, division: str = "england-and-wales") -> DataFrame:
    """(title, date) of one division's bank holidays; notes and bunting are dropped."""
    body = F.from_json("payload", _holiday_schema(division))
    events = (responses.where(F.col("feed") == "bank_holidays")
              .select(F.inline(body[division]["events"])))
    return events.select("title", F.try_to_date("date", "yyyy-MM-dd").alias("date"))
