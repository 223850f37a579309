"""Snapshots of the live station feed.

Each poll row carries one snapshot: a JSON array of places, each with a
list of ``{key, value}`` properties. Parsing is ``from_json`` plus array
lookups, so it runs the same way in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

PROPERTY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("sourceSystemKey", T.StringType()),
    T.StructField("value", T.StringType()),
])
PLACE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("placeType", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("additionalProperties", T.ArrayType(PROPERTY)),
])

# Property keys lifted into columns, and their output names.
COUNT_PROPERTIES = (
    ("NbBikes", "num_bikes"),
    ("NbEmptyDocks", "num_empty_docks"),
    ("NbDocks", "num_docks_reported"),
    ("NbStandardBikes", "num_standard_bikes"),
    ("NbEBikes", "num_ebikes"),
)
ID_PROPERTY = "TerminalName"

SNAPSHOT_COLUMNS = ("poll_id", "captured_at", "station_id", "station_name", "lat", "lon", "num_bikes",
                    "num_empty_docks", "num_docks", "num_docks_reported", "num_standard_bikes", "num_ebikes")


def valid_payload() -> Column:
    """True when the payload is a complete JSON array."""
    return F.json_array_length("payload").isNotNull()


def _prop(key: str) -> Column:
    hit = F.filter(F.col("place.additionalProperties"), lambda p: p["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(1))["value"]


def snapshot_rows(polls: DataFrame) -> DataFrame:
    """One row per place of every valid snapshot; invalid payloads yield nothing.

    Counts are integers or null (missing key, empty or non-integer text);
    ``num_docks`` is bikes plus empty docks, as the reported total can
    disagree with them. Every row of a snapshot carries its capture time.
    """
    places = F.from_json("payload", T.ArrayType(PLACE))
    exploded = (polls.where(valid_payload())
                .select("poll_id", F.col("fetched_at").alias("captured_at"), F.explode(places).alias("place")))
    counts = {name: _prop(key).try_cast("int") for key, name in COUNT_PROPERTIES}
    return exploded.select(
        "poll_id", "captured_at",
        _prop(ID_PROPERTY).alias("station_id"),
        F.col("place.commonName").alias("station_name"),
        F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon"),
        counts["num_bikes"].alias("num_bikes"),
        counts["num_empty_docks"].alias("num_empty_docks"),
        (counts["num_bikes"] + counts["num_empty_docks"]).alias("num_docks"),
        counts["num_docks_reported"].alias("num_docks_reported"),
        counts["num_standard_bikes"].alias("num_standard_bikes"),
        counts["num_ebikes"].alias("num_ebikes"),
    )


def invalid_polls(polls: DataFrame) -> DataFrame:
    return polls.where(~valid_payload())


def batch_snapshots(polls: DataFrame) -> DataFrame:
    """Snapshot rows of a batch read: copies of a poll (same poll_id) count once."""
    return snapshot_rows(polls.dropDuplicates(["poll_id"]))


def latest_places(polls: DataFrame) -> DataFrame:
    """Terminal, place_id and place_name of every station that has a terminal, from the latest snapshot that lists it."""
    places = (polls.where(valid_payload())
              .select("fetched_at", "poll_id", F.explode(F.from_json("payload", T.ArrayType(PLACE))).alias("place"))
              .select("fetched_at", "poll_id", _prop(ID_PROPERTY).alias("terminal"), F.col("place.id").alias("place_id"), F.col("place.commonName").alias("place_name")))
    latest = F.max_by(F.struct("place_id", "place_name"), F.struct("fetched_at", "poll_id", "place_id", "place_name"))
    return places.where("terminal is not null").groupBy("terminal").agg(latest.alias("place")).select("terminal", "place.*")
