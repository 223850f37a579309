"""Lasting station ids, and what they show about bikes and rides across renumberings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def link_station_identities(trips: DataFrame, places: DataFrame) -> DataFrame:
    """One lasting id for every station number that trips use.

    ``places`` has terminal, place_id and place_name of each station in the live feed. A trip's number is
    either a terminal, or the last part of a place id (the numbers used before terminals). Numbers of neither kind
    stay as they are, without a name. trip_names lists every name that trips give with a number.
    """
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("origin_id").alias("trip_station_id"), F.col("origin").alias("name")),
        F.struct(F.col("dest_id").alias("trip_station_id"), F.col("dest").alias("name")))))
    numbers = (ends.where("trip_station_id is not null").groupBy("trip_station_id")
               .agg(F.sort_array(F.collect_set("name")).alias("trip_names")))
    place = F.struct("terminal", "place_name")
    by_terminal = places.select(F.col("terminal").alias("trip_station_id"), place.alias("same"))
    by_place = (places.where(F.contains("place_id", F.lit("_"))).groupBy(F.substring_index("place_id", "_", -1).alias("trip_station_id"))
                .agg(F.min_by(place, "terminal").alias("older")))
    match = F.coalesce("same", "older")
    return (numbers.join(by_terminal, "trip_station_id", "left").join(by_place, "trip_station_id", "left")
            .select("trip_station_id", F.coalesce(match["terminal"], "trip_station_id").alias("station_id"),
                    match["place_name"].alias("station_name"), "trip_names"))


def with_lasting_ids(trips: DataFrame, identities: DataFrame) -> DataFrame:
    """Add origin_station and dest_station, the lasting ids of a trip's ends; null where the number is."""
    for number, name in (("origin_id", "origin_station"), ("dest_id", "dest_station")):
        ids = identities.select(F.col("trip_station_id").alias(number), F.col("station_id").alias(name))
        # One row per station number.
        trips = trips.join(F.broadcast(ids), number, "left")
    return trips


def bike_relocations(rentals: DataFrame) -> DataFrame:
    """Moves of bikes between rentals: a rental starts elsewhere than the bike's last one ended.

    ``rentals`` has one row per rental, with lasting station ids. A missing station at either end of the gap gives no row.
    """
    before = F.lag(F.struct("dest_station", "end_ts")).over(Window.partitionBy("bike_id").orderBy("start_ts", "rental_id"))
    return (rentals.where("bike_id is not null").withColumn("before", before)
            .where("before.dest_station <> origin_station")
            .select("rental_id", "bike_id", F.col("before.dest_station").alias("from_station"), F.col("origin_station").alias("to_station"),
                    F.col("before.end_ts").alias("left_ts"), F.col("start_ts").alias("found_ts")))


def trip_time_matrix(trips: DataFrame, longest_s: int = 3600) -> DataFrame:
    """Number and exact median duration of the rides under ``longest_s`` seconds between every pair of stations."""
    rides = trips.where(F.col("origin_station").isNotNull() & F.col("dest_station").isNotNull() & (F.col("duration_s") < longest_s))
    return rides.groupBy("origin_station", "dest_station").agg(F.count("*").alias("trips"), F.median("duration_s").alias("median_s"))
