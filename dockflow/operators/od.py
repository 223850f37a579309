"""Origin-destination counts from trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.timeparse import hour_floor, ntz_lit
from dockflow.operators.text_numbers import numbered_texts, to_numbers, to_texts
from dockflow.operators.transforms import drop_incomplete, exclude_stations, filter_duration

OD_COLUMNS = ("start_hour", "origin", "dest", "trips")


def od_hourly(trips: DataFrame, *within: str, by_time: bool = False) -> DataFrame:
    """Trips per start hour and station pair, and per value of the columns ``within``.

    Pairs with a null origin or destination are left out. ``trips`` counts
    the trips with a known duration, so a pair can have 0. Counts are 64-bit.
    Few trips share their hour and pair, so counting before the shuffle would
    hold nearly all of a task's trips in memory for little gain: trips are
    dealt first, and counted where they arrive. ``by_time`` deals neighbouring
    hours together, for tables stored by time; that reads ``trips`` twice.
    """
    keys = ("start_hour", "origin", "dest")
    rides = (trips.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
             .select(*within, hour_floor("start_ts").alias("start_hour"), "origin", "dest", F.col("duration_s").isNotNull().alias("timed")))
    dealt = rides.repartitionByRange(*keys) if by_time else rides.repartition(*keys)
    return dealt.groupBy(*within, *keys).agg(F.count_if("timed").alias("trips"))


def od_hourly_by_time(trips: DataFrame) -> DataFrame:
    """:func:`od_hourly` for tables stored by time. Trips are shuffled with numbers for their station names."""
    names = numbered_texts(trips, "origin", "dest")
    counts = od_hourly(to_numbers(trips, names, "origin", "dest"), by_time=True)
    return to_texts(counts, names, "origin", "dest").select(*OD_COLUMNS)


def ordinary_summer_trips(trips: DataFrame, workshops: tuple[str, ...], max_s: float = 3600.0) -> DataFrame:
    """Complete trips of any summer (21 June to 23 September) under ``max_s`` seconds that don't end at a workshop."""
    day = F.month("start_ts") * 100 + F.dayofmonth("start_ts")
    rides = filter_duration(drop_incomplete(trips, ["rental_id", "duration_s", "origin", "dest"]), max_s)
    return exclude_stations(rides.where(day.between(621, 923)), workshops)


def od_by_timestamp(trips: DataFrame) -> DataFrame:
    """Trips per exact start timestamp and station pair, without hourly buckets."""
    return (trips.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy("start_ts", "origin", "dest")
            .agg(F.count("duration_s").alias("trips")))


def scan_time_range(od: DataFrame, min_date: dt.date | str, max_date: dt.date | str,
                    ts_col: str = "start_hour") -> DataFrame:
    """Rows between two dates compared as midnight timestamps, both ends inclusive.

    Of the last day only its midnight hour is kept, as a warehouse ``BETWEEN``
    on dates does. The filter is a plain range on the scan column, so it is
    pushed to a Parquet reader and prunes month partitions.
    """
    lo = _midnight(min_date)
    hi = _midnight(max_date)
    return od.where(F.col(ts_col).between(ntz_lit(lo), ntz_lit(hi)))


def _midnight(d) -> dt.datetime:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if isinstance(d, dt.datetime):
        return d.replace(hour=0, minute=0, second=0, microsecond=0)
    return dt.datetime(d.year, d.month, d.day)


def hourly_od_norms(od: DataFrame) -> DataFrame:
    """Per hour: total trips, pairs with trips and the Frobenius norm of the OD matrix."""
    return od.groupBy("start_hour").agg(
        F.sum("trips").cast("bigint").alias("total"),
        F.count_if(F.col("trips") > 0).cast("bigint").alias("pairs"),
        F.sqrt(F.sum(F.col("trips").cast("double") * F.col("trips"))).alias("norm"),
    )
