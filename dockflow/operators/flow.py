"""Net flow per station and the summaries built on it.

Net flow is arrivals minus departures, with arrivals counted in the trip's
start hour, so it sums to zero across stations in every hour unless a
station was dropped. Stations are keyed by the slug of their name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.text import station_slug
from dockflow.operators.demand import every_hour

FLOW_COLUMNS = ("station", "start_hour", "departures", "arrivals", "net")


def _sides(od: DataFrame) -> DataFrame:
    """Both legs of every OD row: (side, raw_name, start_hour, trips)."""
    legs = F.array(
        F.struct(F.lit("origin").alias("side"), F.col("origin").alias("raw_name"),
                 F.col("start_hour"), F.col("trips")),
        F.struct(F.lit("dest").alias("side"), F.col("dest").alias("raw_name"),
                 F.col("start_hour"), F.col("trips")),
    )
    return od.select(F.inline(legs)).where(F.col("raw_name").isNotNull())


def station_names(od: DataFrame) -> DataFrame:
    """(side, raw_name, station): every raw name once for each side, with its slug."""
    return _sides(od).select("side", "raw_name").distinct().withColumn("station", station_slug("raw_name"))


def shared_slugs(od: DataFrame) -> DataFrame:
    """(side, station, names) for slugs reached by two or more raw names on that side."""
    return station_names(od).groupBy("side", "station").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") >= 2)


def ambiguous_station_names(od: DataFrame) -> DataFrame:
    """Raw names whose slug is shared with another raw name on the same side."""
    per_name = (_sides(od).groupBy("side", "raw_name").agg(F.sum("trips").cast("bigint").alias("trips"))
                .withColumn("station", station_slug("raw_name")))
    shared = shared_slugs(od)
    return (per_name.join(F.broadcast(shared), ["side", "station"])
            .select("side", "raw_name", F.col("station").alias("slug"),
                    F.col("names").cast("bigint").alias("names"), "trips"))


def net_flow(od: DataFrame, on_collision: str = "drop") -> DataFrame:
    """Hourly departures, arrivals and net flow per station slug.

    ``on_collision="drop"`` removes, side by side, every slug reached by two
    or more distinct raw names; ``"merge"`` keeps them and adds their counts.
    Slugs are made once for each station name, not for each OD row; that list
    has one row per name and side, so it is broadcast.
    """
    names = station_names(od)
    if on_collision == "drop":
        names = (names.groupBy("side", "station").agg(F.min("raw_name").alias("raw_name"), F.count(F.lit(1)).alias("names"))
                 .where(F.col("names") == 1))
    elif on_collision != "merge":
        raise ValueError("on_collision must be 'drop' or 'merge'")
    legs = _sides(od).join(F.broadcast(names.select("side", "raw_name", "station")), ["side", "raw_name"])
    is_dep = F.col("side") == "origin"
    out = (legs.groupBy("station", "start_hour")
           .agg(F.sum(F.when(is_dep, F.col("trips")).otherwise(0)).cast("bigint").alias("departures"),
                F.sum(F.when(~is_dep, F.col("trips")).otherwise(0)).cast("bigint").alias("arrivals")))
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_totals(flow: DataFrame) -> DataFrame:
    return (flow.groupBy("station")
            .agg(F.sum("departures").cast("bigint").alias("departures"),
                 F.sum("arrivals").cast("bigint").alias("arrivals"))
            .withColumn("total", F.col("departures") + F.col("arrivals")))


def top_stations(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest stations per measure; ties go to the smaller slug."""
    long = totals.select("station", F.expr(
        "stack(3, 'departures', departures, 'arrivals', arrivals, 'total', total) as (measure, value)"))
    w = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("station").asc())
    return (long.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("measure", F.col("rank").cast("int"), "station", F.col("value").cast("bigint")))


def monthly_station_flow(flow: DataFrame) -> DataFrame:
    month_start = F.trunc(F.to_date("start_hour"), "month")
    return (flow.groupBy("station", month_start.alias("month_start"))
            .agg(F.sum("departures").cast("bigint").alias("departures"),
                 F.sum("arrivals").cast("bigint").alias("arrivals"),
                 F.sum("net").cast("bigint").alias("net"))
            .select("station", "month_start", F.last_day("month_start").alias("month_end"),
                    "departures", "arrivals", "net"))


def monthly_mean_flow(flow: DataFrame) -> DataFrame:
    """Mean hourly flow per station and month; hours without a row count as 0.

    Every month of the whole flow's span gives a row for every station, and a
    partly covered month is divided by its covered hours.
    """
    hours = every_hour(flow, "start_hour").groupBy(F.trunc(F.to_date("start_hour"), "month").alias("month_start"))
    months = hours.agg(F.count("*").alias("hours")).agg(F.collect_list(F.struct("month_start", "hours")).alias("months"))
    grid = flow.select("station").distinct().join(months).select("station", F.inline("months"))
    sums = monthly_station_flow(flow).drop("month_end")
    mean = lambda c: (F.coalesce(F.col(c), F.lit(0)) / F.col("hours")).alias(f"mean_{c}")
    return grid.join(sums, ["station", "month_start"], "left").select(
        "station", "month_start", "hours", mean("departures"), mean("arrivals"), mean("net"))


def station_universe(od: DataFrame) -> DataFrame:
    """Distinct raw station names with the sides they appear on."""
    s = _sides(od)
    return (s.groupBy(F.col("raw_name").alias("station"))
            .agg(F.max(F.col("side") == "origin").alias("as_origin"),
                 F.max(F.col("side") == "dest").alias("as_dest")))


def destination_only_stations(od: DataFrame) -> DataFrame:
    """Raw destination names that never start a trip, with trips arriving there."""
    origins = od.select(F.col("origin").alias("station")).where(F.col("station").isNotNull()).distinct()
    return (od.where(F.col("dest").isNotNull())
            .groupBy(F.col("dest").alias("station")).agg(F.sum("trips").cast("bigint").alias("trips_in"))
            .join(origins, "station", "left_anti"))
