"""Hourly covariates: weather, daylight, calendar flags and zone event counts.

The calendar inputs (holidays, events, school breaks, strikes, sun times)
have one row per day or per event, so their size is fixed by the calendar
span rather than by trip volume; they are broadcast onto the hourly rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.calendar import calendar_parts, in_lockdown, rail_line_open
from dockflow.functions.timeparse import ntz_lit
from dockflow.functions.zones import CITYWIDE_ZONE, ZONES
from dockflow.sources.calendars import clean_events, clean_holiday_sheet, dates_with_label
from dockflow.sources.feeds import WEATHER_COLUMNS, parse_holiday_feed, parse_hourly_weather, parse_sun_times

# Last hour whose weather enters the fitted scaling.
SCALING_FIT_END = dt.datetime(2022, 1, 1, 23, 0)
# Latest holiday date taken from the feed.
FEED_HOLIDAYS_UNTIL = dt.date(2023, 12, 31)

ZONE_COLUMNS = ("zone_central", "zone_north", "zone_west", "zone_south_west", "zone_south_east", "zone_east")
FLAG_COLUMNS = ("elisabeth_line", "lockdown", "strike", "school_holidays", "daytime")
CALENDAR_COLUMNS = ("year", "month", "day", "hour", "weekday")
COVARIATE_COLUMNS = FLAG_COLUMNS + ZONE_COLUMNS + ("event",) + WEATHER_COLUMNS + CALENDAR_COLUMNS

EVENT_COLUMNS = ("title", "start_date", "end_date", "location", "latitude", "longitude", "citywide", "zone")


def hourly_weather(responses: DataFrame) -> DataFrame:
    """One row per hour with six measures, sunrise, sunset and a daytime flag.

    An hour sent by several responses keeps the smallest value of each
    measure; hours whose date has no sun times are left out.
    """
    w = parse_hourly_weather(responses).groupBy("ts").agg(*[F.min(c).alias(c) for c in WEATHER_COLUMNS])
    sun = parse_sun_times(responses).groupBy("date").agg(F.min("sunrise").alias("sunrise"),
                                                         F.min("sunset").alias("sunset"))
    joined = w.join(F.broadcast(sun), F.to_date(w["ts"]) == sun["date"])
    daytime = (F.col("sunrise") <= F.col("ts")) & (F.col("ts") < F.col("sunset"))
    return joined.select("ts", *WEATHER_COLUMNS, "sunrise", "sunset", daytime.alias("daytime"))


def holiday_calendar(responses: DataFrame, sheet: DataFrame) -> DataFrame:
    """One holiday per date from the feed (preferred) and the older sheet."""
    feed = (parse_holiday_feed(responses).where(F.col("date") <= F.lit(FEED_HOLIDAYS_UNTIL))
            .select("date", "title", F.lit(0).alias("priority"), F.lit("feed").alias("source")))
    old = clean_holiday_sheet(sheet).select("date", "title", F.lit(1).alias("priority"),
                                            F.lit("sheet").alias("source"))
    best = F.min(F.struct("priority", "title", "source"))
    return (feed.unionByName(old).where(F.col("date").isNotNull())
            .groupBy("date").agg(best.alias("b"))
            .select("date", F.col("b.title").alias("title"), F.col("b.source").alias("source")))


def event_calendar(holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Holidays as one-day city-wide events, followed by cleaned city events."""
    as_events = holidays.select(
        "title", F.col("date").alias("start_date"), F.col("date").alias("end_date"),
        F.lit(None).cast("string").alias("location"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(True).alias("citywide"),
        F.lit(CITYWIDE_ZONE).alias("zone"))
    return as_events.unionByName(clean_events(events).select(*EVENT_COLUMNS))


def raw_covariates(weather: DataFrame, events: DataFrame, school: DataFrame, strikes: DataFrame) -> DataFrame:
    """One row per hour per event starting that day (or one with null event fields)."""
    hours = weather.withColumn("date", F.to_date("ts"))
    ev = events.select(
        F.col("start_date").alias("date"), F.col("title").alias("event_title"),
        F.col("start_date").alias("event_start_date"), F.col("end_date").alias("event_end_date"),
        F.col("location").alias("event_location"), F.col("latitude").alias("event_latitude"),
        F.col("longitude").alias("event_longitude"), F.col("zone").alias("event_zone"))
    school_d = dates_with_label(school, "break_date", "school_holidays")
    strike_d = dates_with_label(strikes, "strike_date", "strike")
    out = (hours.join(F.broadcast(ev), "date", "left")
           .join(F.broadcast(school_d), "date", "left")
           .join(F.broadcast(strike_d), "date", "left"))
    parts = calendar_parts("ts")
    return out.select(
        "ts", *WEATHER_COLUMNS, "date", *[parts[c].alias(c) for c in CALENDAR_COLUMNS], "daytime",
        "event_title", "event_start_date", "event_end_date", "event_location", "event_latitude",
        "event_longitude", "event_zone",
        rail_line_open("date").alias("elisabeth_line"), in_lockdown("date").alias("lockdown"),
        "school_holidays", "strike")


def event_counts_by_date(events: DataFrame) -> DataFrame:
    """Per start date: events per zone (city-wide ones count in every zone) and in all."""
    citywide = F.coalesce(F.col("citywide"), F.lit(False))
    aggs = [F.sum(F.when(citywide | (F.col("zone") == z), 1).otherwise(0)).cast("int").alias(col)
            for z in ZONES for col in ["zone_" + z.lower()]]
    aggs.append(F.count(F.lit(1)).cast("int").alias("event"))
    return events.where(F.col("start_date").isNotNull()).groupBy(F.col("start_date").alias("date")).agg(*aggs)


def running_events(events: DataFrame) -> DataFrame:
    """Per date: events running in each zone and in all; an event that ends before it starts runs for a day."""
    last = F.greatest(F.coalesce("end_date", "start_date"), "start_date")
    days = events.where(F.col("start_date").isNotNull()).withColumn("start_date", F.explode(F.sequence("start_date", last)))
    return event_counts_by_date(days).select("date", *ZONE_COLUMNS, "event")


def fit_minmax(hours: DataFrame, columns=WEATHER_COLUMNS, until: dt.datetime = SCALING_FIT_END) -> DataFrame:
    """Fitted scaling: (column, min, max) over hours up to ``until``."""
    fit = hours.where(F.col("ts") <= ntz_lit(until))
    stats = fit.agg(*[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in columns])
    stacked = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.min").alias("min"),
                                 F.col(f"`{c}`.max").alias("max")) for c in columns])
    return stats.select(F.inline(stacked))


def apply_minmax(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """``(x - min) / (max - min)``; a constant column gives 0 and nulls stay null.

    ``stats`` maps column to (min, max), as collected from :func:`fit_minmax`
    (a handful of scalars), so the scaling is plain arithmetic on literals.
    """
    out = df
    for c, (lo, hi) in stats.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(c, scaled)
    return out


def collect_stats(stats_df: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    return {r["column"]: (r["min"], r["max"]) for r in stats_df.collect()}


def encode_covariates(weather: DataFrame, events: DataFrame, school: DataFrame, strikes: DataFrame,
                      stats: dict) -> DataFrame:
    """The 23 named numeric covariates, one row per hour."""
    hours = weather.withColumn("date", F.to_date("ts"))
    counts = event_counts_by_date(events)
    school_d = school.where(F.col("break_date").isNotNull()).select(F.col("break_date").alias("date")).distinct()
    strike_d = strikes.where(F.col("strike_date").isNotNull()).select(F.col("strike_date").alias("date")).distinct()
    joined = (hours.join(F.broadcast(counts), "date", "left")
              .join(F.broadcast(school_d.withColumn("_school", F.lit(1))), "date", "left")
              .join(F.broadcast(strike_d.withColumn("_strike", F.lit(1))), "date", "left"))
    joined = apply_minmax(joined, stats)
    parts = calendar_parts("ts")
    return joined.select(
        "ts",
        rail_line_open("date").cast("int").alias("elisabeth_line"),
        in_lockdown("date").cast("int").alias("lockdown"),
        F.coalesce("_strike", F.lit(0)).cast("int").alias("strike"),
        F.coalesce("_school", F.lit(0)).cast("int").alias("school_holidays"),
        F.col("daytime").cast("int").alias("daytime"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ZONE_COLUMNS + ("event",)],
        *[F.col(c).cast("double").alias(c) for c in WEATHER_COLUMNS],
        *[parts[c].cast("int").alias(c) for c in CALENDAR_COLUMNS],
    )


def event_one_hot(raw: DataFrame) -> DataFrame:
    """Events per hour and title in long form; an hour without events gives ``no_event``."""
    per_title = (raw.where(F.col("event_title").isNotNull())
                 .groupBy("ts", F.col("event_title").alias("title")).agg(F.count(F.lit(1)).alias("events")))
    empty_hours = (raw.groupBy("ts").agg(F.count("event_title").alias("n")).where(F.col("n") == 0)
                   .select("ts", F.lit("no_event").alias("title"), F.lit(1).cast("bigint").alias("events")))
    return per_title.unionByName(empty_hours)


SCALING_SCHEMA = T.StructType([T.StructField("column", T.StringType()), T.StructField("min", T.DoubleType()),
                               T.StructField("max", T.DoubleType())])


def stats_frame(spark: SparkSession, stats: dict) -> DataFrame:
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in stats.items()], SCALING_SCHEMA)
