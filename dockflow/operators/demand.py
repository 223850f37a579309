"""Network-wide demand profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.timeparse import add_hours


def every_hour(df: DataFrame, ts_col: str, out_col: str = "start_hour") -> DataFrame:
    """Every hour from the first to the last value of ``ts_col``.

    One row per hour of the span: its size is set by the calendar, not by
    the number of trips.
    """
    span = df.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias(out_col))


def hourly_demand(od: DataFrame) -> DataFrame:
    """Total trips per start hour, with 0 for hours without trips inside the span."""
    totals = od.groupBy("start_hour").agg(F.sum("trips").cast("bigint").alias("trips"))
    return (every_hour(od, "start_hour").join(totals, "start_hour", "left")
            .select("start_hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def demand_profile(hourly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean and spread of hourly trips by (hour of day, holiday) and by weekday."""
    hol = holidays.select(F.col("date").alias("_d"), F.lit(True).alias("_h")).distinct()
    h = (hourly.join(F.broadcast(hol), F.to_date("start_hour") == F.col("_d"), "left")
         .select("start_hour", "trips", F.coalesce("_h", F.lit(False)).alias("is_holiday")))
    stats = [F.avg("trips").alias("mean_trips"), F.stddev_samp("trips").alias("std_trips"),
             F.count(F.lit(1)).alias("hours")]
    by_hour = (h.groupBy(F.hour("start_hour").alias("hour"), "is_holiday").agg(*stats)
               .select(F.lit("hour_holiday").alias("profile"), "hour", F.lit(None).cast("int").alias("weekday"),
                       "is_holiday", "mean_trips", "std_trips", "hours"))
    by_day = (h.groupBy(F.weekday("start_hour").alias("weekday")).agg(*stats)
              .select(F.lit("weekday").alias("profile"), F.lit(None).cast("int").alias("hour"), "weekday",
                      F.lit(None).cast("boolean").alias("is_holiday"), "mean_trips", "std_trips", "hours"))
    return by_hour.unionByName(by_day)


def rain_band(c) -> F.Column:
    return (F.when(F.col(c).isNull(), "unknown").when(F.col(c) == 0, "dry")
            .when(F.col(c) < 2.5, "light").otherwise("heavy"))


def weather_demand_response(od: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean hourly departures by rain band and 5-degree temperature band."""
    span = od.agg(F.min("start_hour").alias("lo"), F.max("start_hour").alias("hi"))
    totals = od.groupBy("start_hour").agg(F.sum("trips").alias("trips"))
    hours = (weather.join(F.broadcast(span), (F.col("ts") >= F.col("lo")) & (F.col("ts") <= F.col("hi")))
             .join(totals, F.col("ts") == F.col("start_hour"), "left"))
    return (hours.groupBy(rain_band("rainfall").alias("rain_band"),
                          (F.floor(F.col("temperature") / 5) * 5).cast("int").alias("temp_band"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg(F.coalesce(F.col("trips"), F.lit(0)).cast("double")).alias("mean_departures")))
