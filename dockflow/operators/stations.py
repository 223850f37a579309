"""Station status from snapshots, station zones and zone-level flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.text import station_slug
from dockflow.functions.timeparse import add_hours, hour_floor
from dockflow.functions.zones import zone_of
from dockflow.operators.demand import every_hour

UNKNOWN_ZONE = "Unknown"


def latest_per_station(snapshots: DataFrame) -> DataFrame:
    """Each station's row with the latest capture time (larger poll_id on a tie).

    A grouped ``max_by`` rather than a window: partial aggregation keeps one
    candidate per station per task, however many snapshots a station has.
    """
    cols = [c for c in snapshots.columns if c != "station_id"]
    best = F.max_by(F.struct(*cols), F.struct("captured_at", "poll_id"))
    return (snapshots.groupBy("station_id").agg(best.alias("r"))
            .select("station_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def current_station_status(snapshots: DataFrame) -> DataFrame:
    latest = latest_per_station(snapshots)
    return latest.select("station_id", "station_name", "captured_at", "lat", "lon",
                         "num_bikes", "num_empty_docks", "num_docks")


def station_zones(snapshots: DataFrame) -> DataFrame:
    latest = latest_per_station(snapshots)
    return latest.select("station_id", "station_name", station_slug("station_name").alias("slug"),
                         "lat", "lon", zone_of("lat", "lon").alias("zone"))


def dock_occupancy_profile(snapshots: DataFrame) -> DataFrame:
    ok = snapshots.where(F.col("num_bikes").isNotNull() & F.col("num_empty_docks").isNotNull())
    return (ok.groupBy("station_id", F.hour("captured_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg((F.col("num_bikes") == 0).cast("double")).alias("empty_share"),
                 F.avg((F.col("num_empty_docks") == 0).cast("double")).alias("full_share")))


def slug_zones(zones: DataFrame) -> DataFrame:
    """(slug, zone): the zone of the smallest station_id among feed stations with that slug."""
    return (zones.where(F.col("slug").isNotNull())
            .groupBy("slug").agg(F.min_by("zone", "station_id").alias("zone")))


def zone_hourly_flow(flow: DataFrame, zones: DataFrame) -> DataFrame:
    """Flow summed over each zone's stations; stations not in the feed go to 'Unknown'.

    The slug-to-zone map has one row per feed station, so it is broadcast.
    """
    z = slug_zones(zones).withColumnRenamed("slug", "station")
    return (flow.join(F.broadcast(z), "station", "left")
            .groupBy(F.coalesce("zone", F.lit(UNKNOWN_ZONE)).alias("zone"), "start_hour")
            .agg(F.sum("departures").cast("bigint").alias("departures"),
                 F.sum("arrivals").cast("bigint").alias("arrivals"),
                 F.sum("net").cast("bigint").alias("net")))


def _with_zone(od: DataFrame, zmap: DataFrame, name_col: str, out_col: str) -> DataFrame:
    z = zmap.select(F.col("slug").alias(f"_{out_col}_slug"), F.col("zone").alias(out_col))
    return (od.withColumn(f"_{out_col}_slug", station_slug(name_col))
            .join(F.broadcast(z), f"_{out_col}_slug", "left")
            .withColumn(out_col, F.coalesce(out_col, F.lit(UNKNOWN_ZONE)))
            .drop(f"_{out_col}_slug"))


def zone_od_daily(od: DataFrame, zones: DataFrame) -> DataFrame:
    zmap = slug_zones(zones)
    x = _with_zone(_with_zone(od, zmap, "origin", "origin_zone"), zmap, "dest", "dest_zone")
    return (x.groupBy(F.to_date("start_hour").alias("day"), "origin_zone", "dest_zone")
            .agg(F.sum("trips").cast("bigint").alias("trips")))


def zone_od_monthly(od: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between zones per month, and their share of the month's trips."""
    month = F.trunc("day", "month").alias("month")
    trips = zone_od_daily(od, zones).groupBy(month, "origin_zone", "dest_zone").agg(F.sum("trips").alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("month"))
    return trips.withColumn("share", F.when(total > 0, F.col("trips") / total))


def event_impact(od: DataFrame, zones: DataFrame, events: DataFrame) -> DataFrame:
    """Mean hourly departures per zone in event-day hours against other hours."""
    x = _with_zone(od, slug_zones(zones), "origin", "zone")
    per_hour = x.groupBy("zone", "start_hour").agg(F.sum("trips").alias("departures"))
    # The zones seen among origins: at most the zone boxes plus Other and Unknown.
    seen = [r["zone"] for r in x.select("zone").distinct().collect()]
    grid = every_hour(od, "start_hour").select(
        "start_hour", F.explode(F.array(*[F.lit(z) for z in sorted(seen)])).alias("zone"))
    dep = (grid.join(per_hour, ["zone", "start_hour"], "left")
           .select("zone", "start_hour", F.coalesce("departures", F.lit(0)).alias("departures")))
    ev = events.where(F.col("start_date").isNotNull())
    citywide = ev.where(F.coalesce("citywide", F.lit(False))).select(F.col("start_date").alias("_d")).distinct()
    local = ev.select(F.col("start_date").alias("_d"), "zone").distinct()
    flagged = (dep.withColumn("_d", F.to_date("start_hour"))
               .join(F.broadcast(citywide.withColumn("_cw", F.lit(True))), "_d", "left")
               .join(F.broadcast(local.withColumn("_lz", F.lit(True))), ["_d", "zone"], "left")
               .select("zone", "departures",
                       (F.coalesce("_cw", F.lit(False)) | F.coalesce("_lz", F.lit(False))).alias("is_event")))
    return (flagged.groupBy("zone", "is_event")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(F.col("departures").cast("double")).alias("mean_departures")))


def projected_availability(status: DataFrame, zones: DataFrame, forecasts: DataFrame, hours: int = 24) -> DataFrame:
    """Bikes projected over the next ``hours`` from the latest snapshot plus forecast net flow."""
    slugs = zones.select("station_id", "slug")
    have = forecasts.select(F.col("station").alias("slug")).distinct()
    base = (status.where(F.col("num_bikes").isNotNull()).join(slugs, "station_id").join(have, "slug")
            .select("station_id", "slug", hour_floor("captured_at").alias("t0"), "num_bikes", "num_docks"))
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("h"))
    steps = steps.withColumn("ts", add_hours("t0", F.col("h")))
    f = forecasts.select(F.col("station").alias("slug"), "ts", "forecast")
    joined = steps.join(f, ["slug", "ts"], "left")
    w = Window.partitionBy("station_id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    projected = F.col("num_bikes") + F.sum(F.coalesce("forecast", F.lit(0.0))).over(w)
    out = joined.select("station_id", F.col("h").cast("int"), "ts", "num_bikes", "num_docks",
                        projected.cast("double").alias("projected"))
    upper = F.when(F.col("num_docks").isNull(), F.col("projected")).otherwise(
        F.least(F.col("projected"), F.col("num_docks").cast("double")))
    return out.select("station_id", "h", "ts", "num_bikes", "projected",
                      F.greatest(F.lit(0.0), upper).alias("clipped"))


def station_capacity_trend(snapshots: DataFrame) -> DataFrame:
    """Daily means of reported docks, usable docks, bikes and e-bikes per station.

    Tracks fleet and dock changes over time: a station whose reported docks
    drift away from bikes plus empty docks has broken or blocked docks.
    """
    return (snapshots.groupBy("station_id", F.to_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg("num_docks_reported").alias("mean_docks_reported"),
                 F.avg("num_docks").alias("mean_docks_usable"),
                 F.avg("num_bikes").alias("mean_bikes"),
                 F.avg("num_ebikes").alias("mean_ebikes"),
                 F.avg(F.col("num_docks_reported") - F.col("num_docks")).alias("mean_unusable_docks")))


def station_outages(log: DataFrame) -> DataFrame:
    """Spells in which a station had no bikes (``empty``) or no free docks (``full``), and how long they lasted.

    ``log`` has reading_id, logged_at, station_id, num_bikes and num_empty_docks. Of readings at the same time the one with the
    largest id counts; a missing count is passed over. A spell ends with the next reading that has any, or is open.
    """
    latest = F.max(F.struct("reading_id", "num_bikes", "num_empty_docks")).alias("r")
    readings = log.groupBy("station_id", "logged_at").agg(latest)
    kinds = F.array(F.struct(F.lit("empty").alias("kind"), F.col("r.num_bikes").alias("count")),
                    F.struct(F.lit("full").alias("kind"), F.col("r.num_empty_docks").alias("count")))
    counts = readings.select("station_id", "logged_at", F.inline(kinds)).where(F.col("count").isNotNull())
    w = Window.partitionBy("station_id", "kind").orderBy("logged_at")
    # All readings of a spell have seen equally many others before them.
    marked = counts.withColumn("spell", F.sum((F.col("count") != 0).cast("int")).over(w)).withColumn("next_at", F.lead("logged_at").over(w))
    spells = (marked.where(F.col("count") == 0).groupBy("station_id", "kind", "spell")
              .agg(F.min("logged_at").alias("started_at"), F.max_by("next_at", "logged_at").alias("ended_at"), F.count(F.lit(1)).alias("readings")))
    minutes = F.expr("timestampdiff(MICROSECOND, started_at, ended_at)") / 60e6
    return spells.select("station_id", "kind", "started_at", "ended_at", "readings", minutes.alias("minutes"))
