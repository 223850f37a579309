"""Nearest-neighbour joins on the globe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: Side of the first pass's cells; most city stations have a neighbour within it or its double.
FIRST_CELL_KM = 0.5
#: Cells hold places on the unit sphere, where no edge or pole needs care; its points are at most 2 apart.
WHOLE_SPHERE = 2.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(side: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / side).alias(name) for x, name in zip(place, ("cx", "cy", "cz"))]


def nearest_other(askers: DataFrame, candidates: DataFrame, by: str) -> DataFrame:
    """For each asking station the nearest other candidate with the same ``by``, with its distance.

    Both tables have ``by``, station_id, lat and lon, and one row per station and ``by``. Ties go
    to the smaller station_id. Stations without coordinates neither ask nor answer; those without any
    candidate are left out. Returns ``by``, station_id, nearest_id and km.

    Each pass looks into the cells around a station. A neighbour no farther than a cell's side is the
    nearest; the few stations without one go on to cells of twice the side, until a
    cell's neighbours cover the globe.
    """
    ensure_checkpoint_dir(askers.sparkSession)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    candidates = candidates.where(located).select(by, F.col("station_id").alias("nearest_id"), "lat", "lon").checkpoint()
    waiting = askers.where(located).select(by, "station_id", "lat", "lon").join(candidates.select(by).distinct(), by, "left_semi").checkpoint()
    side, found = FIRST_CELL_KM / EARTH_RADIUS_KM, []
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        side = min(side, WHOLE_SPHERE)
        held = candidates.select(by, "nearest_id", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *_cell(side))
        asked = waiting.select("*", *_cell(side))
        for name in ("cx", "cy", "cz"):
            asked = asked.withColumn("step", F.explode(around)).withColumn(name, F.col(name) + F.col("step")).drop("step")
        pairs = asked.join(held, [by, "cx", "cy", "cz"]).where("station_id <> nearest_id")
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        best = pairs.groupBy(by, "station_id").agg(F.min(F.struct(km.alias("km"), "nearest_id")).alias("best"))
        # A chord is shorter than its arc, so an arc within the side is a chord within it.
        near = F.lit(True) if side == WHOLE_SPHERE else F.col("best.km") < side * EARTH_RADIUS_KM
        found.append(best.where(near).select(by, "station_id", "best.nearest_id", "best.km").checkpoint())
        waiting = waiting.join(found[-1], [by, "station_id"], "left_anti").checkpoint()
        if side == WHOLE_SPHERE or waiting.isEmpty():
            return reduce(DataFrame.unionAll, found)
        side *= 2


def availability_advice(projections: DataFrame, status: DataFrame) -> DataFrame:
    """Whole bikes and free docks expected at each station and hour, and where to go when there are none.

    ``projections`` has station_id, ts and clipped (the projected bikes), ``status`` each station's num_docks, lat and lon.
    """
    bikes = F.floor("clipped").cast("int")
    expected = (projections.select("station_id", "ts", bikes.alias("bikes"))
                .join(status.select("station_id", "num_docks", "lat", "lon"), "station_id")
                .withColumn("docks", F.col("num_docks") - F.col("bikes")))
    out = expected.select("station_id", "ts", "bikes", "docks")
    for kind in ("bike", "dock"):
        near = nearest_other(expected.where(F.col(f"{kind}s") == 0), expected.where(F.col(f"{kind}s") >= 1), "ts")
        near = near.select("station_id", "ts", F.col("nearest_id").alias(f"{kind}_station_id"), F.col("km").alias(f"{kind}_station_km"))
        out = out.join(near, ["station_id", "ts"], "left")
    return out
