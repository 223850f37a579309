"""City zones from coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone boxes, tested in this order; every bound is strict and None means
# unbounded: (zone, lat_min, lat_max, lon_min, lon_max).
ZONE_RULES = (
    ("Central", 51.501072, 51.523811, -0.182406, -0.101342),
    ("North", 51.523811, None, -0.182406, -0.022306),
    ("West", 51.501072, None, None, -0.182406),
    ("South_West", None, 51.501631, None, -0.101342),
    ("East", 51.523811, None, -0.022306, None),
    ("South_East", None, 51.523811, -0.101342, None),
)

ZONES = tuple(rule[0] for rule in ZONE_RULES)
OTHER_ZONE = "Other"
CITYWIDE_ZONE = "London_all"


def _box(lat: Column, lon: Column, lat_min, lat_max, lon_min, lon_max) -> Column:
    cond = F.lit(True)
    if lat_min is not None:
        cond = cond & (lat > F.lit(lat_min))
    if lat_max is not None:
        cond = cond & (lat < F.lit(lat_max))
    if lon_min is not None:
        cond = cond & (lon > F.lit(lon_min))
    if lon_max is not None:
        cond = cond & (lon < F.lit(lon_max))
    return cond


def zone_of(lat, lon, rules=ZONE_RULES, other: str = OTHER_ZONE) -> Column:
    """First zone box that holds ``(lat, lon)``, else ``other``; null coordinates give ``other``."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    expr = None
    for name, *bounds in rules:
        cond = F.coalesce(_box(lat, lon, *bounds), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))
