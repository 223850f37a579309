"""Column expressions: station names, zones, timestamps and calendar flags."""

from dockflow.functions.calendar import calendar_parts, in_lockdown, rail_line_open
from dockflow.functions.text import display_name, station_slug, trim_ws
from dockflow.functions.timeparse import add_hours, hour_floor, parse_feed_minute, parse_trip_timestamp
from dockflow.functions.zones import ZONE_RULES, zone_of

__all__ = [
    "add_hours",
    "hour_floor",
    "ZONE_RULES",
    "calendar_parts",
    "display_name",
    "in_lockdown",
    "parse_feed_minute",
    "parse_trip_timestamp",
    "rail_line_open",
    "station_slug",
    "trim_ws",
    "zone_of",
]
