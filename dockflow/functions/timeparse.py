"""Parsing of timestamp text found in trip extracts and feeds.

Values are wall-clock times without a zone. They are assembled from their
text fields with ``try_make_timestamp_ntz``, so the result never depends on
the session time zone and impossible dates give null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted fixed-width layouts, each as (pattern, 1-based positions of year,
# month, day, hour, minute and second; None when the layout has no seconds).
DAY_FIRST_SECONDS = (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$", (7, 4, 1, 12, 15, 18))
DAY_FIRST = (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", (7, 4, 1, 12, 15, None))
ISO_MINUTE = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", (1, 6, 9, 12, 15, None))
# Feeds stamp hours and sun times as 2021-01-01T08:03.
FEED_MINUTE = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$", (1, 6, 9, 12, 15, None))
TRIP_LAYOUTS = (DAY_FIRST_SECONDS, DAY_FIRST, ISO_MINUTE)


def _assemble(c: Column, layout) -> Column:
    """One regular-expression check of the layout, then fields read by position."""
    pattern, (y, mo, d, h, mi, sec) = layout

    def field(pos, width=2):
        return F.substring(c, pos, width).try_cast("int")

    seconds = field(sec) if sec else F.lit(0)
    ts = F.try_make_timestamp_ntz(field(y, 4), field(mo), field(d), field(h), field(mi), seconds)
    return F.when(c.rlike(pattern), ts)


def parse_trip_timestamp(c) -> Column:
    """Trip time from ``dd/MM/yyyy HH:mm[:ss]`` or ``yyyy-MM-dd HH:mm``; other text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_assemble(c, layout) for layout in TRIP_LAYOUTS])


def parse_feed_minute(c) -> Column:
    """Feed time such as ``2021-01-01T08:03``; other text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return _assemble(c, FEED_MINUTE)


def hour_floor(c) -> Column:
    """Truncate a wall-clock timestamp to its hour, keeping the zone-less type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def add_hours(c, hours) -> Column:
    """``c`` plus a whole number of hours (a column or an int)."""
    c = F.col(c) if isinstance(c, str) else c
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", h, c)


def ntz_lit(value) -> Column:
    """A zone-less timestamp literal (``F.lit`` of a datetime would carry the session zone)."""
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
