"""Calendar parts and date flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lockdown periods; each excludes its first day and includes its last: (start, end].
LOCKDOWNS = (
    (dt.date(2020, 3, 24), dt.date(2020, 5, 28)),
    (dt.date(2020, 11, 5), dt.date(2020, 12, 2)),
    (dt.date(2021, 1, 4), dt.date(2021, 4, 12)),
)

# The day a new rail line opened; the flag is set from this date on.
RAIL_LINE_OPENED = dt.date(2022, 5, 24)


def in_lockdown(date_col, periods=LOCKDOWNS) -> Column:
    """True when the date lies in one of the ``(start, end]`` periods."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(False)
    for start, end in periods:
        cond = cond | ((d > F.lit(start)) & (d <= F.lit(end)))
    return cond


def rail_line_open(date_col, opened=RAIL_LINE_OPENED) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d >= F.lit(opened)


def calendar_parts(ts_col) -> dict[str, Column]:
    """year, month, day, hour and weekday (Monday 0) of a timestamp."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
    }


def hour_of_week(ts_col) -> Column:
    """Hour of the week, Monday 00:00 being 0."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.weekday(ts) * 24 + F.hour(ts)
