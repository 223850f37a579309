"""Small row-level transforms used when preparing trips, OD tables and series."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timeparse import ntz_lit

# Column names of the warehouse OD table and the names used here.
WAREHOUSE_OD_COLUMNS = {
    "_StartDate": ("start_hour", "timestamp_ntz"),
    "_StartStationName": ("origin", "string"),
    "_EndStationName": ("dest", "string"),
    "_Nooftrips": ("trips", "bigint"),
}


def clean_od(df: DataFrame) -> DataFrame:
    """Cast and rename a warehouse OD extract to (start_hour, origin, dest, trips); no rows are removed."""
    return df.select([F.col(src).cast(kind).alias(dst) for src, (dst, kind) in WAREHOUSE_OD_COLUMNS.items()])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Remove underscores and spaces from column names (``Start Station_Id`` -> ``StartStationId``)."""
    return df.withColumnsRenamed({c: re.sub(r"[_ ]", "", c) for c in df.columns})


def filter_duration(trips: DataFrame, max_s: float = 3600.0) -> DataFrame:
    """Trips strictly shorter than ``max_s`` seconds (null durations are dropped)."""
    return trips.where(F.col("duration_s") < F.lit(max_s))


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows without any null (in ``subset`` when given)."""
    return df.na.drop(how="any", subset=subset)


def exclude_stations(od: DataFrame, names, column: str = "dest") -> DataFrame:
    """OD rows whose ``column`` is not one of ``names`` (for example maintenance workshops)."""
    names = list(names)
    return od if not names else od.where(~F.col(column).isin(names) | F.col(column).isNull())


def filter_season(df: DataFrame, start, end, ts_col: str = "start_ts") -> DataFrame:
    """Rows in the half-open range ``[start, end)``."""
    ts = F.col(ts_col)
    return df.where((ts >= ntz_lit(start)) & (ts < ntz_lit(end)))


def select_series(df: DataFrame, stations, columns=()) -> DataFrame:
    """The chosen stations' rows with the series keys, net and the chosen covariates."""
    return df.where(F.col("station").isin(list(stations))).select("station", "ts", "net", *columns)


def require_min_rows(df: DataFrame, min_rows: int = 10, key: str = "station") -> DataFrame:
    """Rows of the keys that have at least ``min_rows`` rows (too-short series are not trained)."""
    enough = df.groupBy(key).count().where(F.col("count") >= min_rows).select(key)
    return df.join(enough, key, "left_semi")


def collapse_mode(df: DataFrame, key: str = "ts", columns=None) -> DataFrame:
    """One row per key holding each column's most frequent value (ties: the smallest)."""
    columns = [c for c in (columns or df.columns) if c != key]
    return df.groupBy(key).agg(*[F.mode(c, deterministic=True).alias(c) for c in columns])


def split_before(df: DataFrame, cut, ts_col: str = "ts") -> tuple[DataFrame, DataFrame]:
    """(rows before ``cut``, rows from ``cut`` on): the cut point goes to the later part."""
    ts = F.col(ts_col)
    return df.where(ts < ntz_lit(cut)), df.where(ts >= ntz_lit(cut))


def append_series(first: DataFrame, second: DataFrame, step_hours: int = 1) -> DataFrame:
    """Join two consecutive parts of each station's series end to end.

    Raises when a station's second part does not start ``step_hours`` after
    its first part ends; the check is one aggregate per station.
    """
    ends = first.groupBy("station").agg(F.max("ts").alias("_end"))
    starts = second.groupBy("station").agg(F.min("ts").alias("_start"))
    gaps = (ends.join(starts, "station")
            .where(F.col("_start") != F.timestamp_add("HOUR", F.lit(step_hours), F.col("_end"))))
    if gaps.limit(1).count():
        raise ValueError("series parts are not contiguous for some stations")
    return first.unionByName(second)


def compose_timestamp(date_col, hour_col) -> Column:
    """A wall-clock timestamp from a date and an hour of day."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, F.lit(0), F.lit(0))


def invert_minmax(df: DataFrame, stats: dict) -> DataFrame:
    """Undo :func:`dockflow.operators.covariates.apply_minmax` (a constant column maps back to its value)."""
    out = df
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None:
            continue
        out = out.withColumn(c, F.col(c) * F.lit(hi - lo) + F.lit(lo))
    return out


def invert_robust(scaled: DataFrame, stats: DataFrame, column: str = "scaled") -> DataFrame:
    """``scaled * iqr + median`` per station, with the saved robust-scaling statistics."""
    s = stats.select("station", F.col("median").alias("_m"), F.col("iqr").alias("_i"))
    return (scaled.join(F.broadcast(s), "station")
            .withColumn("restored", F.col(column) * F.col("_i") + F.col("_m")).drop("_m", "_i"))


def order_in_time(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Chronological order within each station when writing (no global sort)."""
    return df.sortWithinPartitions("station", ts_col) if "station" in df.columns else df.sortWithinPartitions(ts_col)


def head_per_station(df: DataFrame, n: int, ts_col: str = "ts") -> DataFrame:
    """The first ``n`` rows of each station's series."""
    w = Window.partitionBy("station").orderBy(ts_col)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
