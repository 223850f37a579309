"""Per-station hourly series: the dense dataset and the window shapes built on it.

Every window is partitioned by station and ordered by time. A station's
series is one row per hour of the data span, so a window partition is
bounded by the calendar (about 30,000 hours for three and a half years),
never by trip volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timeparse import add_hours, ntz_lit
from dockflow.operators.covariates import COVARIATE_COLUMNS

# Split dates: whole days, both ends inclusive.
TRAIN_UNTIL = dt.date(2022, 1, 1)
VALIDATION_UNTIL = dt.date(2022, 7, 1)


def by_station(order: str = "ts") -> Window:
    return Window.partitionBy("station").orderBy(order)


def split_label(ts_col: str = "ts", train_until=TRAIN_UNTIL, validation_until=VALIDATION_UNTIL):
    d = F.to_date(ts_col)
    return (F.when(d <= F.lit(train_until), "train")
            .when(d <= F.lit(validation_until), "validation").otherwise("test"))


def station_dataset(flow: DataFrame, covariates: DataFrame) -> DataFrame:
    """One row per flow station and covariate hour of the flow's span, zero-filled, with a split.

    The hour grid is generated per station with ``sequence`` (no join), the
    covariates (one row per hour, so bounded by the calendar) are broadcast,
    and the sparse flow is joined on (station, ts).
    """
    span = flow.agg(F.min("start_hour").alias("lo"), F.max("start_hour").alias("hi")).first()
    if span["lo"] is None:
        return (flow.select(F.col("station"), F.col("start_hour").alias("ts"))
                .join(covariates, "ts").select("station", "ts", F.lit("train").alias("split"),
                                               F.lit(0).cast("bigint").alias("net"), *COVARIATE_COLUMNS))
    lo, hi = span["lo"], span["hi"]
    # The station list is tiny, and adaptive execution would merge its
    # shuffle into one task; an explicit range split keeps the grid (and the
    # writers after it) spread over many tasks.
    parts = int(flow.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = (flow.select("station").distinct().repartitionByRange(parts, "station")
            .select("station", F.explode(F.sequence(ntz_lit(lo), ntz_lit(hi), F.expr("interval 1 hour"))).alias("ts")))
    hours = covariates.where(F.col("ts").between(ntz_lit(lo), ntz_lit(hi)))
    net = flow.select("station", F.col("start_hour").alias("ts"), "net")
    # Join the narrow (station, ts) grid with the sparse flow first, so only
    # three columns are shuffled; the wide covariates are added map-side.
    filled = grid.join(net, ["station", "ts"], "left")
    return (filled.join(F.broadcast(hours), "ts")
            .select("station", "ts", split_label("ts").alias("split"),
                    F.coalesce("net", F.lit(0)).cast("bigint").alias("net"), *COVARIATE_COLUMNS))


def train_series(dataset: DataFrame) -> DataFrame:
    return dataset.where(F.col("split") == "train").select("station", "ts", "net")


def next_hour_target(dataset: DataFrame) -> DataFrame:
    """Each station-hour with the next row's net as its label; the last row is dropped."""
    w = by_station()
    return (dataset.select("station", "ts", "net", F.lead("net", 1).over(w).alias("target"))
            .where(F.col("target").isNotNull()))


def rolling_flow_stats(dataset: DataFrame, window: int = 12) -> DataFrame:
    """Trailing mean and sample standard deviation over the current and previous rows."""
    frame = by_station().rowsBetween(-(window - 1), 0)
    full = F.count("net").over(frame) == window
    return dataset.select("station", "ts", "net",
                          F.when(full, F.avg("net").over(frame)).alias("roll_mean"),
                          F.when(full, F.stddev_samp("net").over(frame)).alias("roll_std"))


def sequence_windows(dataset: DataFrame, steps: int = 24) -> DataFrame:
    """Feature vectors of the previous ``steps`` rows (oldest first) with this row's net."""
    features = F.array(*[F.col(c).cast("double") for c in COVARIATE_COLUMNS + ("net",)])
    frame = by_station().rowsBetween(-steps, -1)
    return (dataset.select("station", "ts", F.collect_list(features).over(frame).alias("window"),
                           F.col("net").alias("target"))
            .where(F.size("window") == steps))


def holiday_components(dataset: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each station's net flow with a holiday flag and the day of the month."""
    dates = holidays.select(F.col("date").alias("_date")).distinct()
    joined = dataset.join(dates, F.to_date("ts") == F.col("_date"), "left")
    return joined.select("station", "ts", "net", F.col("_date").isNotNull().cast("int").alias("holiday"), F.dayofmonth("ts").alias("day"))


def split_by_ratio(dataset: DataFrame, ratio: float = 0.9, lookback: int = 24) -> DataFrame:
    """First ``ceil(ratio n)`` rows as 'train'; 'test' starts ``lookback`` rows earlier."""
    w = by_station()
    ranked = dataset.select("station", "ts", "net", F.row_number().over(w).alias("pos"),
                            F.count(F.lit(1)).over(Window.partitionBy("station")).alias("n"))
    cut = F.ceil(F.col("n") * F.lit(ratio))
    parts = F.filter(F.array(F.when(F.col("pos") <= cut, F.lit("train")),
                             F.when(F.col("pos") > cut - lookback, F.lit("test"))), lambda x: x.isNotNull())
    return ranked.select("station", "ts", F.explode(parts).alias("part"), "net")


def last_rows(series: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows per station with ``steps_back`` (0 for the last)."""
    w = Window.partitionBy("station").orderBy(F.col("ts").desc())
    return (series.withColumn("steps_back", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("steps_back") < n))


def robust_scaling_stats(dataset: DataFrame) -> DataFrame:
    """Per station: exact q25, median, q75 of training net and the IQR (1 when it is 0)."""
    q = F.percentile(F.col("net").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (dataset.where(F.col("split") == "train").groupBy("station").agg(q.alias("q"))
            .select("station", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75"))
            .withColumn("iqr", F.when(F.col("q75") == F.col("q25"), F.lit(1.0))
                        .otherwise(F.col("q75") - F.col("q25"))))


def robust_scale(dataset: DataFrame, stats: DataFrame) -> DataFrame:
    """``(net - median) / iqr`` for every row, with the station's training statistics."""
    return (dataset.join(F.broadcast(stats.select("station", "median", "iqr")), "station")
            .select("station", "ts", "split", "net", "median", "iqr",
                    ((F.col("net") - F.col("median")) / F.col("iqr")).alias("scaled")))


def naive_seasonal_forecast(train: DataFrame, ks=(1, 24), horizon: int = 168) -> DataFrame:
    """Repeat the last ``k`` training values over the horizon, for each ``k``.

    Position ``n - k + ((h - 1) mod k) + 1`` is read as ``steps_back =
    k - 1 - ((h - 1) mod k)``, so only the last ``max(ks)`` rows per station
    are joined.
    """
    tail = last_rows(train, max(ks)).select("station", "steps_back", F.col("net").alias("y"))
    last = (last_rows(train, 1).select("station", F.col("ts").alias("last_ts"))
            .join(train.groupBy("station").agg(F.count(F.lit(1)).alias("n")), "station"))
    plan = (last.select("station", "last_ts", "n", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
            .where(F.col("n") >= F.col("k"))
            .select("station", "last_ts", "k", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
            .withColumn("steps_back", F.col("k") - 1 - F.pmod(F.col("h") - 1, F.col("k"))))
    return (plan.join(tail, ["station", "steps_back"])
            .select("station", F.col("k").cast("int"), F.col("h").cast("int"),
                    add_hours("last_ts", F.col("h")).alias("ts"), F.col("y").cast("double").alias("forecast")))


def naive_shifted_forecast(train: DataFrame, ks=(1, 24), horizon: int = 168) -> DataFrame:
    """The seasonal naive forecast minus the last training value (no drift added)."""
    last = last_rows(train, 1).select("station", F.col("net").alias("y_n"))
    return (naive_seasonal_forecast(train, ks, horizon).join(last, "station")
            .select("station", "k", "h", "ts", (F.col("forecast") - F.col("y_n")).alias("forecast")))


def rolling_backtest(train: DataFrame, start_share: float = 0.6, k: int = 24, ahead: int = 3) -> DataFrame:
    """Seasonal naive forecasts ``ahead`` steps from every origin after the first share.

    From origin ``o`` (rows ``1..o-1`` known) the kept forecast is for
    position ``o + ahead - 1``; with ``ahead <= k`` it is the value ``k``
    positions earlier, so the whole backtest is one ``lag`` over the series.
    """
    if ahead > k:
        raise ValueError("ahead must not exceed the season length")
    w = by_station()
    ranked = train.select("station", "ts", "net", F.row_number().over(w).alias("pos"),
                          F.count(F.lit(1)).over(Window.partitionBy("station")).alias("n"),
                          F.lag("net", k).over(w).alias("forecast"))
    first_target = F.floor(F.col("n") * F.lit(start_share)) + 1 + (ahead - 1)
    origin = F.col("pos") - (ahead - 1)
    return (ranked.where((F.col("pos") >= first_target) & (origin - 1 >= k))
            .select("station", "ts", F.col("forecast").cast("double").alias("forecast"),
                    F.col("net").alias("actual"),
                    (F.col("forecast") - F.col("net")).cast("double").alias("error")))
