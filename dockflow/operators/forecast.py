"""Per-station forecasters, the model registry and forecast scoring.

Solvers run one station per group with ``applyInPandas``: a station's
training series is one row per hour, so a group is bounded by the calendar.
Fitted models come back as rows of plain numbers, never pickles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions.calendar import hour_of_week
from dockflow.functions.text import display_name
from dockflow.functions.timeparse import add_hours, ntz_lit
from dockflow.operators.partitioning import spread

WEEK = 168

REGISTRY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("version_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
])


def smoothing_sse(y: np.ndarray, alphas: np.ndarray, gammas: np.ndarray, m: int = WEEK):
    """Additive seasonal smoothing (no trend) for many (alpha, gamma) pairs at once.

    Returns (sse, level, season) per pair, where ``season[:, j]`` holds the
    seasonal state of position ``n - m + j`` (0-based ``j``).
    """
    y = np.asarray(y, dtype="float64")
    n = len(y)
    g = len(alphas)
    l0 = y[:m].mean()
    season = np.tile(y[:m] - l0, (g, 1)).T.copy()  # ring buffer: row i holds s of position i mod m
    level = np.full(g, l0)
    sse = np.zeros(g)
    for t in range(m, n):
        slot = t % m
        s_old = season[slot]
        err = y[t] - (level + s_old)
        sse += err * err
        new_level = alphas * (y[t] - s_old) + (1 - alphas) * level
        season[slot] = gammas * (y[t] - new_level) + (1 - gammas) * s_old
        level = new_level
    order = [(n - m + j) % m for j in range(m)]
    return sse, level, season[order].T


def smoothing_fitted(y: np.ndarray, alpha: float, gamma: float, m: int = WEEK) -> np.ndarray:
    """One-step-ahead predictions p_t for positions t > m (NaN before)."""
    y = np.asarray(y, dtype="float64")
    l0 = y[:m].mean()
    season = y[:m] - l0
    level = l0
    out = np.full(len(y), np.nan)
    for t in range(m, len(y)):
        slot = t % m
        s_old = season[slot]
        out[t] = level + s_old
        new_level = alpha * (y[t] - s_old) + (1 - alpha) * level
        season[slot] = gamma * (y[t] - new_level) + (1 - gamma) * s_old
        level = new_level
    return out


def smoothing_sse_many(Y: np.ndarray, alphas: np.ndarray, gammas: np.ndarray, m: int = WEEK):
    """:func:`smoothing_sse` for S equal-length series at once; alphas, gammas are (S, G)."""
    S, n = Y.shape
    l0 = Y[:, :m].mean(axis=1)
    season = np.repeat((Y[:, :m] - l0[:, None]).T[:, :, None], alphas.shape[1], axis=2)  # (m, S, G)
    level = np.repeat(l0[:, None], alphas.shape[1], axis=1)
    sse = np.zeros_like(alphas)
    one_a, one_g = 1 - alphas, 1 - gammas
    for t in range(m, n):
        slot = t % m
        s_old = season[slot]
        y = Y[:, t:t + 1]
        dev = y - s_old
        err = dev - level
        sse += err * err
        level = alphas * dev + one_a * level
        season[slot] = gammas * (y - level) + one_g * s_old
    order = [(n - m + j) % m for j in range(m)]
    return sse, level, season[order]  # season: (m, S, G) in position order


def fit_smoothing_many(Y: np.ndarray, m: int = WEEK):
    """Best (alpha, gamma) per series by a grid refined twice around each series' best pair.

    Returns arrays alpha, gamma, sse, level of shape (S,) and season (S, m).
    """
    S = Y.shape[0]
    centre = np.full((S, 2), 0.5)
    half, steps = 0.5, 11
    best_sse = np.full(S, np.inf)
    best = np.zeros((S, 2))
    best_level = np.zeros(S)
    best_season = np.zeros((S, m))
    rows = np.arange(S)
    for _ in range(3):
        offs = np.linspace(-half, half, steps)
        da, dg = np.meshgrid(offs, offs, indexing="ij")
        alphas = np.clip(centre[:, :1] + da.ravel()[None, :], 0.0, 1.0)
        gammas = np.clip(centre[:, 1:] + dg.ravel()[None, :], 0.0, 1.0)
        sse, level, season = smoothing_sse_many(Y, alphas, gammas, m)
        i = np.argmin(sse, axis=1)
        better = sse[rows, i] <= best_sse
        best_sse = np.where(better, sse[rows, i], best_sse)
        best[better] = np.stack([alphas[rows, i], gammas[rows, i]], axis=1)[better]
        best_level = np.where(better, level[rows, i], best_level)
        best_season[better] = season[:, rows, i].T[better]
        centre = best.copy()
        half /= 5.0
    return best[:, 0], best[:, 1], best_sse, best_level, best_season


def fit_smoothing(y: np.ndarray, m: int = WEEK):
    """Single-series form of :func:`fit_smoothing_many`: (alpha, gamma, sse, level, season)."""
    a, g, sse, level, season = fit_smoothing_many(np.asarray(y, dtype="float64")[None, :], m)
    return float(a[0]), float(g[0]), float(sse[0]), float(level[0]), season[0]


def fit_station_models(train: DataFrame, version_ts, min_obs: int = 2 * WEEK, m: int = WEEK) -> DataFrame:
    """One additive weekly-season smoothing model per station with at least ``min_obs`` rows.

    Stations are hash-partitioned and each task fits all of its stations
    together: series of equal length are stacked so one vectorised pass of
    the recursion serves every station and every candidate pair. A task
    holds only its own stations' hourly series.
    """
    cols = [f.name for f in REGISTRY_SCHEMA.fields]

    def fit(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(["station", "ts"], kind="stable")
        out = []
        for n, grp in pdf.groupby(pdf.groupby("station")["ts"].transform("size")):
            if n < min_obs:
                continue
            stations = grp["station"].drop_duplicates().tolist()
            Y = grp["net"].to_numpy(dtype="float64").reshape(len(stations), n)
            ts = grp["ts"].to_numpy().reshape(len(stations), n)
            alpha, gamma, sse, level, season = fit_smoothing_many(Y, m)
            for s_idx, station in enumerate(stations):
                tail = pd.to_datetime(ts[s_idx, -m:])
                how = (tail.dayofweek * 24 + tail.hour).to_numpy()
                by_how = np.zeros(m)
                by_how[how % m] = season[s_idx]
                out.append((station, pd.Timestamp(version_ts), pd.Timestamp(ts[s_idx, -1]), float(alpha[s_idx]),
                            float(gamma[s_idx]), float(level[s_idx]), by_how.tolist(), float(sse[s_idx]), int(n)))
        if out:
            yield pd.DataFrame(out, columns=cols)

    series = spread(train.select("station", "ts", "net"), "station").sortWithinPartitions("station", "ts")
    return series.mapInPandas(fit, REGISTRY_SCHEMA)


def newest_models(registry: DataFrame) -> DataFrame:
    """The latest version per station."""
    w = Window.partitionBy("station").orderBy(F.col("version_ts").desc())
    return registry.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def forecast_from_registry(registry: DataFrame, horizon: int = 3984) -> DataFrame:
    """level + seasonal[hour of week] for h = 1..horizon after each newest model's last hour."""
    models = newest_models(registry)
    steps = models.select("station", "last_ts", "level", "seasonal",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ts = add_hours("last_ts", F.col("h"))
    return steps.select("station", display_name("station").alias("display_name"), ts.alias("ts"),
                        (F.col("level") + F.element_at("seasonal", hour_of_week(ts) + 1)).alias("forecast"))


def forecast_json(forecasts: DataFrame) -> DataFrame:
    """One JSON array of {ts, forecast} per station, in time order (the horizon bounds its size)."""
    items = F.array_sort(F.collect_list(F.struct("ts", "forecast")))
    return forecasts.groupBy("station").agg(F.to_json(items).alias("forecast_json"))


def in_sample_fitted(train: DataFrame, models: DataFrame, m: int = WEEK) -> DataFrame:
    """One-step-ahead fitted values and residuals for positions after the first season."""
    params = models.select("station", "alpha", "gamma")
    joined = spread(train.select("station", "ts", "net").join(F.broadcast(params), "station"), "station")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        y = pdf["net"].to_numpy(dtype="float64")
        if len(y) <= m:
            return pd.DataFrame(columns=["station", "ts", "net", "fitted", "residual"])
        fitted = smoothing_fitted(y, float(pdf["alpha"].iloc[0]), float(pdf["gamma"].iloc[0]), m)
        out = pdf.iloc[m:][["station", "ts", "net"]].copy()
        out["fitted"] = fitted[m:]
        out["residual"] = out["net"].to_numpy(dtype="float64") - out["fitted"]
        return out
    return joined.groupBy("station").applyInPandas(
        run, "station string, ts timestamp_ntz, net bigint, fitted double, residual double")


def harmonic_regression(train: DataFrame, horizon: int = 168, period: float = 24.0) -> DataFrame:
    """Least squares of net on 1, u, sin(2 pi u / period), cos(2 pi u / period); forecasts ahead.

    The normal equations are summed by Spark per station (ten cross sums and
    four right-hand sides); only the 4 x 4 solve runs in Python.
    """
    w = Window.partitionBy("station")
    u = F.timestamp_diff("HOUR", F.min("ts").over(w), F.col("ts")).cast("double")
    scale = 1000.0  # keeps the cross sums of u well conditioned
    x = train.select("station", "ts", F.col("net").cast("double").alias("y"), u.alias("u"))
    regs = {"x0": F.lit(1.0), "x1": F.col("u") / scale,
            "x2": F.sin(2 * math.pi * F.col("u") / period), "x3": F.cos(2 * math.pi * F.col("u") / period)}
    x = x.select("station", "ts", "y", "u", *[v.alias(k) for k, v in regs.items()])
    names = list(regs)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for i, a in enumerate(names) for b in names[i:]]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"{a}y") for a in names]
    normal = x.groupBy("station").agg(*sums, F.max("u").alias("u_last"), F.max("ts").alias("last_ts"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            A = np.zeros((4, 4))
            for i, a in enumerate(names):
                for j, b in enumerate(names[i:], start=i):
                    A[i, j] = A[j, i] = r[f"{a}{b}"]
            rhs = np.array([r[f"{a}y"] for a in names])
            beta = np.linalg.lstsq(A, rhs, rcond=None)[0]
            rows.append((r["station"], r["u_last"], r["last_ts"], beta[0], beta[1] / scale, beta[2], beta[3]))
        return pd.DataFrame(rows, columns=["station", "u_last", "last_ts", "b0", "b1", "b2", "b3"])
    coef = normal.groupBy("station").applyInPandas(
        solve, "station string, u_last double, last_ts timestamp_ntz, b0 double, b1 double, b2 double, b3 double")
    steps = coef.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    uh = F.col("u_last") + F.col("h")
    fc = (F.col("b0") + F.col("b1") * uh + F.col("b2") * F.sin(2 * math.pi * uh / period)
          + F.col("b3") * F.cos(2 * math.pi * uh / period))
    return steps.select("station", F.col("h").cast("int"), add_hours("last_ts", F.col("h")).alias("ts"),
                        fc.alias("forecast"), "b0", "b1", "b2", "b3")


def forecast_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """n, MAE, MSE and RMSE per station, pairing forecasts and actuals on (station, ts)."""
    e = (forecasts.select("station", "ts", "forecast")
         .join(actuals.select("station", "ts", "net"), ["station", "ts"])
         .select("station", (F.col("forecast") - F.col("net")).alias("e")))
    return (e.groupBy("station").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"),
                                     F.avg(F.col("e") * F.col("e")).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def first_hours(rows: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("station").orderBy("ts")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def compare_models(candidates: dict[str, DataFrame], validation: DataFrame, hours: int = 168) -> DataFrame:
    """Score each candidate's (station, ts, forecast) on the first validation hours and rank by RMSE."""
    actual = first_hours(validation.select("station", "ts", "net"), hours)
    scored = None
    for name, fc in candidates.items():
        s = forecast_errors(fc, actual).select("station", F.lit(name).alias("model"), "n", "mae", "rmse")
        scored = s if scored is None else scored.unionByName(s)
    w = Window.partitionBy("station").orderBy(F.col("rmse").asc(), F.col("model").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def lag_features(dataset: DataFrame, covariates, steps: int = 24) -> DataFrame:
    """The previous ``steps`` net values (the sequence window's net entries) plus current covariates."""
    w = Window.partitionBy("station").orderBy("ts")
    lags = [F.lag("net", k).over(w).cast("double").alias(f"lag_{k}") for k in range(1, steps + 1)]
    covs = [F.col(c).cast("double").alias(c) for c in covariates]
    return (dataset.select("station", "ts", "split", "net", *lags, *covs)
            .where(F.col(f"lag_{steps}").isNotNull()))


def lag_regression(dataset: DataFrame, covariates, model_path: str | None = None, steps: int = 24) -> DataFrame:
    """Fit one MLlib linear regression on training rows, predict validation rows.

    Returns (station, ts, actual, prediction) for every validation row with a
    full window; the model never sees a validation row's own net or later
    values. The fitted pipeline is saved to ``model_path`` when given.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # Missing readings count as the mean of the training hours. Lags of validation rows need few of the hours before.
    means = dataset.where(F.col("split") == "train").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in covariates]).first()
    filled = dataset.select("station", "ts", "split", "net", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in covariates])
    trained = lag_features(filled.where(F.col("split") == "train"), covariates, steps)
    first = dataset.where(F.col("split") == "validation").agg(F.min("ts")).first()[0]
    before = F.col("ts").between(ntz_lit(first) - F.expr(f"interval {steps} hours"), ntz_lit(first)) if first else F.lit(False)
    near = filled.where((F.col("split") == "validation") | before)
    feature_cols = [f"lag_{k}" for k in range(1, steps + 1)] + list(covariates)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                         regParam=1e-6, solver="normal"),
    ])
    # The fit makes several passes (statistics, normal equations); keep the
    # windowed training rows rather than recomputing them for each pass.
    train = trained.withColumn("label", F.col("net").cast("double")).persist()
    model = pipeline.fit(train)
    train.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    pred = model.transform(lag_features(near, covariates, steps).where(F.col("split") == "validation"))
    return pred.select("station", "ts", F.col("net").alias("actual"), "prediction")


def bikes_docks_required(forecasts: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of each day to serve its forecast net flow.

    They are the largest fall and rise of the day's running total of ``forecast``, which starts at 0.
    """
    day = Window.partitionBy("station", F.to_date("ts")).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    totals = forecasts.select("station", F.to_date("ts").alias("date"), "ts", F.sum("forecast").over(day).alias("total"))
    return (totals.groupBy("station", "date")
            .agg(F.count("*").alias("hours"), F.greatest(F.lit(0.0), -F.min("total")).alias("bikes_required"),
                 F.greatest(F.lit(0.0), F.max("total")).alias("docks_required"), F.max_by("total", "ts").alias("net_change")))
