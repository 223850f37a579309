"""Time-series diagnostics for every station at once.

Autocorrelations, the seasonal-peak test and the additive decomposition are
window and aggregate expressions over ``(station, ts)``. Only the
Durbin-Levinson recursion (48 numbers per station) and the ADF regressions
run in Python, one station per group, on series whose length is bounded by
the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.partitioning import spread

# Two-sided 5% normal quantiles used by the confidence bands.
Z95_BAND = 1.96
Z95_TEST = 1.959964

# MacKinnon (2010) response-surface coefficients for the 5% critical value of
# the Dickey-Fuller t-test with constant and trend, one regressor:
# crit = b0 + b1 / n + b2 / n^2 + b3 / n^3.
ADF_CT_5PCT = (-3.41049, -4.3904, -9.036, -45.374)


def _w():
    return Window.partitionBy("station").orderBy("ts")


def acf_sums(series: DataFrame, max_lag: int, value: str = "net", *more) -> DataFrame:
    """Per station: n, sum of centred squares and lagged cross sums for lags 1..max_lag.

    Further aggregates in ``more`` can use ``yc``, the centred value, and ``mean``.
    """
    w = _w()
    mean = F.avg(F.col(value).cast("double")).over(Window.partitionBy("station"))
    centred = (series.select("station", "ts", F.col(value).cast("double").alias("y"), mean.alias("mean"))
               .select("station", "ts", "mean", (F.col("y") - F.col("mean")).alias("yc")))
    lagged = centred.select("station", "mean", "yc", *[(F.col("yc") * F.lag("yc", k).over(w)).alias(f"p{k}")
                                               for k in range(1, max_lag + 1)])
    return lagged.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("yc") * F.col("yc")).alias("s0"),
        *[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(1, max_lag + 1)], *more)


def acf(series: DataFrame, max_lag: int = 48, value: str = "net") -> DataFrame:
    """Autocorrelation at lags 1..max_lag with the Bartlett 95% band, one row per lag."""
    sums = acf_sums(series, max_lag, value)
    stacked = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(1, max_lag + 1)])
    long = sums.select("station", "n", "s0", F.inline(stacked))
    long = long.withColumn("acf", F.when(F.col("s0") != 0, F.col("s") / F.col("s0")))
    prior = Window.partitionBy("station").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(prior), F.lit(0.0))
    band = F.lit(Z95_BAND) * F.sqrt((F.lit(1.0) + 2 * cum) / F.col("n"))
    return long.select("station", F.col("lag").cast("int"), "acf",
                       F.when(F.col("acf").isNotNull() | (F.col("lag") == 1), band).alias("band"), F.col("n").cast("bigint"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[1..K] (r[0] = 1 implied)."""
    k_max = len(r)
    out = np.full(k_max, np.nan)
    phi = np.zeros(k_max + 1)
    rho = np.concatenate([[1.0], r])
    v = 1.0
    for k in range(1, k_max + 1):
        if k == 1:
            a = rho[1]
        else:
            a = (rho[k] - np.dot(phi[1:k], rho[k - 1:0:-1])) / v
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        v = v * (1 - a * a)
        out[k - 1] = a
        if v <= 0:
            break
    return out


def pacf(acf_rows: DataFrame) -> DataFrame:
    """Partial autocorrelation per station and lag from its acf rows (Durbin-Levinson)."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype="float64")
        vals = np.full(len(r), np.nan) if np.isnan(r).any() else _durbin_levinson(r)
        return pd.DataFrame({"station": pdf["station"].to_numpy(), "lag": pdf["lag"].to_numpy(dtype="int32"),
                             "pacf": vals})
    return (acf_rows.select("station", "lag", F.col("acf").cast("double").alias("acf"))
            .groupBy("station").applyInPandas(solve, "station string, lag int, pacf double"))


def seasonality(acf_rows: DataFrame, periods=range(2, 25)) -> DataFrame:
    """Candidate periods that are a significant local peak of the acf."""
    w = Window.partitionBy("station").orderBy("lag")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(prior), F.lit(0.0))
    x = acf_rows.select("station", "lag", "acf", "n", F.lag("acf", 1).over(w).alias("prev"),
                        F.lead("acf", 1).over(w).alias("next"), cum.alias("cum"))
    band = F.lit(Z95_TEST) * F.sqrt((F.lit(1.0) + 2 * F.col("cum")) / F.col("n"))
    peak = (F.col("acf") > F.col("prev")) & (F.col("acf") > F.col("next")) & (F.abs(F.col("acf")) > band)
    lo, hi = min(periods), max(periods)
    return (x.where(F.col("lag").between(lo, hi))
            .select("station", F.col("lag").cast("int").alias("period"), "acf",
                    F.coalesce(peak, F.lit(False)).alias("is_seasonal")))


def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def adf_one(y: np.ndarray, max_lag: int | None = None):
    """ADF test with constant and trend; lag order by AIC on a common sample.

    Returns (lags, nobs, stat, crit_5pct, stationary).
    """
    y = np.asarray(y, dtype="float64")
    n = len(y)
    if max_lag is None:
        max_lag = int(np.floor(12 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 3))
    dy = np.diff(y)

    def design(p: int, start: int):
        # rows t = start..n-2 of dy (dy[t] = y[t+1] - y[t]); regressors const, trend, y[t], dy[t-1..t-p]
        idx = np.arange(start, len(dy))
        cols = [np.ones(len(idx)), idx.astype("float64") + 1.0, y[idx]]
        for j in range(1, p + 1):
            cols.append(dy[idx - j])
        return dy[idx], np.column_stack(cols)

    # Every candidate uses the common sample, so one cross-product matrix of
    # the largest design serves all of them: each fit is a small solve.
    target, X_all = design(max_lag, max_lag)
    G = X_all.T @ X_all
    c = X_all.T @ target
    yy = float(target @ target)
    m = len(target)
    best_p, best_aic = 0, np.inf
    for p in range(0, max_lag + 1):
        k = 3 + p
        if m <= k:
            continue
        beta = np.linalg.lstsq(G[:k, :k], c[:k], rcond=None)[0]
        sigma2 = max(yy - float(beta @ c[:k]), 0.0) / m
        aic = -np.inf if sigma2 <= 0 else m * (np.log(2 * np.pi * sigma2) + 1) + 2 * k
        if aic < best_aic:
            best_aic, best_p = aic, p
    target, X = design(best_p, best_p)
    m, k = X.shape
    beta, resid = _ols(target, X)
    dof = m - k
    if dof <= 0:
        return best_p, m, float("nan"), float("nan"), False
    s2 = float(resid @ resid) / dof
    xtx_inv = np.linalg.pinv(X.T @ X)
    se = np.sqrt(s2 * xtx_inv[2, 2]) if s2 > 0 else 0.0
    stat = float(beta[2] / se) if se > 0 else float("nan")
    b0, b1, b2, b3 = ADF_CT_5PCT
    crit = b0 + b1 / m + b2 / m ** 2 + b3 / m ** 3
    return best_p, m, stat, crit, bool(stat < crit)


ADF_SCHEMA = "station string, lags int, nobs bigint, stat double, crit_5pct double, stationary boolean"


def adf(series: DataFrame, value: str = "net") -> DataFrame:
    """Augmented Dickey-Fuller test per station."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        lags, nobs, stat, crit, ok = adf_one(pdf[value].to_numpy(dtype="float64"))
        return pd.DataFrame({"station": [pdf["station"].iloc[0]], "lags": [lags], "nobs": [nobs],
                             "stat": [stat], "crit_5pct": [crit], "stationary": [ok]})
    return spread(series.select("station", "ts", value), "station").groupBy("station").applyInPandas(run, ADF_SCHEMA)


def decompose(series: DataFrame, period: int = 24, value: str = "net") -> DataFrame:
    """Additive decomposition: centred moving-average trend, phase means, residual.

    For an even period the moving average spans ``period + 1`` rows with
    half weights at both ends; positions without a full window have no trend.
    """
    if period % 2:
        raise ValueError("period must be even")
    half = period // 2
    w = _w()
    n_all = Window.partitionBy("station")
    y = F.col(value).cast("double")
    frame = w.rowsBetween(-half, half)
    x = series.select("station", "ts", F.col(value), F.row_number().over(w).alias("pos"),
                      F.count(F.lit(1)).over(n_all).alias("n"),
                      F.sum(y).over(frame).alias("_s"), F.lag(y, half).over(w).alias("_a"),
                      F.lead(y, half).over(w).alias("_b"))
    full = (F.col("pos") > half) & (F.col("pos") <= F.col("n") - half)
    trend = F.when(full, (F.col("_s") - 0.5 * (F.col("_a") + F.col("_b"))) / F.lit(float(period)))
    x = x.select("station", "ts", value, "pos", trend.alias("trend"),
                 F.pmod(F.col("pos") - 1, F.lit(period)).alias("phase"))
    phase_mean = (x.where(F.col("trend").isNotNull())
                  .groupBy("station", "phase").agg(F.avg(F.col(value) - F.col("trend")).alias("pm")))
    centred = phase_mean.withColumn("seasonal", F.col("pm") - F.avg("pm").over(Window.partitionBy("station")))
    out = x.join(centred.select("station", "phase", "seasonal"), ["station", "phase"], "left")
    return out.select("station", "ts", F.col(value).alias(value), "trend", "seasonal",
                      (F.col(value) - F.col("trend") - F.col("seasonal")).alias("residual"))


def residual_diagnostics(decomposed: DataFrame, lags: int = 10) -> DataFrame:
    """Moments, largest standardised residual and acf at lags 1..lags per station."""
    r = decomposed.where(F.col("residual").isNotNull()).select("station", "ts", "residual")
    sums = acf_sums(r, lags, "residual", F.first("mean").alias("mean"), F.stddev_samp("yc").alias("std"),
                    F.skewness("yc").alias("skewness"), F.kurtosis("yc").alias("kurtosis"), F.max(F.abs("yc")).alias("max_dev"))
    acfs = F.array(*[F.when(F.col("s0") != 0, F.col(f"s{k}") / F.col("s0")) for k in range(1, lags + 1)])
    return sums.select("station", F.col("n").cast("bigint"), "mean", "std", "skewness", "kurtosis",
                       F.when(F.col("std") > 0, F.col("max_dev") / F.col("std")).alias("max_abs_z"), acfs.alias("acf"))
