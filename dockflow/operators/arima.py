"""Choosing a seasonal ARIMA order per station, with fits by two-stage least squares.

The fit follows Hannan and Rissanen (1982): a long autoregression estimates
the innovations, then the differenced series is regressed on its own lags,
the lagged innovations and the (differenced) regressors. Seasonal terms are
entered as the lags ``k s`` and ``k s + i`` of a multiplicative model without
the product constraint. AIC uses the Gaussian likelihood of the residuals.
Order search follows the stepwise procedure of Hyndman and Khandakar (2008),
comparing every candidate on one common sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dockflow.operators.partitioning import spread

FIT_SCHEMA = ("station string, p int, d int, q int, sp int, sd int, sq int, period int, nobs bigint, "
              "sigma2 double, aic double, models_tried int, params map<string,double>")


def _lags(order: int, seasonal: int, period: int) -> list[int]:
    lags = set(range(1, order + 1))
    for k in range(1, seasonal + 1):
        lags.add(k * period)
        lags.update(k * period + i for i in range(1, order + 1))
    return sorted(lags)


def _long_ar_residuals(z: np.ndarray, order: int) -> np.ndarray:
    n = len(z)
    e = np.zeros(n)
    if order <= 0 or n <= 2 * order + 1:
        return z - z.mean()
    X = np.column_stack([np.ones(n - order)] + [z[order - j:n - j] for j in range(1, order + 1)])
    beta = np.linalg.lstsq(X, z[order:], rcond=None)[0]
    e[order:] = z[order:] - X @ beta
    return e


class ArimaFit:
    """Result of one fit: coefficients by name, innovation variance and AIC."""

    def __init__(self, p, d, q, sp, sq, period, ar_lags, ma_lags, beta, names, sigma2, nobs, aic, resid):
        self.p, self.d, self.q, self.sp, self.sq, self.period = p, d, q, sp, sq, period
        self.ar_lags, self.ma_lags = ar_lags, ma_lags
        self.beta, self.names = beta, names
        self.sigma2, self.nobs, self.aic, self.resid = sigma2, nobs, aic, resid

    def params(self) -> dict[str, float]:
        return {n: float(b) for n, b in zip(self.names, self.beta)}


def fit_arima(y, X=None, p=1, d=1, q=1, sp=0, sq=0, period=24, start: int | None = None,
              long_order: int | None = None, innovations: np.ndarray | None = None) -> ArimaFit:
    """Fit ARIMA(p, d, q)(sp, 0, sq, period) with optional regressors ``X`` (n x k).

    ``innovations`` (with its ``long_order``) lets an order search reuse one
    long-autoregression residual series for every candidate.
    """
    if d not in (0, 1):
        raise ValueError("d must be 0 or 1")
    y = np.asarray(y, dtype="float64")
    z = np.diff(y, n=d) if d else y.copy()
    Xd = None
    if X is not None:
        X = np.nan_to_num(np.asarray(X, dtype="float64"))  # a missing reading enters as 0
    if X is not None and X.shape[1]:
        Xd = np.diff(X, n=d, axis=0) if d else X
    ar_lags, ma_lags = _lags(p, sp, period), _lags(q, sq, period)
    if long_order is None:
        long_order = max(10, (max(ar_lags + ma_lags) if ar_lags or ma_lags else 0) + 2)
    e = innovations if innovations is not None else _long_ar_residuals(z, long_order)
    first = max([0] + ar_lags + ma_lags) + long_order
    if start is not None:
        first = max(first, start)
    n = len(z)
    if n - first <= 5:
        raise ValueError("series too short for this order")
    idx = np.arange(first, n)
    cols, names = [np.ones(len(idx))], ["const"]
    if Xd is not None:
        cols += [Xd[idx, j] for j in range(Xd.shape[1])]
        names += [f"x{j}" for j in range(Xd.shape[1])]
    cols += [z[idx - L] for L in ar_lags]
    names += [f"ar.L{L}" for L in ar_lags]
    cols += [e[idx - L] for L in ma_lags]
    names += [f"ma.L{L}" for L in ma_lags]
    A = np.column_stack(cols)
    beta = np.linalg.lstsq(A, z[idx], rcond=None)[0]
    resid = z[idx] - A @ beta
    m = len(idx)
    sigma2 = float(resid @ resid) / m
    k = A.shape[1] + 1
    aic = float(m * (np.log(2 * np.pi * max(sigma2, 1e-300)) + 1) + 2 * k)
    return ArimaFit(p, d, q, sp, sq, period, ar_lags, ma_lags, beta, names, sigma2, m, aic, resid)


def seasonal_strength(y: np.ndarray, period: int) -> float:
    """Share of the detrended variance that a fixed season explains, from 0 to 1 (Wang, Smith and Hyndman 2006)."""
    width = period + 1 - period % 2
    ends = np.r_[0.5, np.ones(width - 2), 0.5] if period % 2 == 0 else np.ones(width)
    trend = np.convolve(y, ends / ends.sum(), "valid")
    rest = y[width // 2 : width // 2 + len(trend)] - trend
    place = np.arange(len(rest)) % period
    season = (np.bincount(place, rest, period) / np.maximum(np.bincount(place, minlength=period), 1))[place]
    return max(0.0, 1.0 - np.var(rest - season) / np.var(rest)) if np.var(rest) > 0 else 0.0


def is_stationary(y: np.ndarray) -> bool:
    """Whether the test of Kwiatkowski, Phillips, Schmidt and Shin (1992) keeps a constant level at 5 per cent."""
    e = y - y.mean()
    lags = int(3 * np.sqrt(len(e)) / 13)
    spread_out = e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))
    return bool(np.sum(np.cumsum(e) ** 2) < 0.463 * len(e) * spread_out) or not e.any()


def choose_differences(y: np.ndarray, period: int, d: int | None = None) -> tuple[int, int]:
    """How often to difference: plainly, unless ``d`` says so, and by season."""
    seasonal = int(len(y) > 3 * period and seasonal_strength(y, period) > 0.64)
    if seasonal:
        y = y[period:] - y[:-period]
    return int(not is_stationary(y)) if d is None else d, seasonal


def stepwise_search(y, X=None, d=1, period=24, max_p=7, max_q=7, max_sp=1, max_sq=1, seasonal=True):
    """Stepwise AIC search over (p, q, sp, sq); returns (best fit, models tried)."""
    top = max(_lags(max_p, max_sp, period) + _lags(max_q, max_sq, period) + [0])
    long_order = max(10, top + 2)
    start = top + long_order
    y = np.asarray(y, dtype="float64")
    z = np.diff(y, n=d) if d else y
    shared = _long_ar_residuals(z, long_order)
    cache: dict[tuple, ArimaFit | None] = {}

    def get(o):
        if o not in cache:
            p, q, sp, sq = o
            ok = 0 <= p <= max_p and 0 <= q <= max_q and 0 <= sp <= max_sp and 0 <= sq <= max_sq
            if not seasonal and (sp or sq):
                ok = False
            try:
                cache[o] = fit_arima(y, X, p, d, q, sp, sq, period, start, long_order, shared) if ok else None
            except (ValueError, np.linalg.LinAlgError):
                cache[o] = None
        return cache[o]

    starts = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)] if seasonal else \
        [(2, 2, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0)]
    fits = [(o, get(o)) for o in starts]
    fits = [(o, f) for o, f in fits if f is not None]
    best_o, best = min(fits, key=lambda t: t[1].aic)
    improved = True
    while improved:
        improved = False
        p, q, sp, sq = best_o
        neighbours = [(p + a, q + b, sp, sq) for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1))]
        neighbours += [(p, q, sp + a, sq + b) for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1))]
        for o in neighbours:
            f = get(o)
            if f is not None and f.aic < best.aic - 1e-9:
                best_o, best, improved = o, f, True
    return best, sum(1 for f in cache.values() if f is not None)


def _fit_row(station, fit: ArimaFit, sd: int, tried: int) -> dict:
    return {"station": station, "p": fit.p, "d": fit.d, "q": fit.q, "sp": fit.sp, "sd": sd, "sq": fit.sq,
            "period": fit.period, "nobs": fit.nobs, "sigma2": fit.sigma2, "aic": fit.aic,
            "models_tried": tried, "params": fit.params()}


def _unfit(pdf: pd.DataFrame) -> pd.DataFrame:
    """The row of a station whose series can't be fitted: no order, no coefficients."""
    row = dict.fromkeys(FIT_SCHEMA_COLUMNS) | {"station": pdf["station"].iloc[0], "nobs": len(pdf), "models_tried": 0}
    return pd.DataFrame([row]).astype({c: "Int32" for c in ("p", "d", "q", "sp", "sd", "sq", "period")})


def auto_arima(series: DataFrame, period: int = 24, d: int | None = 1, max_p: int = 7, max_q: int = 7) -> DataFrame:
    """Stepwise AIC order search per station; the winning fit, one row per station.

    A series with a strong fixed season is differenced by season first. Without ``d``, a test for a
    constant level decides on plain differencing.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ts")["net"].to_numpy(dtype="float64")
        try:
            plain, seasonal = choose_differences(y, period, d)
            if seasonal:
                y = y[period:] - y[:-period]
            fit, tried = stepwise_search(y, None, plain, period, max_p, max_q)
        except (ValueError, np.linalg.LinAlgError):
            return _unfit(pdf)
        return pd.DataFrame([_fit_row(pdf["station"].iloc[0], fit, seasonal, tried)])
    return spread(series.select("station", "ts", "net"), "station").groupBy("station").applyInPandas(run, FIT_SCHEMA)


FIT_SCHEMA_COLUMNS = [c.split()[0] for c in FIT_SCHEMA.split(", ")]
