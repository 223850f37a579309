"""Seasonal ARIMA with regressors, fitted per station by exact maximum likelihood.

The differenced series, less its regressors, is a multiplicative seasonal ARMA process. In state-space form with
one source of error (Hyndman, Koehler, Ord and Snyder 2008) the unknown start state is normal with a known
variance, and given it every innovation follows from the data. Integrating the start state out gives the value
that a Kalman filter would reach, but with filters over the whole series in place of a loop over its hours.

Coefficients are searched through partial autocorrelations (Monahan 1984), so every model tried
is stationary and invertible. Regression coefficients follow by generalised least squares.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.partitioning import spread

FIT_SCHEMA = ("station string, p int, d int, q int, sp int, sd int, sq int, period int, nobs bigint, "
              "sigma2 double, log_likelihood double, aic double, params map<string,double>")
INTERVAL_SCHEMA = "station string, h int, ts timestamp_ntz, forecast double, se double, lower double, upper double, order_json string"
#: Rounds of coefficients and regression, each given the other; more change neither noticeably.
ROUNDS = 2


@dataclass(frozen=True)
class Order:
    """(p, d, q) and (sp, sd, sq) of the season of ``period`` hours."""

    p: int = 1
    d: int = 1
    q: int = 1
    sp: int = 1
    sd: int = 0
    sq: int = 1
    period: int = 24

    def difference(self, x: np.ndarray) -> np.ndarray:
        for _ in range(self.sd):
            x = x[self.period:] - x[:-self.period]
        return np.diff(x, n=self.d, axis=0)

    def lost(self) -> int:
        return self.d + self.sd * self.period

    def differencing(self) -> np.ndarray:
        """Coefficients of the differencing polynomial, from lag 0."""
        season = np.r_[1.0, np.zeros(self.period - 1), -1.0]
        out = np.ones(1)
        for factor in [np.array([1.0, -1.0])] * self.d + [season] * self.sd:
            out = np.convolve(out, factor)
        return out


def coefficients(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients with the given partial autocorrelations."""
    phi = np.zeros(0)
    for value in partial:
        phi = np.r_[phi - value * phi[::-1], value]
    return phi


@dataclass
class Polynomial:
    """Product of 1 + c1 B + c2 B^2 + ... in plain lags and in lags of ``period``."""

    plain: np.ndarray
    seasonal: np.ndarray
    period: int

    def full(self) -> np.ndarray:
        """Coefficients of the product from lag 0."""
        long = np.zeros(len(self.seasonal) * self.period + 1)
        long[0], long[self.period::self.period] = 1.0, self.seasonal
        return np.convolve(np.r_[1.0, self.plain], long)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Filter ``x`` along its first axis, with zeros before its start."""
        out = x.copy()
        for lag, c in enumerate(self.full()):
            if lag and c:
                out[lag:] += c * x[:-lag]
        return out

    def undo(self, x: np.ndarray) -> np.ndarray:
        """The inverse of :meth:`apply`. 1 / (1 - rB) is the product of 1 + r^k B^k over the powers k of two."""
        for coefficients, step in ((self.plain, 1), (self.seasonal, self.period)):
            for power in np.roots(np.r_[1.0, coefficients]):
                shift = step
                while shift < len(x) and abs(power) > 1e-18:
                    x = np.concatenate([x[:shift], x[shift:] + power * x[:-shift]])
                    power, shift = power * power, 2 * shift
        return x.real


@dataclass
class Model:
    """Seasonal ARMA process in state-space form, made ready for series of ``n`` values."""

    ar: Polynomial
    ma: Polynomial
    n: int
    response: np.ndarray = field(init=False)
    solved: np.ndarray = field(init=False)
    log_det: float = field(init=False)

    def __post_init__(self):
        ar, ma = self.ar.full()[1:], self.ma.full()[1:]
        size = max(len(ar), len(ma))
        ar, ma = np.r_[ar, np.zeros(size - len(ar))], np.r_[ma, np.zeros(size - len(ma))]
        move = np.eye(size, k=1)
        if size:
            move[:, 0] -= ar
        start, power = np.outer(ma - ar, ma - ar), move
        # The start state's variance sums the effect of all earlier innovations; each step doubles their number.
        for _ in range(40):
            more = power @ start @ power.T
            start, power = start + more, power @ power
            if not np.abs(more).max(initial=0) > 1e-12 * np.abs(start).max(initial=0):
                break
        impulse = self.ma.undo(np.r_[1.0, np.zeros(self.n - 1)])
        # How each part of the start state shows in the innovations: the same impulse, each time an hour later.
        self.response = np.zeros((size, self.n))
        for i in range(min(size, self.n)):
            self.response[i, i:] = impulse[: self.n - i]
        inner = np.eye(size) + start @ (self.response @ self.response.T)
        self.solved = np.linalg.solve(inner, start)
        self.log_det = float(np.linalg.slogdet(inner)[1])

    def innovations(self, w: np.ndarray) -> np.ndarray:
        """Innovations of ``w`` (one or more columns) from a start state of 0."""
        return self.ma.undo(self.ar.apply(w))

    def products(self, e: np.ndarray) -> np.ndarray:
        """Cross products of innovations once the start state is integrated out."""
        shown = self.response @ e
        return e.T @ e - shown.T @ self.solved @ shown

    def log_likelihood(self, total: float) -> tuple[float, float]:
        """Log-likelihood at the best innovation variance, and that variance."""
        sigma2 = max(total / self.n, 1e-300)
        return -0.5 * (self.n * (np.log(2 * np.pi * sigma2) + 1) + self.log_det), sigma2


def polynomials(order: Order, values: np.ndarray) -> tuple[Polynomial, Polynomial]:
    """AR and MA polynomials from unbounded search values."""
    phi, theta, seasonal_phi, seasonal_theta = (coefficients(x) for x in np.split(np.tanh(values), np.cumsum([order.p, order.q, order.sp])))
    return Polynomial(-phi, -seasonal_phi, order.period), Polynomial(-theta, -seasonal_theta, order.period)


def minimise(f, x: np.ndarray, steps: int = 40, tol: float = 1e-6) -> np.ndarray:
    """Quasi-Newton search with numeric gradients; each step must lower ``f``."""
    def gradient(x, value):
        return np.array([(f(x + 1e-5 * unit) - value) / 1e-5 for unit in np.eye(len(x))])

    if not len(x):
        return x
    value = f(x)
    slope, curve = gradient(x, value), np.eye(len(x))
    for _ in range(steps):
        step = -curve @ slope
        if step @ slope >= 0:
            step, curve = -slope, np.eye(len(x))
        step *= min(1.0, 1.0 / max(np.abs(step).max(), 1e-300))
        size = 1.0
        while not (new := f(x + size * step)) <= value + 1e-4 * size * (step @ slope) and size > 1e-6:
            size /= 3
        if size <= 1e-6 or value - new < tol:
            return x + size * step if new < value else x
        x, moved = x + size * step, size * step
        new_slope = gradient(x, new)
        turned = new_slope - slope
        if moved @ turned > 1e-12:
            rho, eye = 1 / (moved @ turned), np.eye(len(x))
            curve = (eye - rho * np.outer(moved, turned)) @ curve @ (eye - rho * np.outer(turned, moved)) + rho * np.outer(moved, moved)
        value, slope = new, new_slope
    return x


@dataclass
class Fit:
    """A fitted model with its coefficients by name."""

    order: Order
    ar: Polynomial
    ma: Polynomial
    params: dict[str, float]
    beta: np.ndarray
    nobs: int
    sigma2: float
    log_likelihood: float

    @property
    def aic(self) -> float:
        return 2 * (len(self.params) + 1) - 2 * self.log_likelihood


def fit(y: np.ndarray, X: np.ndarray | None, order: Order) -> Fit:
    """Fit ``y`` on the columns of ``X`` and a constant, with seasonal ARIMA errors.

    The constant is the mean of the differenced series. Columns that differencing leaves constant have no effect. Raises
    ``ValueError`` when the series is too short for the order.
    """
    y = np.asarray(y, float)
    X = np.zeros((len(y), 0)) if X is None else np.asarray(X, float)
    needed = order.lost() + 2 * (order.p + order.q + order.period * (order.sp + order.sq)) + X.shape[1] + 10
    if len(y) < needed:
        raise ValueError(f"{len(y)} values are too few for this order; it needs {needed}")
    w = order.difference(y)
    columns = np.column_stack([np.ones(len(w)), order.difference(X)])
    beta = np.linalg.lstsq(columns, w, rcond=None)[0]
    values = np.full(order.p + order.q + order.sp + order.sq, 0.1)
    values[order.p : order.p + order.q] = -0.1
    for _ in range(ROUNDS):
        rest = w - columns @ beta

        def cost(values: np.ndarray) -> float:
            model = Model(*polynomials(order, np.clip(values, -4, 4)), len(rest))
            return -2 * model.log_likelihood(float(model.products(model.innovations(rest))))[0] / len(rest)

        values = np.clip(minimise(cost, values), -4, 4)
        ar, ma = polynomials(order, values)
        model = Model(ar, ma, len(w))
        products = model.products(model.innovations(np.column_stack([w, columns])))
        beta = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-10)[0]
    total = products[0, 0] - 2 * beta @ products[1:, 0] + beta @ products[1:, 1:] @ beta
    log_likelihood, sigma2 = model.log_likelihood(float(total))
    params = dict(zip(["const", *(f"x{i}" for i in range(X.shape[1]))], beta.tolist()))
    for kind, part in (("ar.L", -ar.plain), ("ma.L", ma.plain), ("ar.S", -ar.seasonal), ("ma.S", ma.seasonal)):
        params |= {f"{kind}{i}": float(c) for i, c in enumerate(part, 1)}
    return Fit(order, ar, ma, params, beta, len(w), sigma2, log_likelihood)


def forecast(found: Fit, y: np.ndarray, X: np.ndarray | None, X_future: np.ndarray | None, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts past the end of ``y`` and their standard errors."""
    order, y = found.order, np.asarray(y, float)
    join = np.zeros((len(y) + horizon, 0)) if X is None else np.vstack([X, X_future])
    rest = y - join[: len(y)] @ found.beta[1:]
    w = order.difference(rest) - found.beta[0]
    model = Model(found.ar, found.ma, len(w))
    e = model.innovations(w)
    e = e - (model.solved @ (model.response @ e)) @ model.response
    w, e, ar, ma = list(w), list(e), found.ar.full(), found.ma.full()
    differencing, levels = order.differencing(), list(rest)
    for _ in range(horizon):
        e.append(0.0)
        w.append(0.0)
        w[-1] = float(ma @ np.array(e[-len(ma):])[::-1] - ar[1:] @ np.array(w[-len(ar):-1])[::-1])
        levels.append(w[-1] + found.beta[0] - (differencing[1:] @ np.array(levels[-len(differencing) + 1:])[::-1] if len(differencing) > 1 else 0.0))
    # Effect of one innovation on the levels that follow it.
    weights, whole = np.r_[ma, np.zeros(horizon)][:horizon], np.convolve(ar, differencing)[1:]
    for h in range(1, horizon):
        before = weights[max(0, h - len(whole)) : h][::-1]
        weights[h] -= whole[: len(before)] @ before
    return np.array(levels[len(y):]) + join[len(y):] @ found.beta[1:], np.sqrt(found.sigma2 * np.cumsum(weights ** 2))


class HourlyRegressors:
    """Regressors that all stations share: one row per hour, so they are sent to the tasks whole.

    Missing values count as the column's mean.
    """

    def __init__(self, hourly: DataFrame, columns: tuple[str, ...]):
        table = hourly.select("ts", *columns).toPandas().drop_duplicates("ts").set_index("ts").astype("float64")
        self.table = hourly.sparkSession.sparkContext.broadcast(table.fillna(table.mean()).fillna(0.0))

    def at(self, ts: pd.Series) -> np.ndarray:
        return self.table.value.reindex(ts).ffill().bfill().to_numpy()


def sarimax_fits(series: DataFrame, regressors: HourlyRegressors | None, order: Order) -> DataFrame:
    """Fit every station of ``series`` (station, ts, net); a station that is too short keeps a row without coefficients."""
    names = [c.split()[0] for c in FIT_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        row = dict.fromkeys(names) | {"station": pdf["station"].iloc[0], "nobs": len(pdf)}
        try:
            found = fit(pdf["net"].to_numpy(float), regressors.at(pdf["ts"]) if regressors else None, order)
            row |= vars(order) | {c: getattr(found, c) for c in ("nobs", "sigma2", "log_likelihood", "aic", "params")}
        except ValueError:
            pass
        return pd.DataFrame([row]).astype({c: "Int32" for c in vars(order)})

    return spread(series.select("station", "ts", "net"), "station").groupBy("station").applyInPandas(run, FIT_SCHEMA)


def forecast_intervals(history: DataFrame, future: DataFrame, regressors: HourlyRegressors | None, order: Order, z: float = 1.96) -> DataFrame:
    """Fit on ``history`` (station, ts, net) and forecast the hours of ``future`` (station, ts) with bounds.

    A station whose history can't be fitted keeps its hours, without a forecast.
    """
    rows = history.select("station", "ts", F.col("net").cast("double").alias("net"), F.lit(False).alias("later")).unionAll(
        future.select("station", "ts", F.lit(None).cast("double"), F.lit(True)))
    label = json.dumps({"order": [order.p, order.d, order.q], "seasonal": [order.sp, order.sd, order.sq, order.period]})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        past, later = pdf[~pdf["later"]], pdf[pdf["later"]]
        level = se = np.full(len(later), np.nan)
        X, X_later = (regressors.at(part["ts"]) for part in (past, later)) if regressors else (None, None)
        try:
            if len(later):
                y = past["net"].to_numpy(float)
                level, se = forecast(fit(y, X, order), y, X, X_later, len(later))
        except ValueError:
            pass
        return pd.DataFrame({"station": later["station"].to_numpy(), "h": np.arange(1, len(later) + 1, dtype="int32"), "ts": later["ts"].to_numpy(),
                             "forecast": level, "se": se, "lower": level - z * se, "upper": level + z * se, "order_json": label})

    return spread(rows, "station").groupBy("station").applyInPandas(run, INTERVAL_SCHEMA)
