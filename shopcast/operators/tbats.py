"""Grouped TBATS forecasting of daily series.

Model (De Livera, Hyndman and Snyder, 2011), per series:

    y(w)[t] = l[t-1] + phi b[t-1] + sum_ij s[i,j,t-1] + d[t]      (Box-Cox y(w))
    l[t]    = l[t-1] + phi b[t-1] + alpha d[t]
    b[t]    = phi b[t-1] + beta d[t]
    s[ij,t] =  s[ij,t-1] cos L + s*[ij,t-1] sin L + gamma1[i] d[t],  L = 2 pi j / period[i]
    s*[ij,t]= -s[ij,t-1] sin L + s*[ij,t-1] cos L + gamma2[i] d[t]
    d[t]    = sum_i ar[i] d[t-i] + sum_i ma[i] e[t-i] + e[t]

In state-space form y = w'x[t-1] + e[t], x[t] = F x[t-1] + g e[t]; the last
values of d and e are part of the state.  With D = F - g w', errors are
y[t] - sum_k w' D^k g y[t-1-k] - w' D^(t-1) x0, and the initial state x0 is the
least-squares solution.  Parameters minimise n ln(SSE) - 2 (omega - 1) sum(ln y)
over models whose D has no eigenvalue beyond 1.

The structure is chosen per series.  Harmonics come from regressions on Fourier
terms, compared by BIC.  Trend, damping and Box-Cox are a grid of candidates.
ARMA orders come from the residuals of each candidate: a long autoregression
estimates the innovations, regressions on past residuals and innovations give
orders and starting values, and the whole model is fitted again; BIC decides
whether the ARMA part stays.  Of the candidates the lowest AIC wins.  Box-Cox is off when any value is <= 0, and a period is dropped when
the series is shorter than two of its cycles.

The h-step variance is sigma^2 (1 + sum_{j<h} c_j^2) with c_j = w' F^(j-1) g;
bounds use +-1.281552 and +-1.959964 standard deviations and are transformed
back.

Spark runs one task per (series, candidate): every candidate of every series
is fitted in parallel, and each task holds one series, whose length is bounded
by the calendar, not by the number of lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.optimize import minimize

Z80, Z95 = 1.281552, 1.959964
#: Most harmonics of one period, and most autoregressive and moving-average terms.
MOST_HARMONICS, MOST_ARMA = 6, 2
#: Candidates: (trend, damped, boxcox, harmonics per period or None to choose them).
CANDIDATES = tuple((trend, trend == "damped", boxcox, None) for boxcox in (False, True) for trend in ("none", "linear", "damped"))


class Structure(NamedTuple):
    """What a model consists of, without its parameters."""

    trend: bool
    damped: bool
    boxcox: bool
    periods: tuple[float, ...]
    harmonics: tuple[int, ...]
    ar: int = 0
    ma: int = 0

    @property
    def plain_states(self) -> int:
        """States but those of the ARMA errors."""
        return 1 + self.trend + 2 * sum(self.harmonics)

    @property
    def parameters(self) -> int:
        return 1 + self.trend + self.damped + 2 * len(self.periods) + self.boxcox + self.ar + self.ma


class Parameters(NamedTuple):
    alpha: float
    beta: float
    phi: float
    gammas: np.ndarray
    lam: float
    ar: np.ndarray
    ma: np.ndarray


def _logistic(u: float) -> float:
    return 1.0 / (1.0 + math.exp(-max(min(u, 50.0), -50.0)))


def _from_partial(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients with the given partial autocorrelations; stationary if those are within 1."""
    found = np.zeros(0)
    for r in partial:
        found = np.append(found - r * found[::-1], r)
    return found


def _to_partial(coefficients: np.ndarray) -> np.ndarray:
    """The partial autocorrelations behind autoregressive coefficients, kept within 0.95."""
    found, left = [], np.asarray(coefficients, float)
    while len(left):
        r = float(np.clip(left[-1], -0.95, 0.95))
        found.append(r)
        left = (left[:-1] + r * left[:-1][::-1]) / (1 - r * r)
    return np.array(found[::-1])


def _parameters(theta: np.ndarray, s: Structure) -> Parameters:
    """Parameters within their bounds from unbounded numbers."""
    values = iter(theta)
    alpha = _logistic(next(values))
    beta = alpha * _logistic(next(values)) if s.trend else 0.0
    phi = 0.8 + 0.2 * _logistic(next(values)) if s.damped else float(s.trend)
    gammas = np.array([0.05 * math.tanh(next(values)) for _ in range(2 * len(s.periods))])
    lam = _logistic(next(values)) if s.boxcox else 1.0
    ar = _from_partial(np.tanh([next(values) for _ in range(s.ar)]))
    ma = -_from_partial(np.tanh([next(values) for _ in range(s.ma)]))
    return Parameters(alpha, beta, phi, gammas, lam, ar, ma)


def _matrices(s: Structure, p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """F, w and g of the state-space form."""
    plain = s.plain_states
    size = plain + s.ar + s.ma
    step, w, g = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    step[0, 0], w[0], g[0] = 1.0, 1.0, p.alpha
    at = 1
    if s.trend:
        step[0, 1] = step[1, 1] = w[1] = p.phi
        g[1], at = p.beta, 2
    for i, (period, count) in enumerate(zip(s.periods, s.harmonics, strict=True)):
        for j in range(1, count + 1):
            angle = 2.0 * math.pi * j / period
            step[at, at] = step[at + 1, at + 1] = math.cos(angle)
            step[at, at + 1], step[at + 1, at] = math.sin(angle), -math.sin(angle)
            w[at], g[at : at + 2] = 1.0, p.gammas[2 * i : 2 * i + 2]
            at += 2
    past = np.concatenate([p.ar, p.ma])
    w[plain:] = past
    step[:plain, plain:] = np.outer(g[:plain], past)
    if s.ar:
        step[plain, plain:], g[plain] = past, 1.0
        step[range(plain + 1, plain + s.ar), range(plain, plain + s.ar - 1)] = 1.0
    if s.ma:
        first = plain + s.ar
        g[first] = 1.0
        step[range(first + 1, size), range(first, size - 1)] = 1.0
    return step, w, g


def _errors(y: np.ndarray, step: np.ndarray, w: np.ndarray, g: np.ndarray, plain: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors under the best initial state, and that state.  ARMA errors start at zero."""
    rows, power = w[None, :], step - np.outer(g, w)
    while len(rows) < len(y):
        rows, power = np.concatenate([rows, rows @ power]), power @ power
    rows = rows[: len(y)]
    errors = y.copy()
    errors[1:] -= np.convolve(rows[:-1] @ g, y[:-1])[: len(y) - 1]
    start, *_ = np.linalg.lstsq(rows[:, :plain], errors, rcond=None)
    return errors - rows[:, :plain] @ start, np.append(start, np.zeros(len(w) - plain))


def _transformed(y: np.ndarray, s: Structure, lam: float) -> np.ndarray:
    return np.expm1(lam * np.log(y)) / lam if s.boxcox else y


def _fit(y: np.ndarray, s: Structure, start: np.ndarray) -> dict:
    """The best parameters of one structure."""
    n, sum_log = len(y), float(np.log(y).sum()) if s.boxcox else 0.0
    scale = 1.0 if s.boxcox else max(float(np.std(y)), 1e-12)

    def objective(theta: np.ndarray) -> float:
        p = _parameters(theta, s)
        step, w, g = _matrices(s, p)
        beyond = np.abs(np.linalg.eigvals(step - np.outer(g, w))).max() - 1.0
        if beyond > 0.05:
            return math.inf
        errors, _ = _errors(_transformed(y, s, p.lam) / scale, step, w, g, s.plain_states)
        sse = float(errors @ errors)
        return math.log(max(sse, 1e-300)) - 2.0 * (p.lam - 1.0) * sum_log / n + 1e4 * max(beyond - 1e-6, 0.0) ** 2

    theta, value, converged = np.asarray(start, float), math.inf, False
    for _ in range(5):
        before = value
        theta, value, _ = minimize(objective, theta, max_iter=150, gtol=1e-5, ftol=1e-8)
        # The best parameters often lie on a bound, where gradients don't vanish; a fresh start that gains nothing tells.
        converged = before - value < 1e-5
        if converged:
            break
    p = _parameters(theta, s)
    while np.abs(np.linalg.eigvals(_matrices(s, p)[0] - np.outer(*_matrices(s, p)[:0:-1]))).max() > 1.0 + 1e-6:
        p = p._replace(gammas=0.9 * p.gammas, beta=0.9 * p.beta)
        if np.abs(p.gammas).max(initial=0.0) + p.beta < 1e-9:
            break
    step, w, g = _matrices(s, p)
    values = _transformed(y, s, p.lam)
    errors, x = _errors(values, step, w, g, s.plain_states)
    for e in errors:
        x = step @ x + g * e
    sse = float(errors @ errors)
    aic = n * math.log(max(sse, 1e-300)) - 2.0 * (p.lam - 1.0) * sum_log + 2.0 * (s.parameters + s.plain_states)
    return {"structure": s, "parameters": p, "theta": theta, "step": step, "w": w, "g": g, "last": x, "sigma2": sse / n,
            "errors": errors, "aic": aic, "converged": bool(converged)}


def _waves(y: np.ndarray, periods: Sequence[float], counts: Sequence[int]) -> tuple[np.ndarray, int]:
    """What a regression on a quadratic trend and Fourier terms leaves of the series, and its number of terms."""
    t = np.arange(len(y), dtype=float)
    angles = [2 * math.pi * j * t / p for p, k in zip(periods, counts, strict=True) for j in range(1, k + 1)]
    terms = np.column_stack([np.vander(t / len(y), 3), *(f(a) for a in angles for f in (np.cos, np.sin))])
    return y - terms @ np.linalg.lstsq(terms, y, rcond=None)[0], terms.shape[1]


def choose_harmonics(y: np.ndarray, periods: Sequence[float], most: int = MOST_HARMONICS) -> tuple[int, ...]:
    """Harmonics of each period by BIC of a regression on a quadratic trend and Fourier terms.

    Each period in turn gets the best count, from 1, given those of the others.
    """

    def bic(counts: list[int]) -> float:
        rest, terms = _waves(y, periods, counts)
        return len(y) * math.log(max(float(rest @ rest), 1e-300)) + terms * math.log(len(y))

    counts = [1] * len(periods)
    for i, period in enumerate(periods):
        tried = range(1, max(min(most, math.ceil(period / 2) - 1), 1) + 1)
        counts[i] = min(tried, key=lambda k: bic([*counts[:i], k, *counts[i + 1 :]]))
    return tuple(counts)


def choose_arma(errors: np.ndarray, most: int = MOST_ARMA) -> tuple[np.ndarray, np.ndarray]:
    """Autoregressive and moving-average coefficients that describe the errors best by BIC; both can be empty.

    A long autoregression estimates the innovations, which then serve as
    regressors next to the past errors (Hannan and Rissanen).
    """
    long = min(20, len(errors) // 10)
    if long < most + 1:
        return np.zeros(0), np.zeros(0)

    def lags(values: np.ndarray, count: int, skip: int) -> list[np.ndarray]:
        return [values[skip - i : len(values) - i] for i in range(1, count + 1)]

    past = np.column_stack(lags(errors, long, long))
    innovations = np.append(np.zeros(long), errors[long:] - past @ np.linalg.lstsq(past, errors[long:], rcond=None)[0])
    skip, best = long + most, None
    for p in range(most + 1):
        for q in range(most + 1):
            terms = np.column_stack([*lags(errors, p, skip), *lags(innovations, q, skip), np.zeros(len(errors) - skip)])
            found = np.linalg.lstsq(terms, errors[skip:], rcond=None)[0]
            rest = errors[skip:] - terms @ found
            bic = len(rest) * math.log(max(float(rest @ rest), 1e-300)) + (p + q) * math.log(len(rest))
            if best is None or bic < best[0]:
                best = bic, found[:p], found[p : p + q]
    return best[1], best[2]


def fit_series(values: np.ndarray, periods: Sequence[float], candidate: tuple) -> dict:
    """Fit one candidate to one series, with harmonics and ARMA errors chosen from the data."""
    trend, damped, boxcox, harmonics = candidate
    y = np.asarray(values, dtype=float)
    kept = [i for i, p in enumerate(periods) if len(y) >= 2 * p]
    used = tuple(float(periods[i]) for i in kept)
    boxcox = bool(boxcox and np.all(y > 0))
    if harmonics is None:
        counts = choose_harmonics(y, used)
    else:
        counts = tuple(min(harmonics[i], int(periods[i] // 2)) for i in kept)
    s = Structure(trend != "none", bool(trend != "none" and damped), boxcox, used, counts)
    start = [-1.0, *([-5.0] if s.trend else []), *([2.0] if s.damped else []), *[0.0] * (2 * len(used)), *([0.0] if boxcox else [])]
    model = _fit(y, s, np.array(start))
    # Autocorrelated errors can hide in a level that follows them, so they are looked for in the
    # errors of this fit and in what remains beside a fixed seasonal pattern.
    fixed = np.append(-4.0, model["theta"][1:])
    for errors, theta in ((model["errors"], model["theta"]), (_waves(_transformed(y, s, model["parameters"].lam), used, counts)[0], fixed)):
        ar, ma = choose_arma(errors)
        if len(ar) + len(ma):
            more = np.arctanh(np.concatenate([_to_partial(ar), _to_partial(-ma)]))
            richer = _fit(y, s._replace(ar=len(ar), ma=len(ma)), np.append(theta, more))
            model = min(model, richer, key=lambda m: m["aic"] + (math.log(len(y)) - 2.0) * m["structure"].parameters)
    return model


def _forecast(model: dict, h: int) -> dict[str, np.ndarray]:
    step, w, x, moved = model["step"], model["w"], model["last"], model["g"]
    lam = model["parameters"].lam
    mean, variance, sum_squares = np.empty(h), np.empty(h), 0.0
    for i in range(h):
        mean[i], variance[i] = w @ x, model["sigma2"] * (1.0 + sum_squares)
        sum_squares += float(w @ moved) ** 2
        moved, x = step @ moved, step @ x
    spread = np.sqrt(variance)

    def back(z: np.ndarray) -> np.ndarray:
        return np.exp(np.log1p(np.maximum(lam * z, -1.0 + 1e-12)) / lam) if model["structure"].boxcox else z

    bounds = {f"{side}{level}": back(mean + sign * z * spread) for level, z in ((80, Z80), (95, Z95)) for side, sign in (("low", -1), ("high", 1))}
    return {"pred": back(mean), **bounds}


def _describe(model: dict) -> dict:
    """The chosen structure as columns, and in words."""
    s, p = model["structure"], model["parameters"]
    trend = "none" if not s.trend else "damped" if s.damped else "linear"
    arma = f" arma=({s.ar},{s.ma})" if s.ar + s.ma else ""
    return {
        "model": f"trend={trend} boxcox={'on' if s.boxcox else 'off'} periods={list(s.periods)} harmonics={list(s.harmonics)}{arma}",
        "trend": trend, "damping": p.phi if s.damped else None, "box_cox": p.lam if s.boxcox else None,
        "periods": list(s.periods), "harmonics": list(s.harmonics), "ar": p.ar.tolist(), "ma": p.ma.tolist(),
        "aic": model["aic"], "converged": model["converged"],
    }


def fit_forecast_series(values: np.ndarray, h: int, periods: Sequence[float], candidate: tuple) -> dict:
    """Fit one candidate model to one series and forecast ``h`` steps."""
    model = fit_series(values, periods, candidate)
    return {**_describe(model), **{k: v.tolist() for k, v in _forecast(model, h).items()}}


STRUCTURE = {
    "model": "string", "trend": "string", "damping": "double", "box_cox": "double", "periods": "array<double>",
    "harmonics": "array<int>", "ar": "array<double>", "ma": "array<double>", "aic": "double", "converged": "boolean",
}
CURVES = ("pred", "low80", "high80", "low95", "high95")


def fit_tbats(
    series: DataFrame,
    h: int = 0,
    periods: Sequence[float] = (7, 365.25),
    by: Sequence[str] = ("segment", "measure"),
    candidates: Sequence[tuple] = CANDIDATES,
) -> DataFrame:
    """The best model of each daily series: one row with its structure and its forecast as arrays.

    ``series`` has the ``by`` keys, purchase_date, t and value, one row per day
    without gaps.  Columns: the ``by`` keys, last_day, those of ``STRUCTURE``
    (damping and box_cox are null where not used, ar and ma empty) and those of
    ``CURVES``.  Fits that did not converge are taken only if none did.  A
    series of under 14 days has no model; ``model`` says so.
    """
    by = list(by)
    spark = series.sparkSession
    numbers = spark.createDataFrame([(i,) for i in range(len(candidates))], "candidate int")
    # One copy of each calendar-sized series per candidate model, so that every
    # (series, candidate) fit is its own group and runs in its own task.
    grid = series.crossJoin(F.broadcast(numbers))
    columns = {"last_day": "date", **STRUCTURE, **dict.fromkeys(CURVES, "array<double>")}
    schema = ", ".join([*(f"{k} string" for k in by), "candidate int", *(f"{c} {kind}" for c, kind in columns.items())])

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("t")
        row = dict.fromkeys([*by, "candidate", *columns]) | {k: days[k].iloc[0] for k in [*by, "candidate"]}
        row["last_day"] = days["purchase_date"].iloc[-1]
        if len(days) < 14:
            row["model"] = f"none: {len(days)} days are too few"
        else:
            row.update(fit_forecast_series(days["value"].to_numpy(float), h, periods, candidates[int(row["candidate"])]))
        return pd.DataFrame([row])

    # Fits are CPU-bound on tiny inputs: an explicit partition count keeps
    # adaptive execution from packing many fits into a few tasks.
    parts = max(spark.sparkContext.defaultParallelism * 4, len(candidates))
    fitted = grid.repartition(parts, *by, "candidate").groupBy(*by, "candidate").applyInPandas(fit, schema)
    rank = F.struct(~F.coalesce("converged", F.lit(False)), "aic", "candidate")
    best = fitted.groupBy(*by).agg(F.min_by(F.struct(*columns), rank).alias("best"))
    return best.select(*by, "best.*")


def forecast_tbats(
    series: DataFrame,
    h: int = 365,
    periods: Sequence[float] = (7, 365.25),
    by: Sequence[str] = ("segment", "measure"),
    candidates: Sequence[tuple] = CANDIDATES,
) -> DataFrame:
    """Forecast each daily series ``h`` days past its last day with 80% and 95% bounds.

    Takes what ``fit_tbats`` takes.  Returns one row per series and step: the
    ``by`` keys, purchase_date, step (1..h), pred, low80, high80, low95, high95,
    and the chosen model's description and AIC.  A series of under 14 days gives
    one row without a forecast whose ``model`` says so.
    """
    by = list(by)
    fitted = fit_tbats(series, h, periods, by, candidates)
    steps = fitted.select(*by, "last_day", "model", "aic", F.posexplode_outer(F.arrays_zip(*CURVES)).alias("i", "f"))
    return steps.select(
        *by,
        F.date_add("last_day", F.col("i") + 1).alias("purchase_date"),
        (F.col("i") + 1).cast("int").alias("step"),
        *[F.col(f"f.{c}").alias(c) for c in CURVES],
        "model",
        "aic",
    )


def backtest(
    series: DataFrame,
    holdout: int = 90,
    periods: Sequence[float] = (7, 365.25),
    by: Sequence[str] = ("segment", "measure"),
) -> DataFrame:
    """Forecast accuracy on the last ``holdout`` days of each series.

    Each series is cut ``holdout`` days before its end, forecast over the cut
    days with ``forecast_tbats`` and compared with what happened: mean absolute
    error, mean absolute error of a seasonal-naive forecast (the last week before
    the cut, repeated) for scale, and the share of days inside the 80% and 95% bounds.
    """
    by = list(by)
    ends = series.groupBy(*by).agg(F.max("purchase_date").alias("_end"))
    cut = F.date_sub(F.col("_end"), holdout)
    train = series.join(F.broadcast(ends), by).where(F.col("purchase_date") <= cut).drop("_end")
    actual = series.join(F.broadcast(ends), by).where(F.col("purchase_date") > cut).select(*by, "purchase_date", "value")
    fc = forecast_tbats(train, h=holdout, periods=periods, by=by)
    last_week = series.join(F.broadcast(ends), by).where((F.col("purchase_date") <= cut) & (F.col("purchase_date") > F.date_sub(cut, 7)))
    naive = last_week.select(*by, F.dayofweek("purchase_date").alias("_weekday"), F.col("value").alias("naive"))
    compared = fc.join(actual, [*by, "purchase_date"]).withColumn("_weekday", F.dayofweek("purchase_date"))
    joined = compared.join(naive, [*by, "_weekday"], "left")
    err = F.abs(F.col("pred") - F.col("value"))
    inside80 = ((F.col("value") >= F.col("low80")) & (F.col("value") <= F.col("high80"))).cast("double")
    inside95 = ((F.col("value") >= F.col("low95")) & (F.col("value") <= F.col("high95"))).cast("double")
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(err).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("value"))).alias("naive_mae"),
        F.avg(inside80).alias("coverage80"),
        F.avg(inside95).alias("coverage95"),
        F.first("model").alias("model"),
    )
