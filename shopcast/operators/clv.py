"""Customer lifetime value: purchase models (MBG/NBD, BG/NBD) and the
Gamma-Gamma spend model, their scoring and their fits.

Scoring evaluates the formulas on each customer's row, where it lies: nothing
is shuffled, so the many customers who bought once are no hot key.  The
hypergeometric series (see ``functions.special``) is summed once for all
customers of a task with the same summary.

Fits:

- Purchase models: customers are reduced to weighted triples, then one
  ``applyInPandas`` task per segment maximises the penalised likelihood.
- Spend model: the likelihood sums over customers' spend cannot be reduced to
  a bounded table, so customers stay on the executors.  For a trial value of
  the scale v, every term but the last depends on per-frequency counts and
  sums of log spend; the last needs sum(ln(v + x m)) and sum(x ln(v + x m)).
  One aggregate evaluates those for a whole grid of v per segment, the driver
  profiles p and q for each v, and the grid narrows around the best v.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.frames import attach_group_values
from shopcast.functions.optimize import minimize
from shopcast.functions.special import hyp2f1_series, lgamma_np, series_terms

PENALIZER = 1e-4
PURCHASE_PARAMS = ("r", "alpha", "a", "b")
SPEND_PARAMS = ("p", "q", "v")
#: A spend scale this far from the mean spend, in logarithms, means that no finite one fits.
WIDEST = 60.0


class PurchaseModelError(ValueError):
    """The purchase model's fit did not converge."""


class SpendModelError(ValueError):
    """The fitted spend model has q <= 1, so its population mean does not exist."""


# ---------------------------------------------------------------- parameters

def stored_params(params: DataFrame, model: str, segment: str | None = "all") -> DataFrame:
    """Latest stored parameters of one model, per segment or for the one given."""
    names = PURCHASE_PARAMS if model in ("mbg", "bg") else SPEND_PARAMS
    rows = params.where(F.col("model") == model)
    latest = rows.groupBy("segment").agg(F.max(F.struct("fitted_at", *names)).alias("fit")).select("segment", *[f"fit.{n}" for n in names])
    if segment is not None:
        return latest.where(F.col("segment") == segment).drop("segment")
    return latest


def _attach(df: DataFrame, params: DataFrame, by: Sequence[str]) -> DataFrame:
    return attach_group_values(df, params, by)


# ------------------------------------------------------------ purchase model

def _purchase_score_columns(model: str, x, tx, T, t, r, alpha, a, b):
    """(p_alive, expected purchases in t periods) for MBG/NBD or BG/NBD."""
    shift = 1.0 if model == "bg" else 0.0
    log_odds = F.log(a) - F.log(b + x - shift) + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    odds = F.exp(log_odds)
    if model == "bg":
        odds = F.when(x > 0, odds).otherwise(F.lit(0.0))
    p_alive = 1.0 / (1.0 + odds)
    c = a + b + x - shift
    A = a + b - r - shift
    z = t / (alpha + T + t)
    terms = series_terms(z)
    # General case: C/(a-1) * (1 - (1-z)^(a-1) * 2F1(A, a-1; C; z)), the Euler
    # transform of the published form, which converges in far fewer terms.
    general = c / (a - 1.0) * (1.0 - F.pow(1.0 - z, a - 1.0) * hyp2f1_series(A, a - 1.0, c, z, terms))
    # Limit at a = 1: C * (-ln(1-z) - sum_{j>=1} (A)_j z^j / ((C)_j j)).
    acc0 = F.struct(F.lit(1.0).alias("u"), F.lit(0.0).alias("s"))

    def step(acc, j):
        jd = j.cast("double")
        u = acc["u"] * (A + jd) * z / (c + jd)
        return F.struct(u.alias("u"), (acc["s"] + u / (jd + 1.0)).alias("s"))

    tail = F.aggregate(F.sequence(F.lit(0), terms - 1), acc0, step, lambda acc: acc["s"])
    limit = c * (-F.log1p(-z) - tail)
    factor = F.when(F.abs(a - 1.0) < 1e-7, limit).otherwise(general)
    expected = F.when(t <= 0, F.lit(0.0)).otherwise(p_alive * factor)
    return p_alive, expected


def purchase_scores(model: str, t, cols: Sequence[str] = ("frequency", "recency", "T")) -> tuple:
    """Columns p_alive and expected purchases in ``t`` periods, for rows that also hold r, alpha, a and b."""
    summary = [F.col(c).cast("double") for c in cols]
    return _purchase_score_columns(model, *summary, t, *[F.col(p) for p in PURCHASE_PARAMS])


def score_purchases(
    rfm: DataFrame,
    params: DataFrame,
    t: float | str = 12,
    model: str = "mbg",
    by: Sequence[str] = (),
    cols: tuple[str, str, str] = ("frequency", "recency", "T"),
) -> DataFrame:
    """Add p_alive and expected_purchases (over ``t`` periods) to a customer summary.

    ``params`` holds r, alpha, a, b (one row, or one row per ``by`` group).
    ``t`` is a number or the name of a column of ``rfm``.
    """
    p_alive, expected = purchase_scores(model, F.col(t).cast("double") if isinstance(t, str) else F.lit(float(t)), cols)
    scored = _attach(rfm, params.select(*by, *PURCHASE_PARAMS), by)
    return scored.withColumns({"p_alive": p_alive, "expected_purchases": expected}).drop(*PURCHASE_PARAMS)


def frequency_fit(rfm: DataFrame, params: DataFrame, max_frequency: int = 7) -> DataFrame:
    """Actual and expected customers per repeat count 0 .. max_frequency - 1, and the rest.

    Expected counts sum each customer's probability of that many repeat months
    given their age T; they depend on T only, so customers are counted per T
    first.  The log-gamma and beta terms depend on the parameters alone and are
    computed once on the parameter row; the last bucket takes the remaining
    customers.
    """
    r, alpha = F.col("r"), F.col("alpha")
    schema = "r double, alpha double, " + ", ".join(
        f"lc_{n} double, w1_{n} double, w2_{n} double" for n in range(max_frequency)
    )

    def constants(batches):
        for pdf in batches:
            pr, pa, pb = pdf["r"].to_numpy(float), pdf["a"].to_numpy(float), pdf["b"].to_numpy(float)
            out = {"r": pr, "alpha": pdf["alpha"].to_numpy(float)}
            lb_ab = _lbeta_np(pa, pb)
            for n in range(max_frequency):
                out[f"lc_{n}"] = lgamma_np(pr + n) - lgamma_np(pr) - math.lgamma(n + 1)
                out[f"w1_{n}"] = np.exp(_lbeta_np(pa, pb + n + 1.0) - lb_ab)
                out[f"w2_{n}"] = np.exp(_lbeta_np(pa + 1.0, pb + n) - lb_ab)
            yield pd.DataFrame(out)

    pconst = params.select("r", "alpha", "a", "b").mapInPandas(constants, schema)
    by_T = rfm.groupBy(F.col("T").cast("double").alias("_T")).agg(F.count(F.lit(1)).alias("_n"))
    tp = attach_group_values(by_T, pconst)
    T = F.col("_T")
    probs = []
    cum = F.lit(0.0)
    for n in range(max_frequency):
        log_nb = F.col(f"lc_{n}") + r * (F.log(alpha) - F.log(alpha + T))
        if n:
            log_nb = log_nb + n * (F.log(T) - F.log(alpha + T))
        zero_age = F.lit(1.0 if n == 0 else 0.0)
        nb = F.when(T <= 0, zero_age).otherwise(F.exp(log_nb))
        pn = F.col(f"w1_{n}") * nb + F.col(f"w2_{n}") * (1.0 - cum)
        probs.append(F.sum(F.col("_n") * pn).alias(f"e_{n}"))
        cum = cum + nb
    expected = tp.agg(F.sum("_n").alias("_total"), *probs)
    actual = rfm.groupBy(
        F.least(F.col("frequency"), F.lit(max_frequency)).cast("bigint").alias("frequency")
    ).agg(F.count(F.lit(1)).alias("actual"))
    rest = F.col("_total") - sum((F.col(f"e_{n}") for n in range(max_frequency)), F.lit(0.0))
    rows = F.array(
        *[F.struct(F.lit(n).cast("bigint").alias("frequency"), F.col(f"e_{n}").alias("expected")) for n in range(max_frequency)],
        F.struct(F.lit(max_frequency).cast("bigint").alias("frequency"), rest.alias("expected")),
    )
    frame = expected.select(F.inline(rows))
    return frame.join(actual, "frequency", "left").select(
        "frequency", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), "expected"
    )


def holdout_validation(scored: DataFrame, n: int = 7) -> DataFrame:
    """Mean actual and predicted holdout purchases per calibration frequency (n smallest)."""
    per = scored.groupBy("frequency_cal").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("frequency_holdout").cast("double")).alias("actual_holdout"),
        F.avg("expected_purchases").alias("predicted_holdout"),
    )
    return per.orderBy("frequency_cal").limit(n)


# --------------------------------------------------------------- spend model

def expected_spend(rfm: DataFrame, params: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add expected_spend = p (v + x m) / (p x + q - 1); null when the denominator is not positive."""
    x = F.col("frequency").cast("double")
    m = F.col("monetary_value").cast("double")
    p, q, v = F.col("p"), F.col("q"), F.col("v")
    den = p * x + q - 1.0
    value = F.when(den > 0, p * (v + x * m) / den)
    joined = _attach(rfm, params, by)
    return joined.withColumn("expected_spend", value).drop(*SPEND_PARAMS)


def spend_frequency_correlation(rfm: DataFrame) -> DataFrame:
    """Pearson correlation of frequency and mean repeat spend over repeat customers.

    The spend model assumes a customer's spend per purchase is independent of
    how often they buy; a correlation near 0 supports it.  Null with fewer than
    two customers or a constant column.
    """
    rep = rfm.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    x, y = F.col("frequency").cast("double"), F.col("monetary_value")
    stats = rep.agg(
        F.count(F.lit(1)).alias("customers"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col("customers") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select("customers", F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("correlation"))


# ----------------------------------------------------------- purchase fits

def _lbeta_np(u, v):
    return lgamma_np(u) + lgamma_np(v) - lgamma_np(u + v)


def purchase_neg_loglik(theta, x, tx, T, w, model="mbg", penalizer=PENALIZER):
    """Penalised mean negative log-likelihood of MBG/NBD or BG/NBD at log-parameters."""
    r, alpha, a, b = np.exp(theta)
    base = (
        lgamma_np(r + x) - lgamma_np(r) + r * np.log(alpha) - (r + x) * np.log(alpha + T)
    )
    ratio = (r + x) * (np.log(alpha + T) - np.log(alpha + tx))
    if model == "bg":
        base = base + _lbeta_np(a, b + x) - _lbeta_np(a, b)
        bx1 = np.where(x > 0, b + x - 1.0, 1.0)
        extra = np.where(x > 0, np.logaddexp(0.0, np.log(a) - np.log(bx1) + ratio), 0.0)
    else:
        base = base + lgamma_np(a + b) + lgamma_np(b + x + 1.0) - lgamma_np(b) - lgamma_np(a + b + x + 1.0)
        extra = np.logaddexp(0.0, np.log(a) - np.log(b + x) + ratio)
    ll = base + extra
    return -np.sum(w * ll) / np.sum(w) + penalizer * float(np.sum(np.exp(2 * theta)))


PURCHASE_STARTS = ((1.0, 1.0, 1.0, 1.0), (0.5, 5.0, 1.0, 5.0), (1.0, 10.0, 0.5, 2.0), (2.0, 2.0, 2.0, 8.0))


def fit_purchase_triples(pdf: pd.DataFrame, model: str = "mbg", penalizer: float = PENALIZER) -> dict:
    """Fit one purchase model to weighted triples (frequency, recency, T, n)."""
    x = pdf["frequency"].to_numpy(float)
    tx = pdf["recency"].to_numpy(float)
    T = pdf["T"].to_numpy(float)
    w = pdf["n"].to_numpy(float)

    def f(th):
        return purchase_neg_loglik(th, x, tx, T, w, model, penalizer)

    best = None
    for start in PURCHASE_STARTS:
        th, fx, conv = minimize(f, np.log(start))
        if best is None or (np.isfinite(fx) and fx < best[1]):
            best = (th, fx, conv)
    th, fx, conv = best
    th, fx, conv = minimize(f, th)
    r, alpha, a, b = np.exp(th)
    return {"r": r, "alpha": alpha, "a": a, "b": b, "customers": int(w.sum()), "objective": fx, "converged": bool(conv)}


def fit_purchase_model(
    rfm: DataFrame, model: str = "mbg", by: Sequence[str] = (), penalizer: float = PENALIZER
) -> DataFrame:
    """Penalised maximum-likelihood purchase-model parameters, one row per ``by`` group.

    Objective: -mean(ln L) + penalizer * (r^2 + alpha^2 + a^2 + b^2), over
    positive parameters (optimised in log space).  Customers are reduced to
    weighted triples first; each group's triples go to one task.  A fit that
    does not converge raises ``PurchaseModelError`` there.
    """
    by = list(by)
    triples = rfm.groupBy(*by, "frequency", "recency", "T").agg(F.count(F.lit(1)).alias("n"))
    if not by:
        triples = triples.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = by
    out_schema = ", ".join(
        [f"{k} {'string' if k != '_g' else 'int'}" for k in keys]
        + ["r double", "alpha double", "a double", "b double", "customers bigint", "objective double", "converged boolean"]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        res = fit_purchase_triples(pdf, model, penalizer)
        if not res["converged"]:
            raise PurchaseModelError(f"{model} fit of {res['customers']} customers did not converge")
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        return pd.DataFrame([row])

    if by:
        # One CPU-bound fit per segment: keep the segments on separate tasks.
        triples = triples.repartition(triples.sparkSession.sparkContext.defaultParallelism, *keys)
    fitted = triples.groupBy(*keys).applyInPandas(fit_group, out_schema)
    return fitted.drop("_g") if not by else fitted


# -------------------------------------------------------------- spend fit

def _spend_obj_profile(stats: pd.DataFrame, v: float, s1: float, s2: float, penalizer: float, start):
    """Best (p, q) for a fixed scaled v from per-frequency stats and the two v sums."""
    x = stats["x"].to_numpy(float)
    nx = stats["n"].to_numpy(float)
    lx = stats["lm"].to_numpy(float)
    N = nx.sum()
    lnx = np.log(x)

    def f(th):
        p, q = np.exp(th)
        px = p * x
        ll = (
            np.sum(nx * (lgamma_np(px + q) - lgamma_np(px) - lgamma_np(q) + q * np.log(v) + px * lnx))
            + np.sum((px - 1.0) * lx)
            - p * s2
            - q * s1
        )
        return -ll / N + penalizer * (p * p + q * q + v * v)

    th, fx, _ = minimize(f, start)
    return th, fx


def fit_spend_model(
    rfm: DataFrame,
    by: Sequence[str] = (),
    penalizer: float = PENALIZER,
    grid: int = 64,
    rounds: int = 3,
    strict: bool = True,
) -> DataFrame:
    """Gamma-Gamma (p, q, v) per ``by`` group from repeat customers (x > 0, m > 0).

    Spend is divided by each group's mean m before fitting and v is reported
    in the original unit.  Objective: -mean(ln L) + penalizer * (p^2 + q^2 +
    v_scaled^2).  With ``strict`` a fit with q <= 1 raises ``SpendModelError``;
    otherwise its row carries ``valid = false``.  The range of v widens while
    the best value lies at its edge.
    """
    by = list(by)
    spark = rfm.sparkSession
    rep = rfm.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
    gkeys = by if by else ["_g"]
    if not by:
        rep = rep.withColumn("_g", F.lit("all"))
    rep = rep.select(*gkeys, F.col("frequency").cast("double").alias("x"), F.col("monetary_value").alias("m")).persist()
    try:
        stats_rows = (
            rep.groupBy(*gkeys, "x")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("spend"), F.sum(F.log("m")).alias("lm"))
            .collect()
        )
        stats, scales = {}, {}
        if stats_rows:
            for g, rows in pd.DataFrame([r.asDict() for r in stats_rows]).groupby(gkeys):
                scales[g] = float(rows["spend"].sum() / rows["n"].sum())
                stats[g] = rows.assign(lm=rows["lm"] - rows["n"] * math.log(scales[g]))
        groups = sorted(scales)
        lo = {g: math.log(1e-3) for g in groups}
        hi = {g: math.log(1e3) for g in groups}
        best = {}
        starts = {g: np.log([1.0, 2.0]) for g in groups}
        ends = {g: [lo[g], hi[g]] for g in groups}
        while groups and rounds:
            vgrid = {g: np.exp(np.linspace(lo[g], hi[g], grid)) for g in groups}
            vdf = spark.createDataFrame(
                [(*g, scales[g], *[float(v) for v in vgrid[g]]) for g in groups],
                ", ".join([f"{k} string" for k in gkeys] + ["scale double"] + [f"v{k} double" for k in range(grid)]),
            )
            sums = []
            for k in range(grid):
                sums += [
                    F.expr(f"sum(ln(v{k} + x * m / scale)) AS s1_{k}"),
                    F.expr(f"sum(x * ln(v{k} + x * m / scale)) AS s2_{k}"),
                ]
            res = {tuple(r[k] for k in gkeys): r for r in rep.join(F.broadcast(vdf), gkeys).groupBy(*gkeys).agg(*sums).collect()}
            widened = False
            for g in groups:
                gst = stats[g]
                vals = []
                for k in range(grid):
                    th, fx = _spend_obj_profile(gst, vgrid[g][k], res[g][f"s1_{k}"], res[g][f"s2_{k}"], penalizer, starts[g])
                    vals.append((fx, k, th))
                fx, k, th = min(vals, key=lambda t: t[0])
                starts[g] = th
                best[g] = (vgrid[g][k], th, fx, int(gst["n"].sum()))
                logs = np.log(vgrid[g])
                lo[g] = logs[max(k - 1, 0)]
                hi[g] = logs[min(k + 1, grid - 1)]
                if logs[k] <= ends[g][0] > -WIDEST:
                    lo[g] = ends[g][0] = logs[k] - math.log(1e3)
                    widened = True
                elif logs[k] >= ends[g][1] < WIDEST:
                    hi[g] = ends[g][1] = logs[k] + math.log(1e3)
                    widened = True
            rounds -= not widened
    finally:
        rep.unpersist()
    rows = []
    for g in groups:
        v, th, fx, n = best[g]
        p, q = np.exp(th)
        if abs(math.log(v)) >= WIDEST:
            raise SpendModelError(f"spend model for {g} has no finite scale")
        if strict and q <= 1.0:
            raise SpendModelError(f"spend model for {g} has q = {q:.4f} <= 1: population mean does not exist")
        rows.append((*g, float(p), float(q), float(v * scales[g]), n, float(fx), bool(q > 1.0)))
    schema = ", ".join(
        [f"{k} string" for k in gkeys] + ["p double", "q double", "v double", "customers bigint", "objective double", "valid boolean"]
    )
    out = spark.createDataFrame(rows, schema)
    return out.drop("_g") if not by else out
