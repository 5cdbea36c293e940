"""Purchase models fitted to counts of any size, and the comparison of models and periods.

By month, the distinct (frequency, recency, T) of all customers are few enough
for one task.  By day or week they grow with the customers, so here they stay
on the executors.  Each round, every partition sums the likelihood of its rows
at a handful of points around the current parameters, for all groups at once.
The driver gets these sums, reads slope and curvature off them and takes a
Newton step.  A fit of a bounded sample gives the start, so few rounds follow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.frames import attach_group_values
from shopcast.operators.clv import PENALIZER, PURCHASE_PARAMS, PurchaseModelError, fit_purchase_triples, purchase_neg_loglik, purchase_scores
from shopcast.operators.customers import calibration_holdout

#: Distinct (frequency, recency, T) of one group that the starting fit reads, about.
SAMPLE = 5000
#: Distance of the points around the parameters, in logarithms.
_H = 1e-3
_PAIRS = [(i, j) for i in range(4) for j in range(i)]
_AROUND = _H * np.array(
    [np.zeros(4), *np.eye(4), *-np.eye(4), *(np.eye(4)[i] + np.eye(4)[j] for i, j in _PAIRS), *(-np.eye(4)[i] - np.eye(4)[j] for i, j in _PAIRS)]
)


def _slope_and_curvature(f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives from the values at ``_AROUND``."""
    up, down = f[1:5], f[5:9]
    curve = np.diag((up + down - 2 * f[0]) / _H**2)
    for k, (i, j) in enumerate(_PAIRS):
        curve[i, j] = curve[j, i] = (f[9 + k] + f[15 + k] - up[i] - down[i] - up[j] - down[j] + 2 * f[0]) / (2 * _H**2)
    return (up - down) / (2 * _H), curve


def fit_purchase_counts(
    counts: DataFrame, model: str = "mbg", by: Sequence[str] = ("period",), penalizer: float = PENALIZER, sample: int = SAMPLE
) -> DataFrame:
    """Fit a purchase model to each ``by`` group of ``counts`` (frequency, recency, T, n).

    Minimises what ``fit_purchase_model`` minimises.  ``counts`` is read once
    per round; cache it.  Returns the ``by`` columns, r, alpha, a, b, customers
    and log_likelihood, the mean without penalty.  Raises
    ``PurchaseModelError`` if a group has not converged after 40 rounds.
    """
    by = list(by)
    spark, kinds = counts.sparkSession, {f.name: f.dataType.simpleString() for f in counts.schema}
    keys_schema = [f"{k} {kinds[k]}" for k in by]
    sizes = counts.groupBy(*by).agg(F.sum("n").alias("customers"), F.count("*").alias("rows")).collect()
    if not sizes:
        return spark.createDataFrame([], ", ".join([*keys_schema, "r double, alpha double, a double, b double, customers long, log_likelihood double"]))
    customers = {tuple(s[k] for k in by): s.customers for s in sizes}

    def start(rows: pd.DataFrame) -> pd.DataFrame:
        fit = fit_purchase_triples(rows, model, penalizer)
        return pd.DataFrame([{**{k: rows[k].iloc[0] for k in by}, **{p: fit[p] for p in PURCHASE_PARAMS}}])

    shares = spark.createDataFrame([(*(s[k] for k in by), sample / s.rows) for s in sizes], ", ".join([*keys_schema, "_share double"]))
    place = F.pmod(F.xxhash64("frequency", "recency", "T"), F.lit(1 << 20)) / (1 << 20)
    some = attach_group_values(counts, shares, by).where(place < F.col("_share")).select(*by, "frequency", "recency", "T", "n")
    starts = some.repartition(len(sizes), *by).groupBy(*by).applyInPandas(start, ", ".join([*keys_schema, *(f"{p} double" for p in PURCHASE_PARAMS)]))
    at = {key: np.zeros(4) for key in customers}
    at.update({tuple(r[k] for k in by): np.log([r[p] for p in PURCHASE_PARAMS]) for r in starts.collect()})

    def values(points: dict[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
        """The objective of each group at ``_AROUND`` its point."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: dict[tuple, np.ndarray] = {}
            for batch in batches:
                for key, rows in batch.groupby(by):
                    if key in points:
                        columns = [rows[c].to_numpy(float) for c in ("frequency", "recency", "T", "n")]
                        sums = [purchase_neg_loglik(theta, *columns, model, 0.0) * columns[-1].sum() for theta in points[key] + _AROUND]
                        found[key] = found.get(key, 0.0) + np.array(sums)
            if found:
                yield pd.DataFrame([(*key, i, s) for key, sums in found.items() for i, s in enumerate(sums)], columns=[*by, "point", "s"])

        sums = counts.mapInPandas(run, ", ".join([*keys_schema, "point int, s double"])).groupBy(*by, "point").agg(F.sum("s").alias("s"))
        found = {key: np.zeros(len(_AROUND)) for key in points}
        for r in sums.collect():
            found[tuple(r[k] for k in by)][r.point] = r.s
        return {k: f / customers[k] + penalizer * np.exp(2 * (points[k] + _AROUND)).sum(axis=1) for k, f in found.items()}

    step, best, done = {k: np.zeros(4) for k in at}, dict.fromkeys(at, np.inf), {}
    for _ in range(40):
        open_groups = {k: at[k] + step[k] for k in at if k not in done}
        if not open_groups:
            break
        for key, f in values(open_groups).items():
            if not f[0] <= best[key] + 1e-12:
                step[key] = step[key] / 4
            else:
                at[key], best[key] = open_groups[key], f[0]
                slope, curve = _slope_and_curvature(f)
                sizes_of, axes = np.linalg.eigh(curve)
                step[key] = -axes @ (axes.T @ slope / np.maximum(np.abs(sizes_of), 1e-5))
                step[key] /= max(1.0, np.abs(step[key]).max())
            if np.abs(step[key]).max() < 1e-4:
                done[key] = penalizer * np.exp(2 * at[key]).sum() - best[key]
    if len(done) < len(at):
        raise PurchaseModelError(f"{model} fit did not converge for {sorted(set(at) - set(done))}")
    rows = [(*key, *np.exp(at[key]).tolist(), customers[key], float(done[key])) for key in at]
    return spark.createDataFrame(rows, ", ".join([*keys_schema, *(f"{p} double" for p in PURCHASE_PARAMS), "customers long, log_likelihood double"]))


def compare_purchase_models(
    orders: DataFrame,
    calibration_end: str,
    observation_end: str,
    periods: Sequence[str] = ("day", "week", "month"),
    models: Sequence[str] = ("mbg", "bg"),
) -> DataFrame:
    """How well each purchase model predicts a holdout when customers are summarised by each period.

    ``orders`` is split as in ``calibration_holdout``.  One row per model and
    period: customers, the fit's mean log_likelihood, actual and predicted
    active periods in the holdout, and the mean absolute error per customer.
    Likelihoods compare within a period only.
    """
    keys = {"frequency_cal": "frequency", "recency_cal": "recency", "T_cal": "T", "frequency_holdout": "later", "duration_holdout": "ahead"}
    split = None
    for period in periods:
        part = calibration_holdout(orders, calibration_end, observation_end, period=period).withColumn("period", F.lit(period))
        split = part if split is None else split.union(part)
    counts = split.withColumnsRenamed(keys).groupBy("period", *keys.values()).agg(F.count("*").alias("n")).persist()
    rows = []
    for model in models:
        params = fit_purchase_counts(counts, model)
        _, expected = purchase_scores(model, F.col("ahead").cast("double"))
        scored = attach_group_values(counts, params.drop("customers"), ["period"]).withColumn("expected", expected)
        result = scored.groupBy("period").agg(
            F.sum("n").alias("customers"),
            F.first("log_likelihood").alias("log_likelihood"),
            F.sum(F.col("n") * F.col("later")).alias("actual"),
            F.sum(F.col("n") * F.col("expected")).alias("predicted"),
            (F.sum(F.col("n") * F.abs(F.col("later") - F.col("expected"))) / F.sum("n")).alias("mean_abs_error"),
        )
        rows += [(model, *r) for r in result.collect()]
    counts.unpersist()
    return orders.sparkSession.createDataFrame(
        rows, "model string, period string, customers long, log_likelihood double, actual long, predicted double, mean_abs_error double"
    )
