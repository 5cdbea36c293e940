"""Purchase and spend models: formulas against direct evaluation, fits against
perturbation and brute-force optimisation."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.functions.optimize import minimize
from shopcast.functions.special import lgamma, lgamma_np
from shopcast.operators import clv
from shopcast.plans import reports


def hyp2f1_direct(A, B, C, z, terms=20000):
    total, term = 1.0, 1.0
    for j in range(terms):
        term *= (A + j) * (B + j) * z / ((C + j) * (j + 1))
        total += term
        if abs(term) < 1e-17 * abs(total) and j > 10:
            break
    return total


def mbg_direct(x, tx, T, t, r, alpha, a, b):
    odds = a / (b + x) * ((alpha + T) / (alpha + tx)) ** (r + x)
    p_alive = 1.0 / (1.0 + odds)
    z = t / (alpha + T + t)
    f = hyp2f1_direct(r + x, b + x + 1, a + b + x, z)
    e = p_alive * (a + b + x) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * f)
    return p_alive, e


def bg_direct(x, tx, T, t, r, alpha, a, b):
    d = 1.0 + (a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x) if x > 0 else 0.0)
    z = t / (alpha + T + t)
    f = hyp2f1_direct(r + x, b + x, a + b + x - 1, z)
    e = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * f) / d
    return 1.0 / d, e


# Odd triples: a new customer (T = 0), no repeats, many repeats, long idle spells.
TRIPLES = [(0, 0, 0), (0, 0, 20), (1, 1, 1), (3, 17, 35), (12, 30, 35), (40, 40, 41), (5, 2, 30), (90, 100, 100)]


@pytest.mark.parametrize("model,direct", [("mbg", mbg_direct), ("bg", bg_direct)])
@pytest.mark.parametrize("params", [(0.7, 4.6892, 1.9403, 6.5512), (0.5467, 5.0663, 0.6, 3.271), (2.0, 1.5, 3.5, 0.8)])
def test_purchase_scores_match_direct_series(spark, model, direct, params):
    rfm = spark.createDataFrame([(i, *t) for i, t in enumerate(TRIPLES)], "contact_id long, frequency long, recency long, T long")
    p = spark.createDataFrame([params], "r double, alpha double, a double, b double")
    got = {r["contact_id"]: (r["p_alive"], r["expected_purchases"]) for r in clv.score_purchases(rfm, p, 12, model).collect()}
    for i, (x, tx, T) in enumerate(TRIPLES):
        pa, e = direct(x, tx, T, 12, *params)
        assert got[i][0] == pytest.approx(pa, rel=1e-9)
        assert got[i][1] == pytest.approx(e, rel=1e-7, abs=1e-12)


def test_purchase_score_limit_at_a_equal_one(spark):
    rfm = spark.createDataFrame([(i, *t) for i, t in enumerate(TRIPLES)], "contact_id long, frequency long, recency long, T long")
    params = (0.5467, 5.0663, 1.0, 3.271)
    p = spark.createDataFrame([params], "r double, alpha double, a double, b double")
    got = {r["contact_id"]: r["expected_purchases"] for r in clv.score_purchases(rfm, p, 12, "mbg").collect()}
    for i, (x, tx, T) in enumerate(TRIPLES):
        lo = mbg_direct(x, tx, T, 12, params[0], params[1], 1 - 1e-6, params[3])[1]
        hi = mbg_direct(x, tx, T, 12, params[0], params[1], 1 + 1e-6, params[3])[1]
        assert got[i] == pytest.approx((lo + hi) / 2, rel=1e-5)


def test_expected_purchases_grow_with_horizon(spark):
    rfm = spark.createDataFrame([(i, *t) for i, t in enumerate(TRIPLES)], "contact_id long, frequency long, recency long, T long")
    p = spark.createDataFrame([(0.7, 4.6892, 1.9403, 6.5512)], "r double, alpha double, a double, b double")
    e6 = {r[0]: r[1] for r in clv.score_purchases(rfm, p, 6).select("contact_id", "expected_purchases").collect()}
    e12 = {r[0]: r[1] for r in clv.score_purchases(rfm, p, 12).select("contact_id", "expected_purchases").collect()}
    assert all(0 <= e6[k] < e12[k] for k in e6)


def test_lgamma_columns_match_math(spark):
    xs = [1e-4, 0.1, 0.5, 1.0, 2.5, 10.0, 171.3, 1e5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(lgamma(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-12)
    assert np.allclose(lgamma_np(np.array(xs)), [math.lgamma(x) for x in xs], rtol=1e-12, atol=1e-12)


def test_frequency_fit_probabilities_sum_to_customers(spark):
    rfm = spark.createDataFrame(
        [(i, x, min(x, T), T) for i, (x, T) in enumerate([(0, 0), (0, 5), (1, 5), (2, 9), (8, 20), (3, 3), (0, 30)])],
        "contact_id long, frequency long, recency long, T long",
    )
    p = spark.createDataFrame([(0.7, 4.6892, 1.9403, 6.5512)], "r double, alpha double, a double, b double")
    out = clv.frequency_fit(rfm, p).orderBy("frequency").collect()
    assert [r["frequency"] for r in out] == list(range(8))
    assert sum(r["actual"] for r in out) == 7
    assert sum(r["expected"] for r in out) == pytest.approx(7.0, rel=1e-9)
    assert all(r["expected"] >= -1e-9 for r in out)


def _per_customer_nll(rows, r, alpha, a, b, pen=1e-4):
    total = 0.0
    for x, tx, T in rows:
        ll = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - (r + x) * math.log(alpha + T)
              + math.lgamma(a + b) + math.lgamma(b + x + 1) - math.lgamma(b) - math.lgamma(a + b + x + 1)
              + math.log(1 + a / (b + x) * ((alpha + T) / (alpha + tx)) ** (r + x)))
        total += ll
    return -total / len(rows) + pen * (r * r + alpha * alpha + a * a + b * b)


def test_purchase_fit_is_a_local_minimum(spark, sf001):
    rfm = reports.customer_summary(spark, sf001)
    fit = clv.fit_purchase_model(rfm).first()
    rows = [(r[0], r[1], r[2]) for r in rfm.select("frequency", "recency", "T").collect()]
    theta = [fit["r"], fit["alpha"], fit["a"], fit["b"]]
    base = _per_customer_nll(rows, *theta)
    for i in range(4):
        for f in (0.99, 1.01):
            moved = list(theta)
            moved[i] *= f
            assert _per_customer_nll(rows, *moved) > base
    assert fit["customers"] == len(rows)


def test_spend_fit_matches_direct_optimisation(spark, sf001):
    rfm = reports.customer_summary(spark, sf001)
    fit = clv.fit_spend_model(rfm).first()
    rep = [(r[0], r[1]) for r in rfm.where("frequency > 0 and monetary_value > 0").select("frequency", "monetary_value").collect()]
    x = np.array([r[0] for r in rep], float)
    m = np.array([r[1] for r in rep], float)
    scale = m.mean()
    ms = m / scale

    def nll(th):
        p, q, v = np.exp(th)
        ll = (lgamma_np(p * x + q) - lgamma_np(p * x) - lgamma_np(q) + q * np.log(v)
              + (p * x - 1) * np.log(ms) + p * x * np.log(x) - (p * x + q) * np.log(v + x * ms))
        return -ll.mean() + 1e-4 * (p * p + q * q + v * v)

    th, _, _ = minimize(nll, np.log([1.0, 2.0, 1.0]))
    p, q, v = np.exp(th)
    assert fit["p"] == pytest.approx(p, rel=0.01)
    assert fit["q"] == pytest.approx(q, rel=0.01)
    assert fit["v"] == pytest.approx(v * scale, rel=0.01)
    assert fit["customers"] == len(rep)


def test_spend_fit_rejects_missing_population_mean(spark):
    # Made-up customers whose spend varies wildly between months push q below 1.
    rows = [(i, 1 + i % 3, 1.0 if i % 2 else 5000.0) for i in range(60)]
    rfm = spark.createDataFrame(rows, "contact_id long, frequency long, monetary_value double")
    out = clv.fit_spend_model(rfm, strict=False).first()
    if out["q"] <= 1:
        with pytest.raises(clv.SpendModelError):
            clv.fit_spend_model(rfm)
    else:
        assert out["valid"]


def test_expected_spend_population_mean_for_new_customers(spark):
    rfm = spark.createDataFrame([(1, 0, 0.0), (2, 3, 50.0)], "contact_id long, frequency long, monetary_value double")
    p = spark.createDataFrame([(4.013, 4.847, 67.2804)], "p double, q double, v double")
    got = {r[0]: r[1] for r in clv.expected_spend(rfm, p).select("contact_id", "expected_spend").collect()}
    assert got[1] == pytest.approx(4.013 * 67.2804 / 3.847)
    assert got[2] == pytest.approx(4.013 * (67.2804 + 150.0) / (4.013 * 3 + 3.847))
    bad = spark.createDataFrame([(2.4122, 0.95, 55.8)], "p double, q double, v double")
    assert clv.expected_spend(rfm, bad).where("contact_id = 1").first()["expected_spend"] is None


def test_grouped_fit_equals_separate_fits(spark, sf001):
    from shopcast.plans.clv_jobs import _segment_summaries

    seg = _segment_summaries(spark, sf001)
    grouped = {r["segment"]: r for r in clv.fit_purchase_model(seg, by=["segment"]).collect()}
    one = seg.where(F.col("segment") == "web").drop("segment")
    alone = clv.fit_purchase_model(one).first()
    for k in ("r", "alpha", "a", "b"):
        assert grouped["web"][k] == pytest.approx(alone[k], rel=1e-6)


def _bg_nll(rows, r, alpha, a, b, pen=1e-4):
    def lbeta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    total = 0.0
    for x, tx, T in rows:
        ll = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - (r + x) * math.log(alpha + T)
              + lbeta(a, b + x) - lbeta(a, b))
        if x > 0:
            ll += math.log(1 + a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x))
        total += ll
    return -total / len(rows) + pen * (r * r + alpha * alpha + a * a + b * b)


def test_bg_fit_is_a_local_minimum(spark, sf001):
    rfm = reports.customer_summary(spark, sf001)
    fit = clv.fit_purchase_model(rfm, "bg").first()
    rows = [(r[0], r[1], r[2]) for r in rfm.select("frequency", "recency", "T").collect()]
    theta = [fit["r"], fit["alpha"], fit["a"], fit["b"]]
    base = _bg_nll(rows, *theta)
    for i in range(4):
        for f in (0.99, 1.01):
            moved = list(theta)
            moved[i] *= f
            assert _bg_nll(rows, *moved) > base


def test_segment_values_equal_separate_scoring(spark, sf001):
    from shopcast.plans import clv_jobs
    from shopcast.plans.common import model_params

    got = clv_jobs.customer_value_by_segment(spark, sf001).toPandas()
    stored = model_params(spark, sf001)
    summaries = clv_jobs._segment_summaries(spark, sf001)
    assert set(got.segment) == {"web", "app", "marketplace", "phone"}
    for seg in sorted(set(got.segment)):
        rfm = summaries.where(F.col("segment") == seg).drop("segment")
        mbg = clv.stored_params(stored, "mbg", seg)
        gg = clv.stored_params(stored, "gamma_gamma", seg).toPandas().iloc[0]
        want = clv.score_purchases(rfm, mbg, 12, "mbg").toPandas().set_index("contact_id").sort_index()
        mine = got[got.segment == seg].set_index("contact_id").sort_index()
        assert list(mine.index) == list(want.index)
        np.testing.assert_allclose(mine.expected_purchases, want.expected_purchases, rtol=1e-12)
        den = gg.p * want.frequency + gg.q - 1.0
        spend = (gg.p * (gg.v + want.frequency * want.monetary_value) / den).where(den > 0)
        np.testing.assert_allclose(mine.expected_spend, spend, rtol=1e-9)
        np.testing.assert_allclose(mine.expected_value, want.expected_purchases * spend, rtol=1e-9)
