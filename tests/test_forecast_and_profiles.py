"""TBATS forecasts, sketches, the outlier test and the histogram on made-up and given data."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopcast.operators.tbats import fit_forecast_series, forecast_tbats
from shopcast.plans import forecast_jobs, reports
from shopcast.plans.common import lines


def _signal(t):
    return 100 + 0.02 * t + 10 * np.sin(2 * np.pi * t / 7) + 20 * np.sin(2 * np.pi * t / 365.25)


def test_tbats_recovers_a_known_signal():
    rng = np.random.default_rng(7)
    t = np.arange(1100)
    y = _signal(t) + rng.normal(0, 3, len(t))
    out = fit_forecast_series(y, 365, (7, 365.25), ("linear", False, False, (3, 2)))
    truth = _signal(np.arange(1100, 1465))
    assert np.mean(np.abs(np.array(out["pred"]) - truth)) < 1.5


def test_grouped_forecast_bounds_are_ordered(spark):
    rng = np.random.default_rng(3)
    rows = []
    for seg, scale in (("a", 1.0), ("b", 5.0)):
        for t in range(400):
            rows.append((seg, "orders", t, float(scale * (50 + 5 * math.sin(2 * math.pi * t / 7)) + rng.normal(0, 1))))
    df = spark.createDataFrame(rows, "segment string, measure string, t int, value double").withColumn(
        "purchase_date", F.date_add(F.to_date(F.lit("2013-01-01")), F.col("t"))
    )
    fc = forecast_tbats(df, h=30, periods=(7, 365.25)).collect()
    assert len(fc) == 60
    for r in fc:
        assert r["low95"] <= r["low80"] <= r["pred"] <= r["high80"] <= r["high95"]
    firsts = {r["segment"]: r["purchase_date"] for r in fc if r["step"] == 1}
    assert str(firsts["a"]) == "2014-02-05"


def test_next_year_forecasts_cover_365_days(spark, sf001):
    fc = forecast_jobs.orders_forecast_next_year(spark, sf001)
    rows = fc.collect()
    assert len(rows) == 365
    assert {r["step"] for r in rows} == set(range(1, 366))
    last = reports.daily_series_filled(spark, sf001).where("segment = 'all'").agg(F.max("purchase_date")).first()[0]
    assert min(r["purchase_date"] for r in rows) > last
    assert all(np.isfinite(r["pred"]) for r in rows)


def test_approx_quantiles_rank_within_tolerance(spark, sf001):
    approx = {(r["column_name"], r["prob"]): r["value"] for r in reports.approx_amount_quantiles(spark, sf001).collect()}
    base = lines(spark, sf001)
    for col in ("sales_amount", "quantity"):
        vals = np.sort(np.array([float(r[0]) for r in base.where(F.col(col).isNotNull()).select(col).collect()]))
        n = len(vals)
        for p in (0.25, 0.5, 0.75, 0.9, 0.99):
            v = approx[(col, p)]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in reports.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in lines(spark, sf001).groupBy("purchase_date").agg(F.count_distinct("contact_id")).collect()}
    assert approx.keys() == exact.keys()
    bad = sum(1 for d in exact if abs(approx[d] - exact[d]) > 0.05 * exact[d])
    assert bad <= 0.05 * len(exact)


@pytest.mark.parametrize("col", ["sales_amount", "quantity"])
def test_outlier_test_matches_brute_force(spark, sf001, col):
    job = reports.amount_outlier_test if col == "sales_amount" else reports.quantity_outlier_test
    got = job(spark, sf001).first()
    vals = np.array([float(r[0]) for r in lines(spark, sf001).where(F.col(col).isNotNull()).select(col).collect()])
    mu, var = vals.mean(), vals.var(ddof=1)
    ext = vals.max() if abs(vals.max() - mu) >= abs(vals.min() - mu) else vals.min()
    stat = (ext - mu) ** 2 / var
    assert got["extreme"] == pytest.approx(ext)
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-9, abs=1e-300)


def test_backtest_reports_accuracy_and_coverage(spark):
    from shopcast.operators.tbats import backtest

    rng = np.random.default_rng(11)
    rows = [("s", "orders", t, float(40 + 8 * math.sin(2 * math.pi * t / 7) + rng.normal(0, 2))) for t in range(300)]
    df = spark.createDataFrame(rows, "segment string, measure string, t int, value double").withColumn(
        "purchase_date", F.date_add(F.to_date(F.lit("2013-01-01")), F.col("t"))
    )
    r = backtest(df, holdout=28).first()
    assert r["days"] == 28
    assert r["mae"] < r["naive_mae"]
    assert 0.5 <= r["coverage95"] <= 1.0 and 0.0 <= r["coverage80"] <= r["coverage95"]
