"""Customer summaries by day, week and month, purchase fits on the executors, and scoring without a shuffle."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcast.operators import clv, customers, purchase_fit


@pytest.fixture(scope="module")
def orders(spark):
    """Orders made up for the test, many of them around the turns of the years."""
    draw = random.Random(4)
    rows = []
    for customer in range(300):
        day = date(2011, 12, 20) + timedelta(draw.randrange(500))
        while day < date(2013, 12, 31):
            rows.append((customer, len(rows), day, float(draw.randint(1, 90))))
            if draw.random() < 0.25:
                break
            day += timedelta(draw.choice([0, 1, 3, 12, 40, 90]))
    return rows, spark.createDataFrame(rows, "contact_id long, order_id long, purchase_date date, order_amount double")


def plain_index(day, period):
    if period == "month":
        return day.year * 12 + day.month
    return day.toordinal() if period == "day" else (day - timedelta(day.weekday())).toordinal() // 7


@pytest.mark.parametrize(("period", "ahead"), [("day", 275), ("week", 40), ("month", 9)])
def test_summaries_by_period(orders, period, ahead):
    rows, table = orders
    cut, end = date(2013, 3, 31), date(2013, 12, 31)
    want = {}
    for customer, own in pd.DataFrame(rows, columns=["c", "o", "d", "m"]).groupby("c"):
        before = own[own.d <= cut].groupby(own.d.map(lambda d: plain_index(d, period))).m.sum()
        if len(before):
            first, last = before.index.min(), before.index.max()
            later = {plain_index(d, period) for d in own.d if cut < d <= end}
            spend = before[before.index > first].mean() if len(before) > 1 else 0.0
            want[customer] = (len(before) - 1, last - first, plain_index(cut, period) - first, round(spend, 6), len(later), ahead)
    got = customers.calibration_holdout(table, "2013-03-31", "2013-12-31", period=period).collect()
    columns = ("frequency_cal", "recency_cal", "T_cal", "monetary_value_cal", "frequency_holdout", "duration_holdout")
    assert {r.contact_id: tuple(round(r[c], 6) for c in columns) for r in got} == want


@pytest.mark.parametrize("model", ["mbg", "bg"])
def test_fit_on_executors_equals_fit_in_one_task(spark, orders, model):
    """Also with a start from few rows, so that the rounds do the work."""
    parts = [customers.rfm_summary(orders[1], period=p).withColumn("period", F.lit(p)) for p in ("day", "month")]
    counts = parts[0].union(parts[1]).groupBy("period", "frequency", "recency", "T").agg(F.count("*").alias("n")).repartition(5).cache()
    local = counts.toPandas()
    for sample in (20, 10**6):
        got = purchase_fit.fit_purchase_counts(counts, model, sample=sample).toPandas().set_index("period")
        for period, rows in local.groupby("period"):
            want = clv.fit_purchase_triples(rows, model)
            assert np.allclose(got.loc[period, ["r", "alpha", "a", "b"]].astype(float), [want[p] for p in ("r", "alpha", "a", "b")], rtol=0.01)
            assert got.loc[period, "customers"] == 300
            penalty = 1e-4 * sum(want[p] ** 2 for p in ("r", "alpha", "a", "b"))
            assert got.loc[period, "log_likelihood"] == pytest.approx(penalty - want["objective"], abs=1e-6)


def test_comparison_adds_up_single_customers(orders):
    got = {(r.model, r.period): r for r in purchase_fit.compare_purchase_models(orders[1], "2013-03-31", "2013-12-31").collect()}
    assert len(got) == 6
    split = customers.calibration_holdout(orders[1], "2013-03-31", "2013-12-31", period="week")
    summary = split.withColumnsRenamed({"frequency_cal": "frequency", "recency_cal": "recency", "T_cal": "T"})
    scored = clv.score_purchases(summary, clv.fit_purchase_model(summary), 40).toPandas()
    row = got["mbg", "week"]
    assert (row.customers, row.actual) == (len(scored), scored.frequency_holdout.sum())
    assert row.predicted == pytest.approx(scored.expected_purchases.sum(), rel=0.01)
    assert row.mean_abs_error == pytest.approx((scored.frequency_holdout - scored.expected_purchases).abs().mean(), rel=0.01)


def test_no_customers_no_fit(orders):
    empty = orders[1].where("false")
    assert purchase_fit.compare_purchase_models(empty, "2013-03-31", "2013-12-31").count() == 0


def test_scoring_shuffles_nothing(spark):
    """Most customers bought once and share their numbers; they must not meet in one task."""
    summary = spark.range(1000).selectExpr("id contact_id", "0L frequency", "0L recency", "12L T")
    params = spark.createDataFrame([(0.5, 5.0, 1.2, 4.0)], "r double, alpha double, a double, b double")
    scored = clv.score_purchases(summary, params)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert scored.select("p_alive", "expected_purchases").distinct().count() == 1
