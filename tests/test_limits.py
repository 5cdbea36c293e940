"""Cases at the edge of what models, joins and streams can take."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.functions.segments import segment_of
from shopcast.operators import clv, customers
from shopcast.operators.lines import clean_percentile
from shopcast.operators.tbats import forecast_tbats
from shopcast.plans import common


def test_latest_stored_fit_is_used(spark):
    fits = spark.createDataFrame(
        [("mbg", "all", r, 1.0, 1.0, 1.0, dt.datetime(2014, 1, day)) for r, day in ((9.0, 1), (2.0, 3), (5.0, 2))],
        "model string, segment string, r double, alpha double, a double, b double, fitted_at timestamp",
    )
    assert [tuple(x) for x in clv.stored_params(fits, "mbg").collect()] == [(2.0, 1.0, 1.0, 1.0)]


def test_new_customers_under_a_tiny_alpha(spark):
    r, alpha, a, b, t = 0.7, 1e-3, 1.9, 6.5, 12
    summary = spark.createDataFrame([(0, 0, 0)], "frequency long, recency long, T long")
    params = spark.createDataFrame([(r, alpha, a, b)], "r double, alpha double, a double, b double")
    j = np.arange(1_000_000.0)
    z = t / (alpha + t)
    series = 1 + np.exp(np.cumsum(np.log((r + j) * (b + 1 + j) / (a + b + j) / (j + 1) * z))).sum()
    want = b / (a + b) * (a + b) / (a - 1) * (1 - (alpha / (alpha + t)) ** r * series)
    assert clv.score_purchases(summary, params, t).first()["expected_purchases"] == pytest.approx(want, rel=1e-8)
    hopeless = params.withColumn("alpha", F.lit(1e-9))
    with pytest.raises(Exception, match="alpha is too small"):
        clv.score_purchases(summary, hopeless, t).collect()


def test_spend_without_a_population_mean_is_refused(spark):
    # Made-up customers drawn from the model itself, with q = 0.6.
    rng = np.random.default_rng(5)
    x = rng.integers(1, 8, 3000)
    m = rng.gamma(4.0 * x) / x / rng.gamma(0.6, size=3000)
    summary = spark.createDataFrame(list(zip(x.tolist(), m.tolist(), strict=True)), "frequency long, monetary_value double")
    fit = clv.fit_spend_model(summary, strict=False).first()
    assert fit.q == pytest.approx(0.6, abs=0.05) and not fit.valid
    with pytest.raises(clv.SpendModelError):
        clv.fit_spend_model(summary)


def test_short_series_say_why_they_have_no_forecast(spark):
    days = spark.range(5).selectExpr("'s' segment", "'orders' measure", "date_add(date'2013-01-01', int(id)) purchase_date", "int(id) t", "1D value")
    only = forecast_tbats(days, h=3).collect()
    assert [(r.pred, r.step, r.aic, r.model) for r in only] == [(None, None, None, "none: 5 days are too few")]


def test_a_dominant_customer_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        made_up = spark.range(0, 100_000, 1, 16).selectExpr(
            "if(id % 2 = 0, 999, id) contact_id", "id order_id", "date_add(date'2013-01-01', int(id % 300)) purchase_date"
        )
        flagged = customers.flag_returning(made_up)
        assert len(flagged.collect()) == 100_000
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_segment_summaries_read_the_lines_once(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        segmented = common.lines(spark, sf001).withColumn("segment", segment_of("channel"))
        summary = customers.observed_summary(clean_percentile(segmented, by=["segment"]), by=["segment"])
        assert summary._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
