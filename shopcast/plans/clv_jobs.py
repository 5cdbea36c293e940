"""Named jobs for the purchase and spend models: fits, scoring and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.functions.segments import segment_of
from shopcast.operators import clv
from shopcast.operators import customers as cu
from shopcast.operators import purchase_fit
from shopcast.operators import revenue as rv
from shopcast.operators.lines import clean_percentile, valid_lines
from shopcast.plans.common import lines, model_params
from shopcast.plans.reports import calibration_holdout_mar2013, calibration_holdout_nov2013, customer_summary

from shopcast.sources.tables import read_transactions_csv


def _params(spark: SparkSession, base: str, model: str, segment: str | None = "all") -> DataFrame:
    return clv.stored_params(model_params(spark, base), model, segment)


# Scoring under stored parameters

def expected_purchases_12m(spark: SparkSession, base: str) -> DataFrame:
    """Activity probability and expected purchases in 12 months under the stored MBG/NBD parameters."""
    rfm = customer_summary(spark, base).drop("monetary_value")
    return clv.score_purchases(rfm, _params(spark, base, "mbg"), 12, "mbg").select(
        "contact_id", "frequency", "recency", "T", "p_alive", "expected_purchases"
    )


def bg_expected_purchases_12m(spark: SparkSession, base: str) -> DataFrame:
    """Activity probability and expected purchases in 12 months under the stored BG/NBD parameters."""
    rfm = customer_summary(spark, base).drop("monetary_value")
    return clv.score_purchases(rfm, _params(spark, base, "bg"), 12, "bg").select(
        "contact_id", "p_alive", "expected_purchases"
    )


def _segment_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Per (segment, customer) summaries of percentile-cleaned lines, split by channel."""
    seg_lines = lines(spark, base).withColumn("segment", segment_of("channel"))
    cleaned = clean_percentile(seg_lines, by=["segment"])
    return cu.observed_summary(cleaned, by=["segment"])


def expected_purchases_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Expected purchases in 12 months per segment and customer, each segment with its own parameters."""
    rfm = _segment_summaries(spark, base).drop("monetary_value")
    params = _params(spark, base, "mbg", None)
    return clv.score_purchases(rfm, params, 12, "mbg", by=["segment"]).select(
        "segment", "contact_id", "p_alive", "expected_purchases"
    )


def purchase_frequency_fit(spark: SparkSession, base: str) -> DataFrame:
    """Actual against expected customers per repeat count under the stored parameters."""
    return clv.frequency_fit(customer_summary(spark, base), _params(spark, base, "mbg"))


def holdout_validation_fixed_params(spark: SparkSession, base: str) -> DataFrame:
    """Mean actual and predicted holdout purchases per calibration frequency (March 2013 split)."""
    cal = calibration_holdout_mar2013(spark, base)
    scored = clv.score_purchases(
        cal, _params(spark, base, "mbg"), "duration_holdout", "mbg", cols=("frequency_cal", "recency_cal", "T_cal")
    )
    return clv.holdout_validation(scored)


def expected_spend(spark: SparkSession, base: str) -> DataFrame:
    """Expected spend per purchase under the stored spend parameters; new customers get the population mean."""
    rfm = customer_summary(spark, base)
    return clv.expected_spend(rfm, _params(spark, base, "gamma_gamma")).select(
        "contact_id", "frequency", "monetary_value", "expected_spend"
    )


def valued_customers(rfm: DataFrame, params: DataFrame) -> DataFrame:
    """A customer summary with expected purchases, spend and value over 12 months under the stored parameters."""
    scored = clv.score_purchases(rfm, clv.stored_params(params, "mbg"), 12, "mbg")
    valued = clv.expected_spend(scored, clv.stored_params(params, "gamma_gamma"))
    return valued.withColumn("expected_value", F.col("expected_purchases") * F.col("expected_spend"))


def customer_value_12m(spark: SparkSession, base: str) -> DataFrame:
    """Expected purchases times expected spend per customer over 12 months."""
    return valued_customers(customer_summary(spark, base), model_params(spark, base)).select(
        "contact_id", "expected_purchases", "expected_spend", "expected_value"
    )


def customer_value_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """customer_value_12m per channel segment: each segment's customers scored
    with that segment's stored purchase and spend parameters.  Segments
    without both stored rows give no rows, as in expected_purchases_by_segment.
    """
    by = ["segment"]
    rfm = _segment_summaries(spark, base)
    scored = clv.score_purchases(rfm, _params(spark, base, "mbg", None), 12, "mbg", by=by)
    valued = clv.expected_spend(scored, _params(spark, base, "gamma_gamma", None), by=by)
    return valued.select(
        "segment",
        "contact_id",
        "expected_purchases",
        "expected_spend",
        (F.col("expected_purchases") * F.col("expected_spend")).alias("expected_value"),
    )


def top_customers_by_value(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest expected value (ties by smaller contact_id)."""
    ranked = (
        customer_value_12m(spark, base)
        .where(F.col("expected_value").isNotNull())
        .orderBy(F.desc("expected_value"), F.asc("contact_id"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("expected_value"), F.asc("contact_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "contact_id", "expected_value")


def churn_risk_customers(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Customers with two or more repeat months whose probability of being active is below ``threshold``."""
    return expected_purchases_12m(spark, base).where(
        (F.col("frequency") >= 2) & (F.col("p_alive") < threshold)
    ).select("contact_id", "frequency", "recency", "T", "p_alive")


def spend_frequency_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of frequency and mean repeat spend: the spend model's independence check."""
    return clv.spend_frequency_correlation(customer_summary(spark, base))


# Fits

def fit_purchase_model(spark: SparkSession, base: str) -> DataFrame:
    """MBG/NBD parameters fitted to the monthly customer summary."""
    return clv.fit_purchase_model(customer_summary(spark, base), "mbg").select(*clv.PURCHASE_PARAMS, "customers")


def fit_bg_model(spark: SparkSession, base: str) -> DataFrame:
    """BG/NBD parameters fitted to the monthly customer summary."""
    return clv.fit_purchase_model(customer_summary(spark, base), "bg").select(*clv.PURCHASE_PARAMS, "customers")


def fit_purchase_model_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """One MBG/NBD fit per channel segment, all segments in parallel."""
    fitted = clv.fit_purchase_model(_segment_summaries(spark, base), "mbg", by=["segment"])
    return fitted.select("segment", *clv.PURCHASE_PARAMS, "customers")


def fit_spend_model(spark: SparkSession, base: str) -> DataFrame:
    """Gamma-Gamma parameters fitted to repeat customers' mean monthly spend."""
    return clv.fit_spend_model(customer_summary(spark, base)).select(*clv.SPEND_PARAMS, "customers")


def _holdout_validation_refit(spark: SparkSession, cal: DataFrame) -> DataFrame:
    rfm = cal.select(
        "contact_id",
        F.col("frequency_cal").alias("frequency"),
        F.col("recency_cal").alias("recency"),
        F.col("T_cal").alias("T"),
    )
    params = clv.fit_purchase_model(rfm, "mbg").select(*clv.PURCHASE_PARAMS)
    scored = clv.score_purchases(
        cal, params, "duration_holdout", "mbg", cols=("frequency_cal", "recency_cal", "T_cal")
    )
    return clv.holdout_validation(scored)


def holdout_validation_nov2013(spark: SparkSession, base: str) -> DataFrame:
    """Refit on history to 2013-11-30; mean actual and predicted purchases to 2013-12-31."""
    return _holdout_validation_refit(spark, calibration_holdout_nov2013(spark, base))


def holdout_validation_mar2013(spark: SparkSession, base: str) -> DataFrame:
    """Refit on history to 2013-03-31; mean actual and predicted purchases to 2013-12-31."""
    return _holdout_validation_refit(spark, calibration_holdout_mar2013(spark, base))


# Revenue prediction

def predict_sales(spark: SparkSession, base: str) -> DataFrame:
    """Fit both models on cleaned history; predict 12 months for the later export's customers."""
    return rv.predict_sales(lines(spark, base), lines(spark, base, "later_lines"))


def predict_sales_from_csv(spark: SparkSession, history: str, later: str) -> DataFrame:
    """predict_sales for two CSV exports with a header row; a ``channel`` column is not needed."""
    return rv.predict_sales(valid_lines(read_transactions_csv(spark, history)), valid_lines(read_transactions_csv(spark, later)))


def predict_sales_fixed_params(spark: SparkSession, base: str) -> DataFrame:
    """As predict_sales, with the stored 'all' parameters instead of fits."""
    return rv.predict_sales(
        lines(spark, base),
        lines(spark, base, "later_lines"),
        mbg=_params(spark, base, "mbg"),
        gg=_params(spark, base, "gamma_gamma"),
    )


def clv_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Fit both models on cleaned history and score the same customers for 12 months."""
    return rv.predict_sales(lines(spark, base))


def segment_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """predict_sales per channel segment, each with its own cut-offs, end days and fits."""
    by = ["segment"]
    train_lines = lines(spark, base).withColumn("segment", segment_of("channel"))
    test_lines = lines(spark, base, "later_lines").withColumn("segment", segment_of("channel"))
    train = rv.training_summary(train_lines, by).persist()
    test = rv.scoring_summary(test_lines, by)
    mbg = clv.fit_purchase_model(train, "mbg", by).select("segment", *clv.PURCHASE_PARAMS)
    gg = (
        clv.fit_spend_model(train, by, strict=False)
        .where(F.col("valid"))
        .select("segment", *clv.SPEND_PARAMS)
    )
    spend, purchases = rv.revenue(train, test, mbg, gg, 12, by)
    segments = lines(spark, base, distinct=False).select(segment_of("channel").alias("segment")).distinct()
    return (
        segments.join(spend, "segment", "left")
        .join(purchases, "segment", "left")
        .select(
            "segment",
            "sales_per_transaction",
            F.coalesce("transactions", F.lit(0.0)).alias("transactions"),
            (F.col("sales_per_transaction") * F.coalesce("transactions", F.lit(0.0))).alias("sales_amount"),
        )
    )


def clv_backtest_by_segment(
    spark: SparkSession, base: str, calibration_end: str = "2013-03-31", observation_end: str = "2013-12-31"
) -> DataFrame:
    """Per channel segment, both models fitted on history to ``calibration_end``
    and their holdout transactions and sales set against what the customers
    actually bought up to ``observation_end``: how far to trust
    segment_revenue_forecast.  The history is percentile-cleaned per segment, as
    there; what was bought after it stays as it is.
    """
    by = ["segment"]
    segmented = lines(spark, base).withColumn("segment", segment_of("channel"))
    is_history = F.col("purchase_date") <= F.to_date(F.lit(calibration_end))
    history = clean_percentile(segmented.where(is_history), by=by)
    orders = cu.order_totals(history.unionByName(segmented.where(~is_history)), by=by)
    return rv.revenue_backtest(orders, calibration_end, observation_end, by).orderBy("segment")


def compare_purchase_models(spark: SparkSession, base: str) -> DataFrame:
    """Both purchase models by day, week and month: fitted up to 2013-03-31, held against purchases to 2013-12-31."""
    return purchase_fit.compare_purchase_models(cu.order_totals(lines(spark, base)), "2013-03-31", "2013-12-31")
