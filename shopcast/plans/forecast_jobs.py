"""Named jobs that forecast the daily order and sales series with TBATS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.tbats import backtest, fit_tbats, forecast_tbats
from shopcast.plans.reports import daily_series_filled


def forecast_daily_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """365-day forecasts of orders and sales for every segment, fitted in parallel."""
    return forecast_tbats(daily_series_filled(spark, base), h=365, periods=(7, 365.25))


def _one_series(spark: SparkSession, base: str, measure: str) -> DataFrame:
    series = daily_series_filled(spark, base).where(
        (F.col("segment") == "all") & (F.col("measure") == measure)
    )
    return forecast_tbats(series, h=365, periods=(7, 365.25))


def sales_forecast_next_year(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales of all cleaned lines for the 365 days after the last day."""
    return _one_series(spark, base, "sales")


def orders_forecast_next_year(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct orders of all cleaned lines for the next 365 days."""
    return _one_series(spark, base, "orders")


def forecast_accuracy_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and measure: TBATS accuracy and interval coverage on the last 90 days."""
    return backtest(daily_series_filled(spark, base), holdout=90)


def forecast_model_structures(spark: SparkSession, base: str) -> DataFrame:
    """The TBATS structure chosen for each segment and measure, and how well it fits.

    ``box_cox`` and ``damping`` are null where the model has none; ``ar`` and
    ``ma`` hold the coefficients of the errors' ARMA part.
    """
    chosen = fit_tbats(daily_series_filled(spark, base))
    return chosen.select(
        "segment", "measure", "box_cox", "trend", "damping", "periods", "harmonics", "ar", "ma", "aic", "converged"
    )
