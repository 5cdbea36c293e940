"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.lines import clean_fixed, clean_percentile, valid_lines
from shopcast.sources.tables import read_order_lines, read_table


def lines(spark: SparkSession, base: str, name: str = "order_lines", distinct: bool = True) -> DataFrame:
    """Distinct lines with a customer and a readable day.

    ``distinct=False`` is for jobs whose results ignore exact repeats.
    """
    return valid_lines(read_order_lines(spark, base, name), distinct)


def cleaned(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Lines inside the fixed limits (0 < quantity <= 50, amount < 3000)."""
    return clean_fixed(lines(spark, base, distinct=distinct))


def percentile_cleaned(spark: SparkSession, base: str) -> DataFrame:
    """Lines inside the percentile limits (amount P99.995, quantity P99.99)."""
    return clean_percentile(lines(spark, base))


def model_params(spark: SparkSession, base: str) -> DataFrame:
    """Stored model parameters, one row per model, segment and fit."""
    return read_table(spark, base, "model_params")
