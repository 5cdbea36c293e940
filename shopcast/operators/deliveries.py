"""What arrived when: the quality of loaded order lines by load day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import parse_day
from shopcast.operators.lines import LINE_KEY

COUNTS = ("lines", "repeats", "no_contact", "no_date", "late")


def utc_day(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def delivery_quality(raw: DataFrame, late_after: int = 1) -> DataFrame:
    """Per ``source`` and load day: lines, repeats, and lines without customer, without day, or late.

    A repeat equals an earlier line of its source in every column but the load
    time.  A line is late if it was loaded more than ``late_after`` days after
    its purchase.  Days on which nothing arrived, between a source's first and
    last load, count 0.

    Repeats are the lines of a day less those that came for the first time, so
    copies are reduced to their earliest day before they are shuffled.
    """
    dated = raw.withColumn("load_day", utc_day("loaded_at"))
    bought = parse_day("purchase_date")
    by_day = dated.groupBy("source", "load_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("contact_id").isNull()).alias("no_contact"),
        F.count_if(bought.isNull()).alias("no_date"),
        F.count_if(F.datediff("load_day", bought) > late_after).alias("late"),
    )
    fresh = (
        dated.groupBy("source", *LINE_KEY).agg(F.min("load_day").alias("load_day"))
        .groupBy("source", "load_day").agg(F.count(F.lit(1)).alias("fresh"))
    )
    span = F.sequence(F.min("load_day"), F.max("load_day"))
    days = by_day.groupBy("source").agg(span.alias("days")).select("source", F.explode("days").alias("load_day"))
    return (
        days.join(by_day, ["source", "load_day"], "left")
        .join(fresh, ["source", "load_day"], "left")
        .fillna(0)
        .withColumn("repeats", F.col("lines") - F.col("fresh"))
        .select("source", "load_day", *COUNTS)
    )
