"""Daily series: totals per day, gap-free series per segment, decomposition and
the history-plus-forecast tables used for plotting and totals.

A day-level table is bounded by the calendar (a few thousand rows per segment),
whatever the number of lines, so joins against it are broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.functions.segments import ALL_SEGMENT, segment_of

BOUNDS = ("low80", "high80", "low95", "high95")


def daily_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of sales_amount per day."""
    return lines.groupBy(*by, "purchase_date").agg(F.sum("sales_amount").alias("sales"))


def daily_quantity(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of quantity per day."""
    return lines.groupBy(*by, "purchase_date").agg(F.sum("quantity").alias("units"))


def daily_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct orders per day."""
    return lines.groupBy(*by, "purchase_date").agg(F.count_distinct("order_id").alias("orders"))


def segmented(lines: DataFrame) -> DataFrame:
    """Each line once under its channel segment and once under 'all'."""
    seg = segment_of("channel")
    return lines.withColumn(
        "segment", F.explode(F.array(seg, F.lit(ALL_SEGMENT)))
    )


def daily_series(lines: DataFrame) -> DataFrame:
    """Gap-free daily series per segment and measure ('orders', 'sales').

    Each segment runs from its first to its last day; days without lines are 0
    and ``t`` counts days from the segment's first day.  Day totals are one
    aggregate; the day frame is ``sequence`` exploded per segment.
    """
    seg = segmented(lines)
    totals = seg.groupBy("segment", "purchase_date").agg(
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.sum("sales_amount").cast("double").alias("sales"),
    )
    spans = totals.groupBy("segment").agg(
        F.min("purchase_date").alias("_first"), F.max("purchase_date").alias("_last")
    )
    frame = spans.select(
        "segment",
        "_first",
        F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("purchase_date"),
    )
    filled = frame.join(totals, ["segment", "purchase_date"], "left").select(
        "segment",
        "purchase_date",
        F.datediff("purchase_date", "_first").cast("int").alias("t"),
        F.coalesce("orders", F.lit(0.0)).alias("orders"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"),
    )
    return filled.select(
        "segment", "purchase_date", "t",
        F.inline(F.array(
            F.struct(F.lit("orders").alias("measure"), F.col("orders").alias("value")),
            F.struct(F.lit("sales").alias("measure"), F.col("sales").alias("value")),
        )),
    ).select("segment", "measure", "purchase_date", "t", "value")


def with_daily_totals(lines: DataFrame) -> DataFrame:
    """Every line with its day's distinct order count and sales total as new columns.

    Spark has no distinct window aggregate, so the day totals are an aggregate
    (one row per day) joined back as a broadcast.
    """
    days = lines.groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("day_orders"),
        F.sum("sales_amount").alias("day_sales"),
    )
    return lines.join(F.broadcast(days), "purchase_date", "left").select(*lines.columns, "day_orders", "day_sales")


def seasonal_decompose(series: DataFrame, period: int = 7, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Classical additive decomposition with a centred moving-average trend.

    For odd periods the trend is the mean over t - period//2 .. t + period//2;
    for even periods ``period + 1`` points with half weight at both ends.  The
    seasonal part at position t mod period is the mean detrended value there,
    centred so the positions sum to 0.  Series shorter than two periods give no
    rows.
    """
    by = list(by)
    half = period // 2
    w = Window.partitionBy(*by).orderBy("t")
    if period % 2:
        trend = F.avg("value").over(w.rowsBetween(-half, half))
        full = F.count("value").over(w.rowsBetween(-half, half)) == period
    else:
        inner = F.sum("value").over(w.rowsBetween(-half + 1, half - 1))
        ends = F.lag("value", half).over(w) + F.lead("value", half).over(w)
        trend = (inner + 0.5 * ends) / period
        full = ends.isNotNull()
    lengths = series.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    s = series.join(F.broadcast(lengths), by).where(F.col("_n") >= 2 * period)
    s = s.withColumn("trend", F.when(full, trend)).withColumn("_pos", F.col("t") % period)
    pos = s.groupBy(*by, "_pos").agg(F.avg(F.col("value") - F.col("trend")).alias("_s"))
    pos = pos.withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy(*by)))
    out = s.join(F.broadcast(pos.select(*by, "_pos", "seasonal")), [*by, "_pos"])
    return out.select(
        *by, "purchase_date", "t", "value", "trend", "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def append_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History rows (null bounds) followed by forecast rows (value = pred).

    A union by name: history and forecast rows are never matched, so a day in
    both keeps both rows, flagged by ``is_forecast``.
    """
    hist = history.select(
        "segment", "measure", "purchase_date", F.col("value").cast("double").alias("value"),
        *[F.lit(None).cast("double").alias(b) for b in BOUNDS],
        F.lit(False).alias("is_forecast"),
    )
    fc = forecast.select(
        "segment", "measure", "purchase_date", F.col("pred").cast("double").alias("value"),
        *[F.col(b).cast("double").alias(b) for b in BOUNDS],
        F.lit(True).alias("is_forecast"),
    )
    return hist.unionByName(fc)


def forecast_long(combined: DataFrame) -> DataFrame:
    """One row per day and series (value and the four bounds), nulls kept."""
    return combined.unpivot(
        ["segment", "measure", "purchase_date", "is_forecast"],
        ["value", *BOUNDS],
        "series",
        "amount",
    )


def forecast_totals(combined: DataFrame, start: str, end: str) -> DataFrame:
    """Per segment and measure, days and sums of value and bounds over [start, end].

    Summed daily bounds are sums, not an interval for the total.
    """
    rows = combined.where(F.col("purchase_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return rows.groupBy("segment", "measure").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("value", *BOUNDS)],
    )
