"""Customer metrics: orders, spans, spend means and the monthly RFM summary.

Lines are reduced to orders, orders to customer-months and customer-months to
customers.  Each step is a partially aggregated shuffle, so a customer that
holds a large share of the lines (a guest-checkout account) collapses on the
map side instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.dates import period_index
from shopcast.functions.frames import attach_group_values


def order_totals(
    lines: DataFrame, by: Sequence[str] = (), with_last_day: bool = False, counted: str | None = None
) -> DataFrame:
    """One row per (contact_id, order_id): summed amount, earliest day, line count.

    ``with_last_day`` adds ``last_day``, the day of the order's latest line.
    ``counted`` names a boolean column: only lines where it is true count, but
    every line counts for ``last_day``.  An order without such lines has no
    ``purchase_date``.
    """
    last_day = [F.max("purchase_date").alias("last_day")] if with_last_day else []

    def of_counted(value: Column) -> Column:
        return value if counted is None else F.when(F.col(counted), value)

    return lines.groupBy(*by, "contact_id", "order_id").agg(
        F.coalesce(F.sum(of_counted(F.col("sales_amount"))), F.lit(0).cast("decimal(28,2)")).alias("order_amount"),
        F.min(of_counted(F.col("purchase_date"))).alias("purchase_date"),
        F.count(of_counted(F.lit(1))).alias("lines"),
        *last_day,
    )


def observed_summary(lines: DataFrame, by: Sequence[str] = (), with_monetary: bool = True) -> DataFrame:
    """``rfm_summary`` of lines, observed to their last day."""
    return rfm_summary(order_totals(lines, by=by, with_last_day=True), by=by, with_monetary=with_monetary)


def first_visits(lines: DataFrame) -> DataFrame:
    """Earliest purchase day per customer."""
    return lines.groupBy("contact_id").agg(F.min("purchase_date").alias("first_visit"))


def time_to_return(lines: DataFrame) -> DataFrame:
    """Per year of first visit, how many customers came back after how many days.

    ``share_returned`` is the Kaplan-Meier estimate: at every number of days the
    customers still at risk are those who were seen for at least so long, so
    recent customers who may yet return do not pull the share down.  A further
    order on the first day is no return.
    """
    own = Window.partitionBy("contact_id").orderBy("purchase_date")
    visits = lines.select("contact_id", "purchase_date").distinct()
    firsts = visits.select(
        F.col("purchase_date").alias("first_visit"), F.lead("purchase_date").over(own).alias("back"), F.row_number().over(own).alias("visit")
    ).where("visit = 1")
    waits = attach_group_values(firsts, lines.agg(F.max("purchase_date").alias("end")))
    steps = waits.groupBy(
        F.year("first_visit").alias("first_year"), F.datediff(F.coalesce("back", "end"), "first_visit").alias("days")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("back").alias("returned"))
    year = Window.partitionBy("first_year")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(year.orderBy("days"))
    return (
        steps.withColumn("at_risk", F.sum("n").over(year.orderBy(F.desc("days"))))
        .withColumn("share_returned", 1 - staying)
        .where("returned > 0")
        .select("first_year", "days", "at_risk", "returned", "share_returned")
    )


def customer_spans(lines: DataFrame) -> DataFrame:
    """First day, last day and total spend per customer."""
    return lines.groupBy("contact_id").agg(
        F.min("purchase_date").alias("first_visit"),
        F.max("purchase_date").alias("last_visit"),
        F.coalesce(F.sum("sales_amount"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
    )


def mean_customer_spend(lines: DataFrame) -> DataFrame:
    """Number of customers and the mean of their total spend."""
    per = lines.groupBy("contact_id").agg(F.sum("sales_amount").alias("spend"))
    return per.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("spend").cast("double")).alias("mean_spend"),
    )


def mean_customer_spend_by_year(lines: DataFrame) -> DataFrame:
    """Per calendar year, the mean total spend of the customers active that year."""
    per = lines.groupBy("contact_id", F.year("purchase_date").alias("year")).agg(
        F.sum("sales_amount").alias("spend")
    )
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("spend").cast("double")).alias("mean_spend"),
    )


def mean_customer_quantity(lines: DataFrame) -> DataFrame:
    """Number of customers and the mean of their total units."""
    per = lines.groupBy("contact_id").agg(F.sum("quantity").alias("units"))
    return per.agg(F.count(F.lit(1)).alias("customers"), F.avg("units").alias("mean_units"))


def flag_returning(lines: DataFrame) -> DataFrame:
    """Attach each customer's first day and whether the line falls on a later day.

    A second order on the first day is not a return.  The first visits are dealt
    out once more before the join: adaptive execution splits a dominant
    customer's lines over tasks only if no aggregate stands right under the join.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = first_visits(lines).repartition(parts)
    return lines.join(firsts, "contact_id", "left").withColumn(
        "is_returning", F.col("purchase_date") > F.col("first_visit")
    )


def returning_order_value(flagged: DataFrame) -> DataFrame:
    """Per customer, the number and mean value of orders on lines after the first day."""
    per_order = (
        flagged.where(F.col("is_returning"))
        .groupBy("contact_id", "order_id")
        .agg(F.sum("sales_amount").alias("value"))
    )
    return per_order.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("returning_orders"),
        F.avg(F.col("value").cast("double")).alias("mean_order_value"),
    )


def rfm_summary(
    orders: DataFrame,
    observation_end: str | None = None,
    by: Sequence[str] = (),
    with_monetary: bool = True,
    period: str = "month",
) -> DataFrame:
    """Frequency, recency, age (T) and mean repeat spend per customer, by month, week or day.

    ``orders`` has contact_id, order_amount and purchase_date (one row per
    order).  Orders after the observation end, and those without a day, are
    left out.  The end is the ISO day ``observation_end`` if given, else (per
    ``by`` group) the last line's day if the orders have a ``last_day``, else
    the last order's.  Several orders in one calendar month count as one purchase:

    - frequency = active months - 1
    - recency = last active month - first active month
    - T = end month - first active month
    - monetary_value = mean monthly total over the active months after the first,
      0 when frequency is 0.

    With ``period`` set to ``week`` (Monday to Sunday) or ``day``, all of these
    count that period instead of the month.

    The last day is looked up among the customers' rows, after the lines have
    been read and totalled.  Spark does that work once for both uses only if
    they read the same columns, so whole rows are compared.
    """
    by = list(by)
    day = "last_day" if "last_day" in orders.columns and observation_end is None else "purchase_date"
    end = F.to_date(F.lit(observation_end))
    dated = orders if observation_end is None else orders.where(F.col("purchase_date") <= end)
    monthly = dated.groupBy(*by, "contact_id", period_index("purchase_date", period).alias("_m")).agg(
        F.sum(F.col("order_amount").cast("double")).alias("_total"),
        F.max(day).alias("_last_day"),
    )
    per = monthly.groupBy(*by, "contact_id").agg(
        F.max("_last_day").alias("_last_day"),
        F.count("_m").alias("_months"),
        F.min("_m").alias("_first_m"),
        F.max("_m").alias("_last_m"),
        F.sum(F.when(F.col("_m").isNotNull(), F.col("_total"))).alias("_sum"),
        F.min_by("_total", "_m").alias("_first_total"),
    )
    if observation_end is None:
        row = F.struct("_last_day", *[c for c in per.columns if c not in (*by, "_last_day")])
        latest = per.groupBy(*by).agg(F.max(row).alias("_latest"))
        per = attach_group_values(per, latest, by).where(row <= F.col("_latest"))
        end = F.col("_latest")["_last_day"]
    per = per.where("_months > 0").withColumn("_end_m", period_index(end, period))
    freq = (F.col("_months") - 1).cast("bigint")
    cols = [
        *by,
        "contact_id",
        freq.alias("frequency"),
        (F.col("_last_m") - F.col("_first_m")).cast("bigint").alias("recency"),
        (F.col("_end_m") - F.col("_first_m")).cast("bigint").alias("T"),
    ]
    if with_monetary:
        cols.append(
            F.when(freq > 0, (F.col("_sum") - F.col("_first_total")) / freq)
            .otherwise(F.lit(0.0))
            .alias("monetary_value")
        )
    return per.select(*cols)


def calibration_holdout(
    orders: DataFrame,
    calibration_end: str,
    observation_end: str,
    by: Sequence[str] = (),
    with_sales: bool = False,
    period: str = "month",
) -> DataFrame:
    """Summary up to ``calibration_end`` joined to active months after it.

    frequency_holdout counts the calendar months in (calibration_end,
    observation_end] with an order (not minus one); duration_holdout is the
    month difference of the two ends.  Customers first seen after the
    calibration end are left out.  ``with_sales`` adds sales_holdout, the
    order total in the same window, from the same aggregate.  ``period`` is
    that of ``rfm_summary`` and replaces the month in all of this.
    """
    by = list(by)
    cal = rfm_summary(orders, observation_end=calibration_end, by=by, period=period)
    cal = cal.select(
        *by,
        "contact_id",
        *[F.col(c).alias(f"{c}_cal") for c in ("frequency", "recency", "T", "monetary_value")],
    )
    cal_end = F.to_date(F.lit(calibration_end))
    obs_end = F.to_date(F.lit(observation_end))
    hold = (
        orders.where((F.col("purchase_date") > cal_end) & (F.col("purchase_date") <= obs_end))
        .groupBy(*by, "contact_id")
        .agg(
            F.count_distinct(period_index("purchase_date", period)).alias("frequency_holdout"),
            *([F.sum(F.col("order_amount").cast("double")).alias("sales_holdout")] if with_sales else []),
        )
    )
    duration = (period_index(obs_end, period) - period_index(cal_end, period)).cast("bigint")
    # Null-safe equality adds no filter to either side, so both share the reading of the lines.
    key = [*by, "contact_id"]
    hold = hold.withColumnsRenamed({k: f"{k}_of_holdout" for k in key})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_of_holdout")) for k in key])
    out = (
        cal.join(hold, same, "left")
        .drop(*[f"{k}_of_holdout" for k in key])
        .withColumn("frequency_holdout", F.coalesce(F.col("frequency_holdout"), F.lit(0)).cast("bigint"))
        .withColumn("duration_holdout", duration)
    )
    if with_sales:
        out = out.withColumn("sales_holdout", F.coalesce(F.col("sales_holdout"), F.lit(0.0)))
    return out


def repeat_customers(rfm: DataFrame) -> DataFrame:
    """Customers with at least one repeat month (frequency > 0)."""
    return rfm.where(F.col("frequency") > 0)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows under a total order, so the preview is repeatable."""
    return df.orderBy(*order_by).limit(n)
