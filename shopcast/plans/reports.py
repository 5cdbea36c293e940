"""Named jobs for profiling, cleaning, customer metrics, cohorts and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import cohorts as co
from shopcast.operators import customers as cu
from shopcast.operators import lines as li
from shopcast.operators import profiling as pr
from shopcast.operators import timeseries as ts
from shopcast.plans.common import cleaned, lines, percentile_cleaned
from shopcast.sources.tables import read_order_lines, read_table


def parse_purchase_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with its text day typed (unreadable text is null)."""
    raw = read_order_lines(spark, base)
    return li.with_purchase_day(raw).select("order_id", "product_id", "purchase_date", "purchase_day", "loaded_at")


def clean_lines_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Lines inside the fixed limits: 0 < quantity <= 50 and amount < 3000."""
    return cleaned(spark, base)


def clean_lines_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Lines with 0 < amount <= its P99.995 and quantity <= its P99.99, cut-offs from all lines."""
    return percentile_cleaned(spark, base)


def lines_below_amount_q3(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose amount is strictly below the third quartile of all amounts."""
    return li.below_quantile(lines(spark, base), "sales_amount", 0.75)


def sales_points(spark: SparkSession, base: str) -> DataFrame:
    """Day, amount and product of every cleaned line, the rows behind sales scatter plots."""
    return li.sales_points(cleaned(spark, base))


PROFILE_COLUMNS = ("contact_id", "order_id", "product_id", "purchase_date", "quantity", "sales_amount")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per line column: type, minimum, quartiles, mean, maximum and null count."""
    return pr.column_summary(lines(spark, base), PROFILE_COLUMNS)


def distinct_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values per raw column, a null counting as one more value."""
    return pr.distinct_counts(read_order_lines(spark, base))


def purchase_date_range(spark: SparkSession, base: str) -> DataFrame:
    """First and last purchase day over all lines."""
    return pr.date_range(lines(spark, base, distinct=False))


def amount_quantity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quantiles of amount and quantity used to pick cleaning cut-offs."""
    return pr.quantiles(
        lines(spark, base),
        [("sales_amount", (0.85, 0.90, 0.99995)), ("quantity", (0.85, 0.90, 0.9999))],
    )


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Amount and quantity quantiles from one bounded-memory sketch pass."""
    probs = (0.25, 0.5, 0.75, 0.9, 0.99)
    return pr.approx_quantiles(lines(spark, base), [("sales_amount", probs), ("quantity", probs)])


def lines_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Line count per customer, largest first."""
    return pr.lines_per_customer(lines(spark, base))


def quantity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Line count per quantity value, highest quantity first, null last."""
    return pr.quantity_counts(lines(spark, base))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram of all line amounts with about 100 bins."""
    return pr.histogram(lines(spark, base), "sales_amount", bins=100)


def q3_amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram of the amounts below their third quartile, default bin count."""
    return pr.histogram(lines_below_amount_q3(spark, base), "sales_amount")


def amount_outlier_test(spark: SparkSession, base: str) -> DataFrame:
    """Chi-squared test of the amount farthest from the mean; no rows are removed."""
    return pr.chisq_outlier_test(lines(spark, base), "sales_amount")


def quantity_outlier_test(spark: SparkSession, base: str) -> DataFrame:
    """Chi-squared test of the quantity farthest from the mean; no rows are removed."""
    return pr.chisq_outlier_test(lines(spark, base), "quantity")


def approx_daily_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per day from HyperLogLog++ sketches (2% relative error)."""
    return lines(spark, base, distinct=False).groupBy("purchase_date").agg(
        F.approx_count_distinct("contact_id", 0.02).cast("bigint").alias("customers")
    )


# Customer metrics

def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row per order: summed amount, earliest day and line count (uncleaned lines)."""
    return cu.order_totals(lines(spark, base))


def preview_orders(spark: SparkSession, base: str) -> DataFrame:
    """The first five orders by customer and order id, a repeatable preview."""
    return cu.preview(order_totals(spark, base), ["contact_id", "order_id"], 5)


def mean_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Customers with a cleaned line and the mean of their total spend."""
    return cu.mean_customer_spend(cleaned(spark, base))


def mean_customer_spend_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the customers active that year and their mean spend that year."""
    return cu.mean_customer_spend_by_year(cleaned(spark, base))


def mean_customer_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Customers with a cleaned line and the mean of their total units."""
    return cu.mean_customer_quantity(cleaned(spark, base))


def first_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's first cleaned purchase day."""
    return cu.first_visits(cleaned(spark, base, distinct=False))


def time_to_return(spark: SparkSession, base: str) -> DataFrame:
    """How soon first-time customers come back, per year of their first visit."""
    return cu.time_to_return(cleaned(spark, base, distinct=False))


def customer_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's first day, last day and total spend on cleaned lines."""
    return cu.customer_spans(cleaned(spark, base))


def returning_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, the count and mean value of orders placed after the first purchase day."""
    return cu.returning_order_value(cu.flag_returning(cleaned(spark, base)))


def customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly RFM summary of percentile-cleaned orders, observed to their last day."""
    return cu.observed_summary(percentile_cleaned(spark, base))


def repeat_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customers who bought in more than one month: the spend model's training rows."""
    return cu.repeat_customers(customer_summary(spark, base))


def later_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly summary of the later export's customers, uncleaned, without spend."""
    return cu.observed_summary(lines(spark, base, "later_lines"), with_monetary=False)


def calibration_holdout_nov2013(spark: SparkSession, base: str) -> DataFrame:
    """Summary up to 2013-11-30 with active months to 2013-12-31 as the holdout."""
    return cu.calibration_holdout(cu.order_totals(lines(spark, base)), "2013-11-30", "2013-12-31")


def calibration_holdout_mar2013(spark: SparkSession, base: str) -> DataFrame:
    """Summary up to 2013-03-31 with active months to 2013-12-31 as the holdout."""
    return cu.calibration_holdout(cu.order_totals(lines(spark, base)), "2013-03-31", "2013-12-31")


# Cohorts and single-visit customers

def cohort_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned lines tagged with first visit, return flag, monthly cohort and month of age."""
    return co.cohort_lines(cleaned(spark, base))


def _cohort_membership(spark: SparkSession, base: str) -> DataFrame:
    """Cohort-tagged cleaned lines without the repeat collapse: for distinct counts only."""
    return co.cohort_lines(cleaned(spark, base, distinct=False).select("contact_id", "order_id", "purchase_date"))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per monthly cohort and month of age (long form)."""
    return co.cohort_retention(_cohort_membership(spark, base))


def cohort_orders(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders per monthly cohort and month of age."""
    return co.cohort_orders(_cohort_membership(spark, base))


def cohort_new_customers(spark: SparkSession, base: str) -> DataFrame:
    """Size of each monthly cohort: distinct customers on first-visit lines."""
    return co.cohort_new_customers(_cohort_membership(spark, base))


def cohort_returning_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per cohort who bought again on a later day."""
    return co.cohort_returning_customers(_cohort_membership(spark, base))


def cohort_retention_rates(spark: SparkSession, base: str) -> DataFrame:
    """Retention as a share of each cohort's size, per month of age."""
    return co.cohort_retention_rates(_cohort_membership(spark, base))


def cohort_arpu(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per original cohort member by cohort and month of age."""
    return co.cohort_arpu(cohort_lines(spark, base))


def daily_new_customers(spark: SparkSession, base: str) -> DataFrame:
    """Per day, first-visit lines and distinct customers making their first visit."""
    return co.daily_new_customers(cohort_lines(spark, base))


def single_visit_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose first and last cleaned days are the same."""
    return co.single_visit_customers(customer_spans(spark, base))


def single_visit_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per visit day: single-visit customers, their spend and spend per customer."""
    return co.single_visit_daily(single_visit_customers(spark, base))


def single_visit_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Days and correlation of daily single-visit customers with their daily spend."""
    return co.single_visit_correlation(single_visit_daily(spark, base))


def single_visit_spend_jan2013(spark: SparkSession, base: str) -> DataFrame:
    """Spend of single-visit customers who visited in January 2013."""
    return co.single_visit_spend(single_visit_daily(spark, base), "2013-01-01", "2013-01-31")


# Daily series

def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales amount of cleaned lines per purchase day."""
    return ts.daily_sales(cleaned(spark, base))


def daily_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Units of cleaned lines per purchase day."""
    return ts.daily_quantity(cleaned(spark, base))


def daily_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders among cleaned lines per purchase day."""
    return ts.daily_orders(cleaned(spark, base, distinct=False))


def daily_series_filled(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free daily orders and sales series per channel segment and for all lines."""
    return ts.daily_series(cleaned(spark, base))


def lines_with_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned line with its day's distinct orders and sales attached."""
    return ts.with_daily_totals(cleaned(spark, base))


def weekly_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Trend, weekly seasonal part and remainder of the daily order series per segment."""
    orders = daily_series_filled(spark, base).where(F.col("measure") == "orders").drop("measure")
    return ts.seasonal_decompose(orders, 7, ["segment"])


def sales_history_with_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily history per segment and measure followed by the published forecast."""
    published = read_table(spark, base, "published_forecasts").distinct()
    return ts.append_forecast(daily_series_filled(spark, base), published)


def forecast_long(spark: SparkSession, base: str) -> DataFrame:
    """History plus forecast reshaped to one row per day and series, for plotting."""
    return ts.forecast_long(sales_history_with_forecast(spark, base))


def forecast_totals_2014(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and measure, sums of daily values and bounds over 2014."""
    return ts.forecast_totals(sales_history_with_forecast(spark, base), "2014-01-01", "2014-12-31")


def forecast_totals_jan2014(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and measure, sums of daily values and bounds over January 2014."""
    return ts.forecast_totals(sales_history_with_forecast(spark, base), "2014-01-01", "2014-01-31")
