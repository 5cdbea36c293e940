"""Purchase days as text, and the day to which customers are observed."""

import datetime

from shopcast.functions.dates import parse_day
from shopcast.operators import customers


def test_only_real_days_in_known_layouts_are_read(spark):
    good = ["2013-01-02", "\t2013-01-02\n", " 20130102 ", "2013/01/02"]
    bad = ["0000-01-01", "-2013-01-01", "+12013-01-01", "2013-1-2", "2013-02-30", "31/12/2013", "", None, "2013-01/02"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "day string").select(parse_day("day")).collect()
    assert [r[0] for r in rows] == [datetime.date(2013, 1, 2)] * len(good) + [None] * len(bad)


def test_customers_are_observed_to_the_last_line(spark):
    """An order with lines in two months begins in the first and is observed to the second."""
    day = datetime.date
    lines = [(1, 1, 5.0, day(2013, 10, 1)), (2, 2, 5.0, day(2013, 11, 30)), (2, 2, 5.0, day(2013, 12, 1))]
    lines = spark.createDataFrame(lines, "contact_id long, order_id long, sales_amount double, purchase_date date")
    lines = lines.withColumn("sales_amount", lines.sales_amount.cast("decimal(18,2)"))
    summary = customers.rfm_summary(customers.order_totals(lines, with_last_day=True))
    assert {r.contact_id: r["T"] for r in summary.collect()} == {1: 2, 2: 1}


def test_a_day_is_read_with_one_expression_on_its_text(spark):
    assert str(parse_day("day")).count("regexp") == 1
