"""Jobs that hold predictions against later sales, checked by plain recomputation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcast.operators import customers, deliveries
from shopcast.plans.common import lines


def test_customers_not_yet_back_count_while_seen(spark):
    """Four customers: back after 2 and 5 days, not back in 3 days, and two orders on the last day."""
    rows = [(1, "2020-01-01"), (1, "2020-01-03"), (1, "2020-01-09"), (2, "2020-01-02"), (2, "2020-01-07"), (3, "2020-01-07")]
    rows += [(4, "2020-01-10"), (4, "2020-01-10")]
    lines = spark.createDataFrame(rows, "contact_id long, day string").selectExpr("contact_id", "date(day) purchase_date")
    got = [tuple(r) for r in customers.time_to_return(lines).orderBy("days").collect()]
    assert got == [(2020, 2, 3, 1, pytest.approx(1 / 3)), (2020, 5, 1, 1, 1.0)]
    assert customers.time_to_return(lines.where("false")).collect() == []


def test_deliveries_count_repeats_where_they_arrive(spark):
    line = (1, 1, 1, "2020-01-01", 1.0, None, None)
    rows = [(*line, "2020-01-01 23:00:00"), (*line, "2020-01-01 23:30:00"), (*line, "2020-01-04 00:00:00")]
    rows += [(None, 2, 1, "20200102", 1.0, None, None, "2020-01-02 01:00:00"), (1, 3, 1, "soon", 1.0, None, None, "2020-01-04 05:00:00")]
    schema = (
        "contact_id long, order_id long, product_id long, purchase_date string, quantity double, sales_amount decimal(18,2), "
        "channel string, loaded string"
    )
    raw = spark.createDataFrame(rows, schema).withColumn("loaded_at", F.to_timestamp("loaded")).withColumn("source", F.lit("s"))
    got = {r.load_day.day: tuple(r)[2:] for r in deliveries.delivery_quality(raw).collect()}
    assert got == {1: (2, 1, 0, 0, 0), 2: (1, 0, 1, 0, 0), 3: (0, 0, 0, 0, 0), 4: (2, 1, 0, 1, 1)}
    assert deliveries.delivery_quality(raw.where("false")).collect() == []
