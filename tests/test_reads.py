"""How often jobs read and compute the same thing, and how wide the rows are that they count."""

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcast.functions import special
from shopcast.functions.segments import segment_of
from shopcast.operators.customers import calibration_holdout, order_totals
from shopcast.operators.lines import clean_percentile, valid_lines


def _lines(spark, n=2000):
    return spark.range(n).selectExpr(
        "id % 50 contact_id", "id order_id", "id % 7 product_id", "cast(date_add(date'2013-01-01', int(id * 37 % 365)) as string) purchase_date",
        "double(id % 9) quantity", "cast(id % 100 as decimal(18,2)) sales_amount", "'web' channel",
    )


def test_lines_are_read_once_for_limits_and_result(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    _lines(spark).write.parquet(path)
    cleaned = clean_percentile(valid_lines(spark.read.parquet(path)))
    assert len(cleaned.collect()) == 1980
    final = cleaned._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_equal_summaries_share_one_series(monkeypatch):
    summed, sums = [], special.hyp2f1_np
    monkeypatch.setattr(special, "hyp2f1_np", lambda *args: summed.append(len(args[0])) or sums(*args))
    columns = [pd.Series([v, w] * 500) for v, w in ((1.0, 2.0), (1.0, 1.0), (1.0, 1.0), (0.5, 0.5), (60, 60))]
    # 2F1(1, 1; 1; z) = 1 / (1 - z) and 2F1(2, 1; 1; z) = 1 / (1 - z)^2.
    assert special._series_of_batch(*columns).tolist() == pytest.approx([2.0, 4.0] * 500)
    assert summed == [2]


def test_batches_of_a_task_share_their_series(monkeypatch):
    summed, sums = [], special.hyp2f1_np
    monkeypatch.setattr(special, "hyp2f1_np", lambda *args: summed.append(len(args[0])) or sums(*args))
    first, second = ([pd.Series([v]) for v in (a, 1.0, 1.0, 0.5, 60)] for a in (1.0, 2.0))
    found = [s.tolist() for s in special._series_of_task(iter([first, second, first]))]
    assert found == [pytest.approx([v]) for v in (2.0, 4.0, 2.0)]
    assert summed == [1, 1]


def test_the_text_of_a_day_is_read_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    _lines(spark, 20).write.parquet(path)
    valid = valid_lines(spark.read.parquet(path), distinct=False)
    assert valid.count() == 20
    assert valid._jdf.queryExecution().executedPlan().toString().count("regexp_replace") == 1


def test_calibration_and_later_sales_read_lines_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    _lines(spark).write.parquet(path)
    segmented = valid_lines(spark.read.parquet(path)).withColumn("segment", segment_of("channel"))
    split = calibration_holdout(order_totals(segmented, ["segment"]), "2013-06-30", "2013-12-31", ["segment"], with_sales=True)
    assert split.agg(F.sum("frequency_holdout")).first()[0] > 0 and len(split.collect()) == 50
    final = split._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_lines_are_dealt_out_once_for_distinct_lines_and_order_totals(spark):
    lines = _lines(spark, 200)
    totals = order_totals(valid_lines(lines.union(lines)))
    assert {r.lines for r in totals.collect()} == {1} and totals.count() == 200
    final = totals._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
