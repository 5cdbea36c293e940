"""Revenue prediction straight from CSV exports."""

import os

import pytest

from shopcast.plans import clv_jobs
from shopcast.plans.common import lines


def test_exports_without_channel_predict_the_same_sales(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    paths = []
    for name in ("order_lines", "later_lines"):
        paths.append(os.path.join(scratch_dir, name))
        lines(spark, base, name).drop("channel").write.option("header", True).csv(paths[-1])
    got = clv_jobs.predict_sales_from_csv(spark, *paths).first()
    want = clv_jobs.predict_sales(spark, base).first()
    assert tuple(got) == pytest.approx(tuple(want), rel=1e-3)
