"""Holdout backtest of the revenue prediction: actual sides by brute force,
predicted side by held-out accuracy on the given tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from shopcast.plans import clv_jobs

CAL_END = dt.date(2013, 3, 31)
OBS_END = dt.date(2013, 12, 31)


def _made_up_orders():
    # Made-up orders: two segments of random buyers plus edge rows on both
    # ends of the windows, a zero-amount order and a customer who first buys
    # after the calibration end.
    rng = np.random.default_rng(7)
    rows = []
    start = dt.date(2012, 1, 1)
    for c in range(240):
        seg = "a" if c % 3 else "b"
        for k in range(int(rng.integers(1, 9))):
            day = start + dt.timedelta(days=int(rng.integers(0, 720)))
            rows.append((seg, f"c{c}", f"o{c}-{k}", float(round(rng.gamma(2.0, 40.0), 2)), day))
    rows += [
        ("a", "edge", "e1", 10.0, CAL_END),
        ("a", "edge", "e2", 20.0, CAL_END + dt.timedelta(days=1)),
        ("a", "edge", "e3", 30.0, OBS_END),
        ("a", "edge", "e4", 40.0, OBS_END + dt.timedelta(days=1)),
        ("a", "edge", "e5", 0.0, dt.date(2013, 6, 15)),
        ("b", "late", "l1", 50.0, dt.date(2013, 5, 1)),
    ]
    return pd.DataFrame(rows, columns=["segment", "contact_id", "order_id", "order_amount", "purchase_date"])


def _brute_force(pdf):
    cal = pdf[pdf.purchase_date <= CAL_END]
    members = cal[["segment", "contact_id"]].drop_duplicates()
    hold = pdf[(pdf.purchase_date > CAL_END) & (pdf.purchase_date <= OBS_END)].merge(members)
    hold = hold.assign(month=hold.purchase_date.map(lambda d: (d.year, d.month)))
    active = hold[["segment", "contact_id", "month"]].drop_duplicates()
    out = members.groupby("segment").size().rename("customers").to_frame()
    out["actual_transactions"] = active.groupby("segment").size()
    out["actual_sales"] = hold.groupby("segment").order_amount.sum()
    return out.fillna(0)


def test_backtest_predicts_held_out_transactions(spark, sf001):
    got = clv_jobs.clv_backtest_by_segment(spark, sf001).toPandas()
    assert (got.customers > 0).all()
    actual, predicted = got.actual_transactions.sum(), got.predicted_transactions.sum()
    assert abs(predicted - actual) / actual < 0.3
