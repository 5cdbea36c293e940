"""Operators on a few made-up order lines whose results were worked out by hand."""

import pytest

from shopcast.operators import clv, customers, lines
from shopcast.sources.tables import read_transactions_csv

# Customer 1 has several orders in a month, 2 crosses a month, 3 orders twice on
# a day, 4 sits on the cleaning limits, 5 and 6 have negative and zero values.
ORDERS = """contact_id,order_id,product_id,purchase_date,quantity,sales_amount
1,101,11,2013-01-05,1,10.00
1,101,12,2013-01-05,2,20.00
1,102,11,2013-01-20,1,15.00
1,103,13,2013-03-02,1,40.00
1,104,11,2013-12-01,3,25.00
1,105,12,2013-12-31,1,35.00
2,201,12,2013-01-31,1,50.00
2,202,13,2013-02-01,2,30.00
3,301,11,2013-01-05,1,12.00
3,302,12,2013-01-05,1,8.00
4,401,13,2013-02-10,50,2999.99
4,402,13,2013-04-10,1,3000.00
4,403,11,2013-05-10,51,100.00
5,501,11,2013-03-31,1,-10.00
5,502,12,2013-04-01,0,5.00
6,601,13,2013-12-15,1,0.00
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("orders") / "orders.csv"
    path.write_text(ORDERS)
    return lines.valid_lines(read_transactions_csv(spark, str(path))).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_cleaning(raw):
    dropped = lambda kept: {r.order_id for r in raw.select("order_id").exceptAll(kept.select("order_id")).collect()}
    assert dropped(lines.clean_fixed(raw)) == {402, 403, 502}
    assert dropped(lines.clean_percentile(raw)) == {402, 403, 501, 601}
    cuts = lines.quantile_row(raw, [("sales_amount", 0.99995, "a"), ("quantity", 0.9999, "q")]).first()
    assert tuple(cuts) == pytest.approx((2999.9999925, 50.9985))


def test_customer_summaries(raw):
    orders = customers.order_totals(lines.clean_percentile(raw), with_last_day=True)
    summary = customers.rfm_summary(orders)
    assert rows(summary, "contact_id", "frequency", "recency", "T", "monetary_value") == [
        (1, 2, 11, 11, 50), (2, 1, 1, 11, 30), (3, 0, 0, 11, 0), (4, 0, 0, 10, 0), (5, 0, 0, 8, 0),
    ]
    split = customers.calibration_holdout(customers.order_totals(raw), "2013-03-31", "2013-12-31")
    assert rows(split, "contact_id", "frequency_cal", "recency_cal", "T_cal", "frequency_holdout") == [
        (1, 1, 2, 2, 1), (2, 1, 1, 2, 0), (3, 0, 0, 2, 0), (4, 0, 0, 1, 2), (5, 0, 0, 0, 1),
    ]


def test_order_with_lines_on_two_days_is_observed_to_the_later(spark):
    made_up = spark.createDataFrame([(1, 1, "2013-11-30", 5.0), (1, 1, "2013-12-01", 5.0)], "contact_id long, order_id long, d string, a double")
    orders = made_up.selectExpr("contact_id", "order_id", "date(d) purchase_date", "cast(a as decimal(18,2)) sales_amount")
    assert customers.rfm_summary(customers.order_totals(orders, with_last_day=True)).first()["T"] == 1


def test_known_model_values(spark):
    people = [(0, 0, 0), (0, 0, 12), (2, 6, 12), (5, 11, 12)]
    summary = spark.createDataFrame(people, "frequency long, recency long, T long")
    params = spark.createDataFrame([(0.8, 4.0, 1.5, 3.0)], "r double, alpha double, a double, b double")
    got = {(r.frequency, r["T"]): (r.p_alive, r.expected_purchases) for r in clv.score_purchases(summary, params).collect()}
    want = [(0.666667, 0.994848), (0.397501, 0.203548), (0.472020, 0.780471), (0.785777, 2.536296)]
    for (x, _, age), values in zip(people, want, strict=True):
        assert got[x, age] == pytest.approx(values, abs=1e-6)
    fit = clv.frequency_fit(summary.where("recency = 6"), params).orderBy("frequency").collect()
    assert [r.expected for r in fit[:4]] == pytest.approx([0.553251, 0.217805, 0.102661, 0.053160], abs=1e-6)
    spend = spark.createDataFrame([(0, 0.0), (1, 50.0), (4, 20.0)], "frequency long, monetary_value double")
    known = clv.expected_spend(spend, spark.createDataFrame([(6.0, 4.0, 15.0)], "p double, q double, v double"))
    assert [r.expected_spend for r in known.orderBy("frequency").collect()] == pytest.approx([30, 43.333333, 21.111111])
