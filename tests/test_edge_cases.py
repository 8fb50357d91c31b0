"""Edge cases: empty inputs, all-null and constant columns, a single class."""

from __future__ import annotations

import datetime as dt

from propensity.operators import logistic, metrics, transforms
from propensity.operators.transforms import EqualWidthBins, Fill, OneHot
from propensity.plans import features as feat

CUSTOMER_SCHEMA = ("cust_id long, income double, age int, years_with_bank int, nbr_children int, "
                   "gender string, marital_status int, state_code string")
ACCOUNT_SCHEMA = "acct_nbr long, cust_id long, acct_type string, starting_balance double, ending_balance double"
TXN_SCHEMA = "tran_id long, acct_nbr long, tran_date date, principal_amt double, interest_amt double"


def test_empty_tables_give_an_empty_feature_table(spark):
    out = feat.feature_table(spark.createDataFrame([], CUSTOMER_SCHEMA),
                             spark.createDataFrame([], ACCOUNT_SCHEMA),
                             spark.createDataFrame([], TXN_SCHEMA))
    assert out.count() == 0 and len(out.columns) == 29


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 7.0, None), (2, None, 7.0, None)],
                               "id int, x double, c double, s string")
    specs = [Fill("x", "x_f"), EqualWidthBins("c", "c_bin", 10), EqualWidthBins("x", "x_bin", 10),
             OneHot("s", {"A": "a_ind"})]
    rows = transforms.fit_apply(df, specs, keep=["id"]).collect()
    assert [r["x_f"] for r in rows] == [None, None]
    assert [r["c_bin"] for r in rows] == [1, 1]
    assert [r["x_bin"] for r in rows] == [None, None]
    assert [r["a_ind"] for r in rows] == [0, 0]


def test_customers_without_any_account_or_transaction(spark):
    customers = spark.createDataFrame([(1, 10.0, 30, 1, 0, "F", 1, "CA")], CUSTOMER_SCHEMA)
    accounts = spark.createDataFrame([(5, 99, "CK", 1.0, 2.0)], ACCOUNT_SCHEMA)  # owner unknown
    txns = spark.createDataFrame([(1, 5, dt.date(2020, 1, 1), 1.0, 0.0)], TXN_SCHEMA)
    row = feat.feature_table(customers, accounts, txns).first()
    assert row["cc_acct_ind"] is None and row["ck_avg_bal"] is None
    assert row["ck_avg_tran_amt"] == 0.0 and row["q1_trans_cnt"] is None


def test_single_class_fit_does_not_fail(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(20)], "x double, y int")
    fit = logistic.fit(df, ["x"], "y", max_iter=10)
    assert fit.report["n_rows"] == 20
    assert fit.report["null_log_likelihood"] == 0.0
    assert fit.report["mcfadden_r2"] is None


def test_metrics_and_confusion_of_no_rows(spark):
    empty = spark.createDataFrame([], "y int, p int")
    row = metrics.classification_metrics(empty, "y", "p").first()
    assert row["n"] == 0 and row["accuracy"] == 0.0 and row["f1"] == 0.0
    cells = metrics.confusion_matrix(empty, "y", "p").collect()
    assert len(cells) == 4 and all(c["row_count"] == 0 for c in cells)
