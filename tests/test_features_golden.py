"""A five-customer worked case of the feature table, computed by hand.

The rows below are made up for the test.  They cover a customer with two
account types and weighted averages, one whose only account has no
transactions, one with an unencoded account type, one with no account and
all-null demographics, and an orphan transaction.
"""

from __future__ import annotations

import datetime as dt

import pytest

from propensity.plans import features as feat

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame([
        (1, 0.0, 20, 1, 0, "F", 1, "CA"),
        (2, 50000.0, 45, 2, 1, "M", 2, "NY"),
        (3, 100000.0, 70, 5, None, "F", 3, "WA"),
        (4, None, None, None, 2, None, None, None),
        (5, 25000.0, 30, 6, 4, "M", 4, "TX"),
        (5, 25000.0, 30, 6, 4, "M", 4, "TX"),  # an exact repeat counts once
    ], "cust_id long, income double, age int, years_with_bank int, nbr_children int, "
       "gender string, marital_status int, state_code string")
    accounts = spark.createDataFrame([
        (10, 1, "CK", 100.0, 300.0),
        (11, 1, "CC", 50.0, 150.0),
        (20, 2, "SV", 1000.0, None),
        (30, 3, None, 10.0, 20.0),
        (50, 5, "CK", 200.0, 400.0),
    ], "acct_nbr long, cust_id long, acct_type string, starting_balance double, ending_balance double")
    transactions = spark.createDataFrame([
        (1, 10, D(2020, 1, 15), 10.0, 0.0),
        (2, 10, D(2020, 3, 31), -30.0, 0.0),
        (3, 10, D(2021, 4, 1), 58.0, 2.0),
        (4, 11, D(2020, 12, 31), 76.0, 4.0),
        (5, 30, D(2020, 7, 1), 5.0, 0.0),
        (6, 50, D(2020, 9, 30), 40.0, None),
        (7, 50, D(2021, 10, 1), 20.0, 1.0),
        (8, 99, D(2020, 2, 2), 1.0, 1.0),
    ], "tran_id long, acct_nbr long, tran_date date, principal_amt double, interest_amt double")
    return (customers.dropDuplicates(["cust_id"]), accounts, transactions)


@pytest.fixture(scope="module")
def rows(tables):
    out = feat.feature_table(*tables).collect()
    return {r["cust_id"]: r.asDict() for r in out}


EXPECTED = {
    1: dict(income_bins=1, age_bins=1, tot_cust_years=1, tot_children=0, female_ind=1, single_ind=1,
            married_ind=0, separated_ind=0, state_code="CA", ca_resident_ind=1, ny_resident_ind=0,
            tx_resident_ind=0, ck_acct_ind=1, sv_acct_ind=0, cc_acct_ind=1, ck_avg_bal=300.0,
            sv_avg_bal=0.0, cc_avg_bal=50.0, ck_avg_tran_amt=10.0, sv_avg_tran_amt=0.0,
            cc_avg_tran_amt=20.0, q1_trans_cnt=2, q2_trans_cnt=1, q3_trans_cnt=0, q4_trans_cnt=1),
    2: dict(income_bins=51, age_bins=6, tot_cust_years=2, tot_children=1, female_ind=0, married_ind=1,
            ny_resident_ind=1, state_code="NY", ck_acct_ind=0, sv_acct_ind=1, cc_acct_ind=0,
            ck_avg_bal=0.0, sv_avg_bal=1225.0, cc_avg_bal=0.0, ck_avg_tran_amt=0.0,
            sv_avg_tran_amt=None, cc_avg_tran_amt=0.0, q1_trans_cnt=None, q4_trans_cnt=None),
    3: dict(income_bins=100, age_bins=10, tot_cust_years=5, tot_children=1, female_ind=1,
            separated_ind=1, state_code="OTHER", ck_acct_ind=0, sv_acct_ind=0, cc_acct_ind=0,
            ck_avg_bal=0.0, ck_avg_tran_amt=0.0, q1_trans_cnt=0, q3_trans_cnt=1),
    4: dict(income_bins=38, age_bins=4, tot_cust_years=3, tot_children=2, female_ind=1, married_ind=1,
            ny_resident_ind=1, state_code="OTHER", ck_acct_ind=None, sv_acct_ind=None, cc_acct_ind=None,
            ck_avg_bal=None, sv_avg_bal=None, cc_avg_bal=None, ck_avg_tran_amt=0.0,
            sv_avg_tran_amt=0.0, cc_avg_tran_amt=0.0, q1_trans_cnt=None, q2_trans_cnt=None),
    5: dict(income_bins=26, age_bins=3, tot_cust_years=6, tot_children=4, female_ind=0,
            tx_resident_ind=1, state_code="TX", ck_acct_ind=1, ck_avg_bal=600.0,
            ck_avg_tran_amt=21.0, q3_trans_cnt=1, q4_trans_cnt=1, q1_trans_cnt=0),
}


@pytest.mark.parametrize("cust_id", sorted(EXPECTED))
def test_golden_customer(rows, cust_id):
    got = rows[cust_id]
    for column, want in EXPECTED[cust_id].items():
        if isinstance(want, float):
            assert got[column] == pytest.approx(want), column
        else:
            assert got[column] == want, column


def test_one_row_per_distinct_customer_in_order(rows, tables):
    assert sorted(rows) == [1, 2, 3, 4, 5]
    out = feat.feature_table(*tables)
    from propensity.model_spec import FEATURE_TABLE_COLUMNS
    assert out.columns == FEATURE_TABLE_COLUMNS


def test_direct_join_agrees_with_partial_sums(spark, tables):
    """The partial-sum roll-up equals means over the materialised join."""
    from pyspark.sql import functions as F
    customers, accounts, transactions = tables
    acct = feat.with_type_balances(feat.transform_accounts(accounts))
    tran = feat.transaction_flags(transactions)
    joined = (customers.select("cust_id").join(acct.where("cust_id IS NOT NULL"), "cust_id", "left")
              .join(tran.drop("tran_id"), "acct_nbr", "left"))
    amounts = {t: F.when(F.col(f"{t}_acct_ind") == 1, F.col("amount")).otherwise(F.lit(0.0))
               for t in ("ck", "sv", "cc")}
    direct = joined.groupBy("cust_id").agg(
        *[F.avg(f"{t}_bal").alias(f"{t}_avg_bal") for t in ("ck", "sv", "cc")],
        *[F.avg(e).alias(f"{t}_avg_tran_amt") for t, e in amounts.items()],
        *[F.sum(f"q{i}_trans").alias(f"q{i}_trans_cnt") for i in (1, 2, 3, 4)]).collect()
    fast = {r["cust_id"]: r for r in feat.feature_table(*tables).collect()}
    for r in direct:
        for c in r.asDict():
            if c != "cust_id":
                assert fast[r["cust_id"]][c] == pytest.approx(r[c]), (r["cust_id"], c)
