"""Updates of the stored feature table, load by load, against full rebuilds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensity import session
from propensity.plans import features, refresh
from propensity.sources import raw


def rows_of(table):
    return {r["cust_id"]: r.asDict() for r in table.collect()}


def test_loads_add_up_to_a_full_rebuild(spark, odd):
    customers = raw.customers(spark, odd, features.CUSTOMER_INPUTS)
    accounts = raw.accounts(spark, odd, features.ACCOUNT_INPUTS)
    rows = raw.read_table(spark, odd, "bank_transactions").withColumn("part", F.pmod("tran_id", F.lit(3)))
    load = lambda n: rows.where(F.col("part") == n).drop("part")
    sums, table = session.new_run_dir(spark, "sums"), session.new_run_dir(spark, "features")
    known_later = accounts.where("acct_nbr % 2 = 0")
    refresh.take_load("a", load(0), customers, known_later, sums, table)
    refresh.take_load("b", load(1).limit(5), customers, accounts, sums, table)  # a delivery that was cut short
    refresh.take_load("b", load(1), customers, accounts, sums, table)
    got = rows_of(refresh.take_load("c", load(2).unionByName(load(2)), customers, accounts, sums, table))
    expected = rows_of(features.feature_table(customers, accounts, raw.transactions(spark, odd)))
    assert got.keys() == expected.keys()
    for cust_id, row in expected.items():
        assert got[cust_id] == {c: pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for c, v in row.items()}
