"""Features from bucketed tables: no shuffle of transactions, also with one account that holds most of them."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from propensity.plans import bucketed, features
from propensity.sources import raw


@pytest.fixture(scope="module")
def extracts(spark, odd):
    """The odd tables; every second transaction is moved to one account, and some lose theirs."""
    busy = raw.accounts(spark, odd).agg(F.min("acct_nbr")).first()[0]
    moved = F.when(F.col("tran_id") % 2 == 0, busy).when(F.col("tran_id") % 7 == 0, None).otherwise(F.col("acct_nbr"))
    return (raw.customers(spark, odd, features.CUSTOMER_INPUTS), raw.accounts(spark, odd, features.ACCOUNT_INPUTS),
            raw.read_table(spark, odd, "bank_transactions").withColumn("acct_nbr", moved.cast("long")))


def rows_of(table):
    return {r["cust_id"]: r.asDict() for r in table.collect()}


def test_bucketed_tables_give_the_same_features(spark, extracts):
    name = f"bank_{uuid.uuid4().hex[:8]}"
    customers, accounts, transactions = extracts
    bucketed.store_extracts(customers, accounts, transactions, name)
    busy = spark.table(f"{name}_busy_transactions")
    assert busy.select("acct_nbr").distinct().count() == 1 and busy.count() > spark.table(f"{name}_transactions").count() / 2
    got = rows_of(bucketed.feature_table(spark, name))
    expected = rows_of(features.feature_table(customers, accounts, transactions.dropDuplicates(["tran_id"])))
    assert got.keys() == expected.keys()
    for cust_id, row in expected.items():
        assert got[cust_id] == {c: pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for c, v in row.items()}


def test_transactions_are_joined_without_a_shuffle(spark, extracts):
    name = f"bank_{uuid.uuid4().hex[:8]}"
    bucketed.store_extracts(*extracts, name)
    plan = bucketed.account_sums(spark, name)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    # the only shuffle is that of the busy accounts' partial sums, on the way to their broadcast
    shuffles = [len(re.match(r"[ :+-]*", line)[0]) for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    broadcast = [len(re.match(r"[ :+-]*", line)[0]) for line in plan.splitlines() if "BroadcastExchange" in line]
    assert len(shuffles) == len(broadcast) == 1 and shuffles[0] > broadcast[0]


def test_no_transactions(spark, extracts):
    name = f"bank_{uuid.uuid4().hex[:8]}"
    customers, accounts, transactions = extracts
    bucketed.store_extracts(customers, accounts, transactions.limit(0), name)
    assert bucketed.feature_table(spark, name).count() == customers.count()
