"""The feature plan against the direct-join statement on generated tables.

The tables are made up for the test: random customers, accounts and
transactions with nulls, exact repeated rows, unknown owners, orphan
transactions, unencoded account types and one very busy account.
"""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest

from oracle import assert_same_rows
from propensity.plans import features as feat
from propensity.plans import sql as statements

CUSTOMER_SCHEMA = ("cust_id long, income double, age int, years_with_bank int, nbr_children int, "
                   "gender string, marital_status int, state_code string")
ACCOUNT_SCHEMA = "acct_nbr long, cust_id long, acct_type string, starting_balance double, ending_balance double"
TXN_SCHEMA = "tran_id long, acct_nbr long, tran_date date, principal_amt double, interest_amt double"


def maybe(rng, value, p=0.15):
    return None if rng.random() < p else value


def generate(seed: int):
    rng = random.Random(seed)
    customers = []
    for c in range(1, rng.randint(5, 40)):
        customers.append((c, maybe(rng, round(rng.uniform(0, 200000), 2)), maybe(rng, rng.randint(18, 90)),
                          maybe(rng, rng.randint(0, 30)), maybe(rng, rng.randint(0, 5)),
                          maybe(rng, rng.choice(["F", "M", "f", " M", "U"])),
                          maybe(rng, rng.choice([1, 2, 3, 4, 9])),
                          maybe(rng, rng.choice(["CA", "NY", "TX", "IL", "AZ", "OH", "WA", "ca", "NY "]))))
    customers += rng.sample(customers, min(3, len(customers)))  # exact repeats
    accounts = []
    for a in range(100, 100 + rng.randint(3, 60)):
        owner = rng.choice([rng.randint(1, 45), None]) if rng.random() < 0.2 else rng.randint(1, len(customers))
        accounts.append((a, owner, maybe(rng, rng.choice(["CK", "SV", "CC", "LN", "cc", " CK"]), 0.1),
                         maybe(rng, round(rng.uniform(-500, 20000), 2)), maybe(rng, round(rng.uniform(-500, 20000), 2))))
    accounts += rng.sample(accounts, min(2, len(accounts)))
    busy = accounts[0][0]
    txns = []
    for t in range(1, rng.randint(1, 300)):
        acct = busy if rng.random() < 0.3 else rng.randint(95, 100 + len(accounts))
        day = maybe(rng, dt.date(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 1000)), 0.05)
        txns.append((t, acct, day, round(rng.uniform(-300, 300), 2), maybe(rng, round(rng.uniform(0, 5), 2), 0.1)))
    txns += rng.sample(txns, min(5, len(txns)))
    return customers, accounts, txns


@pytest.mark.parametrize("seed", range(6))
def test_feature_plan_matches_direct_join(spark, seed):
    customers, accounts, txns = generate(seed)
    c = spark.createDataFrame(customers, CUSTOMER_SCHEMA)
    a = spark.createDataFrame(accounts, ACCOUNT_SCHEMA)
    t = spark.createDataFrame(txns, TXN_SCHEMA)
    got = [tuple(r) for r in feat.feature_table(c.dropDuplicates(["cust_id"]), a.dropDuplicates(["acct_nbr"]),
                                                t.dropDuplicates(["tran_id"])).collect()]
    con = duckdb.connect()
    for name, rows, schema in (("bank_customer", customers, CUSTOMER_SCHEMA),
                               ("bank_accounts", accounts, ACCOUNT_SCHEMA),
                               ("bank_transactions", txns, TXN_SCHEMA)):
        frame = pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])
        con.register(f"{name}_frame", frame)
        casts = {"long": "BIGINT", "double": "DOUBLE", "int": "INTEGER", "string": "VARCHAR", "date": "DATE"}
        cols = ", ".join(f"CAST({f.split()[0]} AS {casts[f.split()[1]]}) AS {f.split()[0]}"
                         for f in schema.split(", "))
        con.execute(f"CREATE VIEW {name} AS SELECT {cols} FROM {name}_frame")
    expected = con.execute(statements.text("bank_features")).fetchall()
    assert_same_rows(got, expected)
