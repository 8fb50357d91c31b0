"""Roll transactions up to accounts and accounts up to customers.

The feature table's account columns are defined over the rows of
``customers LEFT JOIN accounts LEFT JOIN transactions``: flags are maxima,
balances and amounts are means over the joined rows, quarter counts are sums.
Materialising that join would put every transaction of a customer next to the
customer and send one hot account (or hot customer) to a single task.

These operators compute the same numbers from decomposable partial sums
instead.  Transactions are first reduced per account (count ``n``, non-null
amount count ``m``, amount sum ``s``, quarter sums); every account row is then
weighted by ``w = max(1, n)`` -- the number of joined rows it would produce --
and reduced per customer.  Both reductions are hash aggregates with map-side
partial aggregation, so a key holding a third of all rows is pre-combined on
every executor before the shuffle, and the joins are one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTERS = (1, 2, 3, 4)


def quarter_flags(date: Column) -> list[Column]:
    """``q1_trans`` .. ``q4_trans``: 1 when the date falls in that calendar
    quarter of any year, else 0 (a null date gives 0 in all four)."""
    q = F.quarter(date)
    return [F.when(q == F.lit(i), F.lit(1)).otherwise(F.lit(0)).alias(f"q{i}_trans")
            for i in QUARTERS]


def transactions_per_account(flags: DataFrame) -> DataFrame:
    """Per ``acct_nbr``: ``n`` rows, ``m`` non-null amounts, amount sum ``s``,
    and quarter sums ``q1``..``q4``.  Input: one row per transaction with
    ``acct_nbr``, ``amount`` and ``q*_trans``."""
    return flags.groupBy("acct_nbr").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("amount").alias("m"),
        F.sum("amount").alias("s"),
        *[F.sum(f"q{i}_trans").alias(f"q{i}") for i in QUARTERS],
    )


def merged_sums(parts: DataFrame) -> DataFrame:
    """Sums per account over disjoint sets of transactions, from the
    :func:`transactions_per_account` rows of each set."""
    return parts.groupBy("acct_nbr").agg(*(F.sum(c).alias(c) for c in ("n", "m", "s", *(f"q{i}" for i in QUARTERS))))


def account_contributions(accounts: DataFrame, per_account: DataFrame,
                          types: Sequence[str]) -> DataFrame:
    """Each account's additive contribution to its customer's means.

    ``accounts`` has ``acct_nbr``, ``cust_id``, ``<t>_acct_ind`` and
    ``<t>_bal`` for each type ``t``.  Output columns per type: ``<t>_ind``
    (flag), ``<t>_bal_num``/``<t>_bal_den`` and ``<t>_amt_num``/``<t>_amt_den``,
    plus quarter sums that stay null for an account without transactions.
    """
    a = accounts.join(per_account, "acct_nbr", "left")
    w = F.coalesce(F.col("n"), F.lit(1)).cast("long")
    cols = [F.col("cust_id")]
    for t in types:
        flag = F.col(f"{t}_acct_ind")
        bal = F.col(f"{t}_bal")
        cols += [
            flag.alias(f"{t}_ind"),
            (w * bal).alias(f"{t}_bal_num"),
            F.when(bal.isNotNull(), w).otherwise(F.lit(0)).alias(f"{t}_bal_den"),
            F.when(flag == 1, F.coalesce(F.col("s"), F.lit(0.0))).otherwise(F.lit(0.0))
             .alias(f"{t}_amt_num"),
            F.when(flag == 1, F.coalesce(F.col("m"), F.lit(0))).otherwise(w)
             .cast("long").alias(f"{t}_amt_den"),
        ]
    cols += [F.col(f"q{i}").alias(f"q{i}") for i in QUARTERS]
    return a.select(*cols)


def per_customer(contributions: DataFrame, types: Sequence[str]) -> DataFrame:
    """Sum account contributions per ``cust_id`` (partial aggregation first)."""
    aggs = []
    for t in types:
        aggs += [
            F.max(f"{t}_ind").alias(f"{t}_acct_ind"),
            F.sum(f"{t}_bal_num").alias(f"{t}_bal_num"),
            F.sum(f"{t}_bal_den").alias(f"{t}_bal_den"),
            F.sum(f"{t}_amt_num").alias(f"{t}_amt_num"),
            F.sum(f"{t}_amt_den").alias(f"{t}_amt_den"),
        ]
    aggs += [F.sum(f"q{i}").alias(f"q{i}_trans_cnt") for i in QUARTERS]
    return contributions.groupBy("cust_id").agg(*aggs, F.lit(True).alias("_has_account"))


def customer_columns(types: Sequence[str]) -> dict[str, Column]:
    """Final account columns of a customer, after ``customers LEFT JOIN per_customer``.

    A customer without accounts gets null flags, balances and quarter counts
    and 0 amounts; a mean with no non-null value is null.
    """
    has = F.col("_has_account").isNotNull()
    out: dict[str, Column] = {}
    for t in types:
        out[f"{t}_acct_ind"] = F.col(f"{t}_acct_ind").cast("int")
    for t in types:
        out[f"{t}_avg_bal"] = F.when(F.col(f"{t}_bal_den") > 0,
                                     F.col(f"{t}_bal_num") / F.col(f"{t}_bal_den"))
    for t in types:
        out[f"{t}_avg_tran_amt"] = F.when(~has, F.lit(0.0)).when(
            F.col(f"{t}_amt_den") > 0, F.col(f"{t}_amt_num") / F.col(f"{t}_amt_den"))
    for i in QUARTERS:
        out[f"q{i}_trans_cnt"] = F.col(f"q{i}_trans_cnt").cast("long")
    return out
