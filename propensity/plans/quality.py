"""Data-quality checks on the raw extracts.

The feature job silently drops or mis-encodes some raw values (unknown
owners, unencoded types, undated transactions, orphan postings).  These
checks surface them as quarantine rows without changing what the feature
job reads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.operators import profile


def _issues(df: DataFrame, key: str, checks: list[tuple[str, object]]) -> DataFrame:
    """``(key, issue)`` rows: one per key and failed check (a check is a
    boolean column; true means the row fails)."""
    cells = F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (df.select(F.col(key), cells.alias("issue"))
              .where(F.col("issue").isNotNull()))


def customer_value_failures(customers: DataFrame) -> DataFrame:
    """``(cust_id, column_name, value)`` for values the encoders cannot match:
    gender other than exactly F or M, marital status other than 1-4, state
    codes that are not two upper-case ASCII letters.  Nulls are not failures."""
    g, m, s = F.col("gender"), F.col("marital_status"), F.col("state_code")
    checks = [
        ("gender", g.isNotNull() & ~g.isin("F", "M"), g),
        ("marital_status", m.isNotNull() & ~m.isin(1, 2, 3, 4), m.cast("string")),
        # Java's "$" also matches before a final newline, hence the length test.
        ("state_code", s.isNotNull() & ~((F.length(s) == 2) & s.rlike("^[A-Z]{2}$")), s),
    ]
    cells = F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("column_name"), value.alias("value")))
        for name, cond, value in checks]))
    return (customers.select("cust_id", cells.alias("f"))
                     .where(F.col("f").isNotNull())
                     .select("cust_id", "f.column_name", "f.value"))


def account_issues(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """``(acct_nbr, issue)``: null_owner, unknown_owner, unencoded_type, null_balance."""
    known = customers.select(F.col("cust_id").alias("_owner"), F.lit(True).alias("_known")).distinct()
    a = accounts.join(known, accounts["cust_id"] == known["_owner"], "left")
    t = F.col("acct_type")
    return _issues(a, "acct_nbr", [
        ("null_owner", F.col("cust_id").isNull()),
        ("unknown_owner", F.col("cust_id").isNotNull() & F.col("_known").isNull()),
        ("unencoded_type", t.isNotNull() & ~t.isin("CK", "SV", "CC")),
        ("null_balance", F.col("starting_balance").isNull() | F.col("ending_balance").isNull()),
    ])


def transaction_issues(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(tran_id, issue)``: unknown_account, null_date, null_amount."""
    known = accounts.select(F.col("acct_nbr").alias("_acct"), F.lit(True).alias("_known")).distinct()
    t = transactions.join(known, transactions["acct_nbr"] == known["_acct"], "left")
    return _issues(t, "tran_id", [
        ("unknown_account", F.col("_known").isNull()),
        ("null_date", F.col("tran_date").isNull()),
        ("null_amount", F.col("principal_amt").isNull() | F.col("interest_amt").isNull()),
    ])


def orphan_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct transactions whose account does not exist."""
    return (transactions.join(accounts.select("acct_nbr"), "acct_nbr", "left_anti")
                        .select("tran_id", "acct_nbr", "tran_date"))


def _row_counts(df: DataFrame) -> tuple[int, int]:
    """(rows, distinct rows) in one pass: group on every column (nulls
    group together), then sum the group sizes and count the groups."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    row = groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct")).first()
    return int(row["rows"] or 0), int(row["distinct"])


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, distinct_rows, repeated)`` per raw table;
    rows equal in every column (nulls equal) count once.  The tables are
    counted side by side."""
    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        counts = {name: pool.submit(_row_counts, df) for name, df in tables.items()}
        rows = [(name, *f.result()) for name, f in counts.items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(n, r, d, r - d) for n, r, d in rows],
                                 "table_name string, row_count bigint, distinct_rows bigint, "
                                 "repeated bigint")


def raw_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Descriptive statistics of raw numeric columns over non-null values."""
    return profile.univariate_table(df, columns)
