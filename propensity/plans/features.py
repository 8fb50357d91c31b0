"""Build the per-customer modelling feature table from the raw bank extracts.

Customers are imputed, binned, one-hot encoded and recoded; accounts get
type flags and median-filled balances; transactions get quarter flags and a
total amount.  Everything is then rolled up to one row per customer (29
columns).  Semantics worth knowing:

* Demographic fills are fitted over distinct customers; balance fills over
  distinct accounts.  Keys are never imputed.
* "Average" balances and amounts are means over the customer's joined
  customer-account-transaction rows, so an account weighs ``max(1, its
  transactions)`` and accounts of other types contribute zeros.  A balance is
  starting plus ending balance (not halved).
* A customer without accounts gets null account flags (the null label that
  keeps it out of training), null balances and quarter counts, and 0 amounts.
* ``cc_avg_tran_amt`` can only be non-zero when the target ``cc_acct_ind`` is
  1: it leaks the target.  It stays in the default model inputs for
  compatibility with existing stored models.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import quantiles, rollup, transforms
from propensity.operators.transforms import EqualWidthBins, Fill, OneHot, Recode
from propensity.sources import raw, store

ACCOUNT_TYPES = ("ck", "sv", "cc")

CUSTOMER_SPECS = [
    EqualWidthBins("income", "income_bins", ms.INCOME_BINS),
    EqualWidthBins("age", "age_bins", ms.AGE_BINS),
    Fill("years_with_bank", "tot_cust_years", "median", dtype="int"),
    Fill("nbr_children", "tot_children", "median", dtype="int"),
    Recode("state_code", "state_code", ms.KEPT_STATES, ms.OTHER_STATE),
    OneHot("gender", ms.GENDER_FLAGS),
    OneHot("marital_status", ms.MARITAL_FLAGS),
    OneHot("state_code", ms.STATE_FLAGS),
]

TRANSFORMED_CUSTOMER_COLUMNS = [
    "cust_id", "income_bins", "age_bins", "tot_cust_years", "tot_children", "state_code",
    "male_ind", "female_ind", "single_ind", "married_ind", "separated_ind", "widower_ind",
    "ca_resident_ind", "ny_resident_ind", "tx_resident_ind", "il_resident_ind",
    "az_resident_ind", "oh_resident_ind",
]

ACCOUNT_SPECS = [
    # A null type is filled with the literal 0, which matches no type.
    OneHot("acct_type", {"CK": "ck_acct_ind", "SV": "sv_acct_ind", "CC": "cc_acct_ind"},
           fill="literal", value="0"),
    Fill("starting_balance", "starting_balance", "median"),
    Fill("ending_balance", "ending_balance", "median"),
]


# ------------------------------------------------------------ customers

def transform_customers(customers: DataFrame, fitted: dict | None = None) -> DataFrame:
    """Demographic features, one row per (already distinct) customer;
    ``fitted`` reuses values from :func:`fit_both`."""
    fitted = fitted if fitted is not None else transforms.fit(customers, CUSTOMER_SPECS)
    out = transforms.apply(customers, CUSTOMER_SPECS, fitted, keep=["cust_id"])
    return out.select(*TRANSFORMED_CUSTOMER_COLUMNS)


def categorical_fills(customers: DataFrame) -> DataFrame:
    """Lower medians used to fill gender, marital status and state code."""
    spark = customers.sparkSession
    fills = quantiles.fit_fill_values(
        customers, {c: "lower_median" for c in ("gender", "marital_status", "state_code")})
    row = (fills["gender"], fills["marital_status"], fills["state_code"])
    return spark.createDataFrame(
        [row], "gender_fill string, marital_status_fill int, state_code_fill string")


# ------------------------------------------------------------- accounts

def transform_accounts(accounts: DataFrame, fitted: dict | None = None) -> DataFrame:
    """Type flags and median-filled balances, one row per (distinct) account;
    ``fitted`` reuses values from :func:`fit_both`."""
    fitted = fitted if fitted is not None else transforms.fit(accounts, ACCOUNT_SPECS)
    out = transforms.apply(accounts, ACCOUNT_SPECS, fitted, keep=["acct_nbr", "cust_id"])
    return out.select("acct_nbr", "cust_id", "ck_acct_ind", "sv_acct_ind", "cc_acct_ind",
                      "starting_balance", "ending_balance")


def with_type_balances(accounts_t: DataFrame) -> DataFrame:
    """Add ``ck_bal``/``sv_bal``/``cc_bal``: starting plus ending balance in
    the column of the account's type, 0 in the others."""
    balance = F.col("starting_balance") + F.col("ending_balance")
    return accounts_t.withColumns({
        f"{t}_bal": F.when(F.col(f"{t}_acct_ind") == 1, balance).otherwise(F.lit(0.0))
        for t in ACCOUNT_TYPES
    })


# --------------------------------------------------------- transactions

def transaction_flags(transactions: DataFrame) -> DataFrame:
    """Quarter flags and total amount (principal plus interest; null when
    either is null), one row per (distinct) transaction."""
    return transactions.select(
        "tran_id", "acct_nbr", *rollup.quarter_flags(F.col("tran_date")),
        (F.col("principal_amt") + F.col("interest_amt")).alias("amount"),
    )


# ---------------------------------------------------------------- rollup

def account_rollup(accounts: DataFrame, transactions: DataFrame,
                   fitted: dict | None = None) -> DataFrame:
    """Per-customer account columns from distinct accounts and transactions.

    Output: ``cust_id``, the three ``*_acct_ind`` maxima and the partial sums
    that :func:`feature_table` turns into means.
    """
    return roll_up_accounts(accounts, account_sums(transactions), fitted)


def account_sums(transactions: DataFrame) -> DataFrame:
    """Counts and sums of distinct transactions per account."""
    return rollup.transactions_per_account(
        transaction_flags(transactions).select("acct_nbr", "amount", "q1_trans", "q2_trans",
                                               "q3_trans", "q4_trans"))


def roll_up_accounts(accounts: DataFrame, per_account: DataFrame, fitted: dict | None = None) -> DataFrame:
    """As :func:`account_rollup`, from the transactions' sums per account."""
    accounts_t = (with_type_balances(transform_accounts(accounts, fitted))
                  .where(F.col("cust_id").isNotNull()))
    contributions = rollup.account_contributions(accounts_t, per_account, ACCOUNT_TYPES)
    return rollup.per_customer(contributions, ACCOUNT_TYPES)


def customer_account_columns(customers: DataFrame, accounts: DataFrame,
                             transactions: DataFrame) -> DataFrame:
    """``cust_id`` and the 13 account columns of the feature table."""
    joined = customers.select("cust_id").join(account_rollup(accounts, transactions), "cust_id", "left")
    account_cols = rollup.customer_columns(ACCOUNT_TYPES)
    return joined.select("cust_id", *[e.alias(c) for c, e in account_cols.items()])


def fit_both(customers: DataFrame, accounts: DataFrame) -> tuple[dict, dict]:
    """Fit the customer and account transforms.  The two fits are
    independent, so their Spark jobs are submitted from two driver threads
    and run side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        cust = pool.submit(transforms.fit, customers, CUSTOMER_SPECS)
        acct = pool.submit(transforms.fit, accounts, ACCOUNT_SPECS)
        return cust.result(), acct.result()


def feature_table(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """The 29-column feature table from distinct raw rows."""
    return feature_table_of_sums(customers, accounts, account_sums(transactions))


def feature_table_of_sums(customers: DataFrame, accounts: DataFrame, per_account: DataFrame) -> DataFrame:
    """As :func:`feature_table`, from the transactions' sums per account."""
    cust_fit, acct_fit = fit_both(customers, accounts)
    cust = transform_customers(customers, cust_fit)
    joined = cust.join(roll_up_accounts(accounts, per_account, acct_fit), "cust_id", "left")
    account_cols = rollup.customer_columns(ACCOUNT_TYPES)
    cols = [account_cols[c].alias(c) if c in account_cols else F.col(c)
            for c in ms.FEATURE_TABLE_COLUMNS]
    return joined.select(*cols)


CUSTOMER_INPUTS = ["cust_id", "income", "age", "years_with_bank", "nbr_children", "gender",
                   "marital_status", "state_code"]
ACCOUNT_INPUTS = ["acct_nbr", "cust_id", "acct_type", "starting_balance", "ending_balance"]


def features_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table computed from the raw extracts in ``data_dir``."""
    return feature_table(raw.customers(spark, data_dir, CUSTOMER_INPUTS),
                         raw.accounts(spark, data_dir, ACCOUNT_INPUTS),
                         raw.transactions(spark, data_dir))


def build_and_store(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Replace the stored feature table at ``table_dir`` and return it.

    The distinct customers and accounts (small next to the transactions) are
    kept cached while the transforms are fitted and the table is written, so
    the fitting passes and the final join read them without another shuffle;
    lost cached blocks are recomputed from lineage.  The write replaces the
    whole table, so a rerun after a stop rewrites it completely.
    """
    customers = raw.customers(spark, data_dir, CUSTOMER_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    accounts = raw.accounts(spark, data_dir, ACCOUNT_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = feature_table(customers, accounts, raw.transactions(spark, data_dir))
        return store.replace_table(table, table_dir)
    finally:
        customers.unpersist()
        accounts.unpersist()


# -------------------------------------------------- joined-row views

def joined_rows(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """``customers LEFT JOIN accounts LEFT JOIN transactions`` key rows.

    Accounts with a null or unknown owner and transactions of unknown
    accounts drop out; a customer without accounts keeps one row with null
    account and transaction, an account without transactions one row with a
    null transaction.

    Built as a union so that transactions are always the left (streamed)
    side of an inner join: adaptive execution can then split a hot account's
    partition across tasks, which it cannot do for the right side of a left
    join.
    """
    owners = customers.select("cust_id")
    owned = (accounts.select("acct_nbr", "cust_id").where(F.col("cust_id").isNotNull())
                     .join(owners, "cust_id", "left_semi"))
    postings = transactions.select("tran_id", "acct_nbr")
    with_postings = postings.join(owned, "acct_nbr").select("cust_id", "acct_nbr", "tran_id")
    idle = (owned.join(postings.select("acct_nbr").distinct(), "acct_nbr", "left_anti")
                 .select("cust_id", "acct_nbr", F.lit(None).cast("long").alias("tran_id")))
    no_account = (owners.join(owned.select("cust_id"), "cust_id", "left_anti")
                        .select("cust_id", F.lit(None).cast("long").alias("acct_nbr"),
                                F.lit(None).cast("long").alias("tran_id")))
    return with_postings.unionByName(idle).unionByName(no_account)


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct customers owning no account (their label is null)."""
    owners = accounts.select("cust_id").where(F.col("cust_id").isNotNull())
    return customers.select("cust_id").join(owners, "cust_id", "left_anti").distinct()


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(ms.TARGET).isNotNull())


def label_balance(features: DataFrame) -> DataFrame:
    """Rows per label value 0, 1 and null (zero-filled), with their share."""
    spark = features.sparkSession
    values = spark.createDataFrame([(0,), (1,), (None,)], "cc_acct_ind int")
    counts = features.groupBy(ms.TARGET).agg(F.count(F.lit(1)).alias("row_count"))
    out = (values.join(counts, values[ms.TARGET].eqNullSafe(counts[ms.TARGET]), "left")
                 .select(values[ms.TARGET], F.coalesce("row_count", F.lit(0)).alias("row_count")))
    # Three rows: the total over an unpartitioned window is cheap.
    total = F.sum("row_count").over(Window.partitionBy())
    return out.select(ms.TARGET, "row_count",
                      F.try_divide(F.col("row_count"), total).alias("share"))
