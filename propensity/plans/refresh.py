"""Keep the stored feature table up to date as loads of transactions arrive.

Counts and sums of each load's transactions are stored per account.  The
feature table follows from their totals, so an update reads the transactions
of its own load only, however many came before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.operators import rollup
from propensity.plans import features
from propensity.sources import store


def take_load(load: str, transactions: DataFrame, customers: DataFrame, accounts: DataFrame, sums_dir: str,
              table: str) -> DataFrame:
    """Add one load of transactions and replace the feature table.

    ``load`` names the load; one that comes again, whole or after a stopped
    update, takes the place of its first delivery.  Repeated transactions of a
    load count once.  Transactions of accounts that are not known yet count
    as soon as the account is.  ``customers`` and ``accounts`` are the distinct
    rows known today; ``sums_dir`` is the folder of the stored sums.
    """
    sums = features.account_sums(transactions.dropDuplicates(["tran_id"]))
    store.write_versions(sums.withColumn("load", F.lit(load)), sums_dir, "load")
    merged = rollup.merged_sums(store.read_versions(transactions.sparkSession, sums_dir, "load"))
    customers, accounts = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (customers, accounts))
    try:
        return store.replace_table(features.feature_table_of_sums(customers, accounts, merged), table)
    finally:
        customers.unpersist()
        accounts.unpersist()
