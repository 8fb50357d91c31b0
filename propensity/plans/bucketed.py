"""Bank extracts kept as bucketed tables, and the feature table built from them.

Every build from the raw files shuffles all transactions, to drop repeated
rows and to bring each account's together.  Stored once as catalog tables
dealt by account, they are read where they lie: transactions are summed and
joined to their accounts without another shuffle.

One account may hold a large part of all transactions, and a bucket is read
by one task.  Accounts with more than a bucket's share therefore go to a table
of their own that any number of tasks can read.  There are fewer of them than
buckets, so their sums are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from propensity.plans import features

SUMS = ["n", "m", "s", "q1", "q2", "q3", "q4"]


def store_extracts(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, name: str,
                   folder: str | None = None, buckets: int | None = None) -> None:
    """Write the extracts to new catalog tables whose names start with ``name``.

    ``customers`` and ``accounts`` hold distinct rows; transactions that repeat
    a ``tran_id`` are stored once, those without an account not at all.  The
    files go to ``folder``, or to the catalog's warehouse.  ``buckets``
    defaults to the session's shuffle partitions, which lets later shuffles
    meet the buckets; on a large cluster choose it so that a bucket fits a task.  A name that is taken is
    an error, and nothing is replaced.
    """
    spark = transactions.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(writer: DataFrameWriter, table: str) -> None:
        writer = writer.option("path", f"{folder}/{table}") if folder else writer
        writer.saveAsTable(f"{name}_{table}")

    def deal(rows: DataFrame, table: str, key: str) -> None:
        # dealt as the buckets are, each task writes one file
        write(rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key), table)

    share = transactions.count() / buckets
    owned = transactions.where(F.col("acct_nbr").isNotNull())
    busy = owned.groupBy("acct_nbr").count().where(F.col("count") > share).select("acct_nbr")
    busy = F.broadcast(spark.createDataFrame(busy.collect(), busy.schema))  # fewer rows than buckets
    deal(customers, "customers", "cust_id")
    deal(accounts, "accounts", "acct_nbr")
    usual = owned.join(busy, "acct_nbr", "left_anti").repartition(buckets, "acct_nbr")
    deal(usual.dropDuplicates(["acct_nbr", "tran_id"]), "transactions", "acct_nbr")
    write(owned.join(busy, "acct_nbr", "left_semi").dropDuplicates(["tran_id"]).write, "busy_transactions")


def account_sums(spark: SparkSession, name: str) -> DataFrame:
    """Counts and sums of each account's transactions, one row per account;
    all null for an account without any."""
    usual = features.account_sums(spark.table(f"{name}_transactions"))
    busy = features.account_sums(spark.table(f"{name}_busy_transactions"))
    busy = busy.select("acct_nbr", *(F.col(c).alias(f"busy_{c}") for c in SUMS))
    return (spark.table(f"{name}_accounts").select("acct_nbr").join(usual.hint("merge"), "acct_nbr", "left")
            .join(F.broadcast(busy), "acct_nbr", "left")
            .select("acct_nbr", *(F.coalesce(c, f"busy_{c}").alias(c) for c in SUMS)))


def feature_table(spark: SparkSession, name: str) -> DataFrame:
    """The 29-column feature table from the tables of :func:`store_extracts`."""
    return features.feature_table_of_sums(spark.table(f"{name}_customers"), spark.table(f"{name}_accounts"), account_sums(spark, name))
