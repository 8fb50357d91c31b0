"""Raw bank extracts, read with declared schemas.

Each table is read with an explicit ``StructType`` so that a drifting file
schema fails loudly instead of silently changing types.  ``distinct_*``
readers apply the tables' de-duplication rule: exact repeated rows count once.
The extracts promise that rows sharing a key are whole-row copies, so
de-duplicating on the key alone is exact and shuffles far fewer bytes than a
whole-row ``distinct`` (free-text columns never enter the shuffle).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from propensity.model_spec import FEATURES

BANK_CUSTOMER = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name_prefix", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("years_with_bank", T.IntegerType()),
    T.StructField("nbr_children", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("marital_status", T.IntegerType()),
    T.StructField("street_nbr", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BANK_ACCOUNTS = T.StructType([
    T.StructField("acct_nbr", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("acct_type", T.StringType()),
    T.StructField("account_active", T.StringType()),
    T.StructField("acct_start_date", T.DateType()),
    T.StructField("acct_end_date", T.DateType()),
    T.StructField("starting_balance", T.DoubleType()),
    T.StructField("ending_balance", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

BANK_TRANSACTIONS = T.StructType([
    T.StructField("tran_id", T.LongType()),
    T.StructField("acct_nbr", T.LongType()),
    T.StructField("tran_date", T.DateType()),
    T.StructField("tran_time", T.IntegerType()),
    T.StructField("tran_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("tran_amt", T.DoubleType()),
    T.StructField("principal_amt", T.DoubleType()),
    T.StructField("interest_amt", T.DoubleType()),
    T.StructField("new_balance", T.DoubleType()),
    T.StructField("memo", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCORER_OUTPUT = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("score_result", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

LOGIT_MODELS = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("model", T.BinaryType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("deployed_at", T.TimestampType()),
])

# Model features as the monthly scoring batches carry them.
SCORING_BATCHES = T.StructType(
    [T.StructField("cust_id", T.LongType()), T.StructField("batch_date", T.DateType())]
    + [T.StructField(c, T.DoubleType() if "_avg_" in c else T.LongType() if c.endswith("_cnt") else T.IntegerType())
       for c in FEATURES])

SCHEMAS = {
    "bank_customer": BANK_CUSTOMER,
    "bank_accounts": BANK_ACCOUNTS,
    "bank_transactions": BANK_TRANSACTIONS,
    "scorer_output": SCORER_OUTPUT,
    "logit_models": LOGIT_MODELS,
    "model_registry": MODEL_REGISTRY,
}

# Key whose equal values mark whole-row copies, per extract.
COPY_KEYS = {
    "bank_customer": ["cust_id"],
    "bank_accounts": ["acct_nbr"],
    "bank_transactions": ["tran_id"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of raw table ``name``.

    Keyed extracts de-duplicate on their copy key (exact under the extract's
    promise); the others compare whole rows.
    """
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def distinct_columns(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Distinct rows of a projection that keeps table ``name``'s copy key.

    Under the copy-key promise this equals de-duplicating on the key, but
    every column is a grouping key, so Spark uses a hash aggregate even for
    text columns (kept as ``first()`` values they would force a sort-based
    aggregate).  Hash-partitioning on the key satisfies the aggregate's
    clustering, and later joins on the key reuse that partitioning.
    """
    return df.select(*columns).repartition(*COPY_KEYS[name]).distinct()


def customers(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "bank_customer")
    return (distinct_columns(df, "bank_customer", columns) if columns
            else distinct_rows(df, "bank_customer"))


def accounts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "bank_accounts")
    return (distinct_columns(df, "bank_accounts", columns) if columns
            else distinct_rows(df, "bank_accounts"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "bank_transactions"), "bank_transactions")


def scorer_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_output").dropDuplicates()


def scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring batches as delivered: a delivery may lack a feature column, so
    the files' own schema holds.  Rows of one customer are copies."""
    return spark.read.parquet(table_path(data_dir, "scoring_batches")).dropDuplicates(["cust_id"])


def logit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logit_models")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")
