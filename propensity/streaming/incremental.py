"""Incremental roll-ups over feeds read as streams.

Each job is one Structured Streaming query:

* the feed is a folder of Parquet files read with the feed's declared schema;
* re-sent rows are removed with streaming ``dropDuplicates`` on the feed's
  key, and running aggregates live in the state store keyed by the group --
  no watermark, because late rows must count however late they arrive;
* results go out in *update* mode to an append-only sink: every micro-batch
  appends the new values of the keys it changed under its ``batch_id`` with
  a write stamp (a replayed batch appends the same values again), and the
  current table is each key's value from its newest batch and write.

Restarting from the checkpoint therefore neither loses nor double-counts
rows: the state store and the source offsets are recovered from the
checkpoint, and a batch that ran again only repeats its own output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.operators import rollup, scorer
from propensity.sources import store
from propensity.sources.store import WRITE_COL

BATCH_COL = "batch_id"


def read_feed(spark: SparkSession, folder: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``, which may
    be a pattern that matches single files and folders of part files alike."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def job_dir(spark: SparkSession, base: str, feed: str) -> str:
    """The folder below ``base`` in which a job over the files of ``feed`` goes on.

    A stream takes each file in once and never looks at it again.  Where a file
    that an earlier run found has been rewritten or removed since, the stored
    totals no longer describe the feed: the job then starts afresh in a new
    folder and reads all files again.
    """
    now = spark.read.format("binaryFile").load(feed).select("path", "modificationTime", "length")
    current, seen = os.path.join(base, "current"), os.path.join(base, "files")
    folder = store.read_json_document(spark, current)["folder"] if store.store_exists(spark, current) else None
    if folder is None or not store.read_table(spark, seen).join(now, now.columns, "left_anti").isEmpty():
        folder = f"run-{store.stamp()}"
        store.write_json_document(spark, {"folder": folder}, current)
    store.replace_table(now, seen)
    return os.path.join(base, folder)


def changelog_writer(path: str):
    """``foreachBatch`` sink appending each batch's updates under its batch id,
    with a write stamp: a replayed batch appends the same updates again and
    readers keep the newest, so nothing is double counted or deleted."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
              .withColumn(WRITE_COL, F.lit(store.stamp()))
              .write.mode("append")
              .partitionBy(BATCH_COL)
              .parquet(path))
    return write


def run(query: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Start ``query`` into a changelog at ``output_path``; with
    ``available_now`` process everything present and wait for the end."""
    writer = (query.writeStream.outputMode("update")
                   .foreachBatch(changelog_writer(output_path))
                   .option("checkpointLocation", checkpoint))
    if available_now:
        handle = writer.trigger(availableNow=True).start()
        handle.awaitTermination()
        return handle
    return writer.start()


def current(spark: SparkSession, output_path: str, keys: Sequence[str],
            values: Sequence[str]) -> DataFrame:
    """The latest value of every key across the changelog's batches
    (a partial-aggregated max by batch id, no sort)."""
    log = spark.read.parquet(output_path)
    order = F.struct(F.col(BATCH_COL), F.col(WRITE_COL))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


# ----------------------------------------------------------- the three jobs

def account_activity(feed: DataFrame) -> DataFrame:
    """Running totals per account: distinct transactions, their amount sum
    and the latest load time.  Accounts unknown to the account table count."""
    distinct = feed.select("tran_id", "acct_nbr", "tran_amt", "loaded_at").dropDuplicates(["tran_id"])
    return distinct.groupBy("acct_nbr").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("tran_amt").alias("amount_sum"),
        F.max("loaded_at").alias("last_loaded_at"))


ACCOUNT_ACTIVITY_VALUES = ["transactions", "amount_sum", "last_loaded_at"]


def quarter_counts_per_account(feed: DataFrame) -> DataFrame:
    """Running quarter counts per account from a transaction feed; re-sent
    rows count once.  State is kept per account (streaming aggregation
    combines rows map-side first, so a hot account never lands in one task
    as raw rows); customers are resolved when the result is read."""
    distinct = (feed.select("tran_id", "acct_nbr", "tran_date")
                    .dropDuplicates(["tran_id"]))
    flags = distinct.select("acct_nbr", *rollup.quarter_flags(F.col("tran_date")))
    return flags.groupBy("acct_nbr").agg(
        *[F.sum(f"q{i}_trans").cast("long").alias(f"q{i}_trans_cnt") for i in rollup.QUARTERS])


def quarter_counts(per_account: DataFrame, owned_accounts: DataFrame) -> DataFrame:
    """Customer quarter counts from the current per-account counts and static
    ``(acct_nbr, cust_id)`` ownership; transactions of unknown accounts drop
    out."""
    joined = per_account.join(owned_accounts, "acct_nbr")
    return joined.groupBy("cust_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in [f"q{i}_trans_cnt" for i in rollup.QUARTERS]])


QUARTER_VALUES = [f"q{i}_trans_cnt" for i in rollup.QUARTERS]


def latest_predictions(feed: DataFrame) -> DataFrame:
    """Each (model_version, cust_id)'s latest valid external prediction; a
    later re-score replaces it, an invalid one never does."""
    valid = scorer.valid_predictions(feed)
    latest = F.max(F.struct("scored_at", "y_pred")).alias("l")
    return (valid.groupBy("model_version", "cust_id").agg(latest)
                 .select("model_version", "cust_id", F.col("l.scored_at").alias("scored_at"),
                         F.col("l.y_pred").alias("y_pred")))


LATEST_VALUES = ["scored_at", "y_pred"]


def confusion_by_version(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts per version of the latest predictions against
    ``labels`` (``cust_id``, ``cc_acct_ind``), cells with at least one row."""
    joined = latest.join(labels.where(F.col("cc_acct_ind").isNotNull()), "cust_id")
    return (joined.groupBy("model_version", F.col("cc_acct_ind").cast("int").alias("actual"),
                           F.col("y_pred").cast("int").alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("row_count")))


def paths(base: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job."""
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")
