"""Scoring customers as their monthly batches arrive.

A customer is scored once, with the first copy of their row; customers that the
model can't score are set aside with their batch date.  Both tables are
changelogs like those of :mod:`propensity.streaming.incremental`, so a restart
neither loses nor repeats a prediction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import logistic
from propensity.streaming import incremental

SCORED_VALUES = ["batch_date", *ms.FEATURES, "Probability", ms.TARGET]


def scorable(coefs: Mapping[str, float]) -> Column:
    """Whether every term of the model has a finite value."""
    usable = F.lit(True)
    for term in coefs:
        if term != ms.INTERCEPT:
            value = F.col(term).cast("double")
            usable = usable & F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))
    return usable


def score_writer(coefs: Mapping[str, float], scored_path: str, rejected_path: str, threshold: float = 0.5):
    """``foreachBatch`` sink: predictions to one changelog, customers that can't
    be scored to another."""
    outputs = [(F.col("_usable"), incremental.changelog_writer(scored_path)),
               (~F.col("_usable"), incremental.changelog_writer(rejected_path))]

    def write(batch: DataFrame, batch_id: int) -> None:
        p = F.when(F.col("_usable"), logistic.probability(coefs))
        rows = (batch.withColumn("_usable", scorable(coefs)).withColumn("Probability", p)
                     .withColumn(ms.TARGET, (F.col("Probability") > threshold).cast("int"))
                     .persist(StorageLevel.MEMORY_AND_DISK))  # the state store is asked once, not for each table
        try:
            for wanted, append in outputs:
                part = rows.where(wanted).drop("_usable")
                if not part.isEmpty():
                    append(part, batch_id)
        finally:
            rows.unpersist()
    return write


def run(feed: DataFrame, coefs: Mapping[str, float], scored_path: str, rejected_path: str, checkpoint: str) -> None:
    """Score everything that has arrived since the last run.

    The state holds the numbers of all customers seen, since a copy may be sent
    again however much later."""
    (feed.dropDuplicates(["cust_id"]).writeStream.outputMode("append")
         .foreachBatch(score_writer(coefs, scored_path, rejected_path))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
