"""Classification metrics as one distributed aggregate.

Predictions never leave the executors: counts are ``count_if`` aggregates
(partially aggregated per partition), and metrics are derived from the four
counts.  The positive class is 1 and a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.exprs import ratio_or_zero

METRIC_COLUMNS = ["n", "tp", "fp", "fn", "tn", "accuracy", "recall", "precision", "f1"]


def count_columns(actual: Column, predicted: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if((actual == 1) & (predicted == 1)).alias("tp"),
        F.count_if((actual == 0) & (predicted == 1)).alias("fp"),
        F.count_if((actual == 1) & (predicted == 0)).alias("fn"),
        F.count_if((actual == 0) & (predicted == 0)).alias("tn"),
    ]


def metric_columns() -> list[Column]:
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return [
        ratio_or_zero(tp + tn, n).alias("accuracy"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(df: DataFrame, actual: str, predicted: str,
                           by: Sequence[str] = ()) -> DataFrame:
    """``n, tp, fp, fn, tn, accuracy, recall, precision, f1`` (per ``by`` group)."""
    counts = (df.groupBy(*by) if by else df.groupBy()).agg(
        *count_columns(F.col(actual), F.col(predicted)))
    return counts.select(*by, *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")],
                         *metric_columns())


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """``(actual, predicted, row_count)`` for all four 0/1 pairs, zero-filled."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                  "actual int, predicted int")
    got = (df.select(F.col(actual).cast("int").alias("actual"),
                     F.col(predicted).cast("int").alias("predicted"))
             .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("row_count")))
    return (cells.join(got, ["actual", "predicted"], "left")
                 .select("actual", "predicted",
                         F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def as_dict(row) -> dict:
    return {c: row[c] for c in METRIC_COLUMNS}
