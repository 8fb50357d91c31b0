"""Repeatable train/test splits of a keyed table.

A key's split depends only on a hash of ``seed:key``, so assignments are the
same on every run, independent of partitioning, and adding keys never moves
an existing one.  The exact-size variant ranks keys by that hash; it finds
the cut with distributed selection instead of a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.exprs import TWO_POW_32, split_hash
from propensity.operators import quantiles


def split_id_expr(key: Column, seed: int | str = 42,
                  fractions: Sequence[float] = (0.8, 0.2)) -> Column:
    """Split id 1, 2, ... of a key: ``u = hash / 2**32`` falls in split ``i``
    when it is below the i-th cumulative fraction."""
    u = split_hash(seed, key).cast("double") / F.lit(TWO_POW_32)
    cum, expr = 0.0, None
    for i, frac in enumerate(fractions[:-1], start=1):
        cum += frac
        cond = u < F.lit(cum)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(fractions))
    return (last if expr is None else expr.otherwise(last)).cast("int")


def assign(df: DataFrame, key: str, seed: int | str = 42,
           fractions: Sequence[float] = (0.8, 0.2)) -> DataFrame:
    """``(key, split_id)``: split ids 1, 2, ... by cumulative ``fractions``.
    Sizes are approximately proportional."""
    return df.select(F.col(key), split_id_expr(F.col(key), seed, fractions).alias("split_id"))


def assign_exact(df: DataFrame, key: str, seed: int | str = 42,
                 train_fraction: float = 0.8) -> DataFrame:
    """Exactly ``floor(train_fraction * n + 0.5)`` keys in split 1, the rest in 2.

    Keys are ordered by (hash, key).  The hash value at the cut rank is found
    by distributed selection, then the last key taken among keys sharing that
    hash value, so no global sort or single-task window runs.
    """
    hashed = df.select(F.col(key), split_hash(seed, F.col(key)).alias("_h"))
    n = hashed.count()
    k = int(math.floor(train_fraction * n + 0.5))
    if k <= 0 or n == 0:
        return hashed.select(key, F.lit(2).alias("split_id"))
    if k >= n:
        return hashed.select(key, F.lit(1).alias("split_id"))
    (cut,) = quantiles.select_ranks(hashed, "_h", [k])
    below = hashed.where(F.col("_h") < F.lit(cut)).count()
    take = k - below  # keys sharing the cut hash that still go to split 1
    ties = hashed.where(F.col("_h") == F.lit(cut))
    (last_key,) = quantiles.select_ranks(ties, key, [take])
    first = (F.col("_h") < F.lit(cut)) | ((F.col("_h") == F.lit(cut)) & (F.col(key) <= F.lit(last_key)))
    return hashed.select(F.col(key), F.when(first, F.lit(1)).otherwise(F.lit(2)).alias("split_id"))


def view(features: DataFrame, splits: DataFrame, split_id: int, key: str = "cust_id") -> DataFrame:
    """Rows of ``features`` whose key is in split ``split_id`` (columns unchanged)."""
    keys = splits.where(F.col("split_id") == F.lit(split_id)).select(key)
    return features.join(keys, key, "left_semi")


def counts(splits: DataFrame, split_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Row count per split id, zero-filled for empty splits."""
    spark = splits.sparkSession
    ids = spark.createDataFrame([(i,) for i in split_ids], "split_id int")
    got = splits.groupBy("split_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (ids.join(got, "split_id", "left")
               .select("split_id", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
