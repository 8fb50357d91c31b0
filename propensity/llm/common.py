"""Helpers shared by the corpus operators: whole texts as flat byte arrays,
tables cut from their lineage, and distributed ranks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.session import new_run_dir

#: Text bytes handled at a time inside a task; one longer text forms its own block.
BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read
    it back, so that later steps start from the table, not from its lineage."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offsets (one more
    than texts).  A null text has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts in blocks of about ``limit`` bytes:
    ``(first, past the last, bytes, offsets)``."""
    data, offsets = flat_texts(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes (A-Z only) and the words in them: starts, ends and
    the text each word belongs to.  Words are runs without white space."""
    data = _LOWER[data]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~_SPACE[data]
    inner = offsets[1:-1]
    edge = word[1:] != word[:-1]
    starts, ends = np.flatnonzero(edge)[::2], np.flatnonzero(edge)[1::2]
    # a text border inside a run of letters ends one word and starts the next
    cut = np.unique(inner[(inner > 0) & (inner < len(data))])
    cut = cut[word[cut] & word[cut + 1]]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return data, starts, ends, owner


_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`range_sum` hashes any range of bytes."""
    powers = np.full(len(data) + 1, _BASE | np.uint64(1))
    powers[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * np.cumprod(powers, dtype=np.uint64)[:-1], out=sums[1:])
    powers[1:] = pow(int(_BASE) | 1, -1, 1 << 64)
    return sums, np.cumprod(powers, dtype=np.uint64)


def range_sum(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range's bytes that depends on them alone."""
    return mix64((sums[0][ends] - sums[0][starts]) * sums[1][starts] + np.uint64(1))


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 100_000) -> np.ndarray:
    """A 64-bit hash of each word's bytes, for ascending words."""
    out = np.empty(len(starts), dtype=np.uint64)
    for low in range(0, len(starts), at_once):
        some = slice(low, low + at_once)
        base = starts[low]
        sums = prefix_sums(data[base:ends[some][-1]])
        out[some] = range_sum(sums, starts[some] - base, ends[some] - base)
    return out


def with_rank(df: DataFrame, group: str, order: Column, name: str, rows_per_part: int = 200_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without a gap, in an order
    drawn by ``order`` (a uniform 64-bit hash), without one task per group.

    The hash range of a group is cut into parts; each part is numbered on its
    own and shifted by the rows of the parts before it.
    """
    total = df.count()
    parts = max(1, min(1 << 20, -(-total // rows_per_part) * 4))
    if total and parts < 64:
        parts = 64
    keyed = df.withColumn("_order", order).withColumn("_part", F.pmod(F.col("_order"), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (keyed.groupBy(group, "_part").count()
              .select(F.col(group).alias("_g"), F.col("_part").alias("_p"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_part").orderBy("_order")
    return (keyed.withColumn("_at", F.row_number().over(inside))
            .join(shifts, (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_shift") + F.col("_at") - 1)
            .drop("_order", "_part", "_g", "_p", "_shift", "_at"))


def in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's place in its ``group`` (``rank``, from 0, ascending by
    ``order``, nulls first) and the group's row count (``total``).

    The rows are dealt by ranges of group and order together, so that a large
    group lies in many parts; each part is numbered on its own and shifted by
    the rows of the parts before it.
    """
    parts = stored(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(group)
    shifts = (parts.groupBy(group, "_part").count()
              .select(F.col(group).alias("_g"), F.col("_part").alias("_p"), F.sum("count").over(whole).alias("total"),
                      F.coalesce(F.sum("count").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_shift")))
    return (parts.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
            .join(shifts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn("rank", F.col("_shift") + F.col("_at") - 1).drop("_part", "_g", "_p", "_shift", "_at"))
