"""Length buckets with the least padding, and token-budget batches in them.

The lengths of all texts form one histogram.  Dynamic programming over it
finds the bucket borders that minimise padding when every text is padded to
its bucket's longest; each bucket's texts then fill batches up to a token
budget.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.common import stored, with_rank


def _last_borders(best: np.ndarray, longest: np.ndarray, count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the lengths up to each one, the least padding with one more bucket,
    and the length before that bucket.

    A longer text never moves the best border back, so the middle length's
    border halves the choice for all others; each level is worked out at once.
    """
    padding, border = best.copy(), np.full(len(longest), -1)
    low, high, left, right = (np.array([x]) for x in (1, len(longest) - 1, 0, len(longest) - 2))
    while len(low):
        middle = (low + high) // 2
        width = np.minimum(right, middle - 1) - left + 1
        edge = np.cumsum(width) - width
        i, j = np.repeat(left - edge, width) + np.arange(width.sum()), np.repeat(middle, width)
        cost = best[i] + longest[j] * (count[j] - count[i]) - (total[j] - total[i])
        least = np.minimum.reduceat(cost, edge)
        hits = np.flatnonzero(cost == np.repeat(least, width))
        found = i[hits[np.searchsorted(hits, edge)]]
        better = least < best[middle]
        padding[middle[better]], border[middle[better]] = least[better], found[better]
        down, up = low < middle, middle < high
        low, high, left, right = (np.concatenate(pair) for pair in (
            (low[down], middle[up] + 1), (middle[down] - 1, high[up]), (left[down], found[up]), (found[down], right[up])))
    return padding, border


def bucket_borders(lengths: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of the buckets that pad least.

    ``lengths`` are the different lengths in ascending order, ``rows`` the
    texts of each.  Ties go to fewer buckets, then to the earliest border.
    """
    n = len(lengths)
    if n == 0:
        return []
    count, total = np.cumsum(rows), np.cumsum(rows * lengths)
    best = lengths * count - total
    choice = []
    for _ in range(min(buckets, n) - 1):
        best, border = _last_borders(best, lengths, count, total)
        choice.append(border)
    borders, j = [int(lengths[-1])], n - 1
    for border in reversed(choice):
        if border[j] >= 0:
            j = int(border[j])
            borders.append(int(lengths[j]))
    return borders[::-1]


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack_into_batches(docs: DataFrame, length: Column | None = None, buckets: int = 16,
                      token_budget: int = 65_536, seed: int = 7, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Assign every text to a length bucket and to a batch inside it.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``bucket`` (from
    0, shortest first), ``padded_tokens`` (what the text takes up in its
    batch), ``batch`` (from 0 in each bucket) and ``slot`` (place in the
    batch).  Rows of a batch times ``padded_tokens`` stay within
    ``token_budget``; texts longer than the budget have batches of their own.
    A text without tokens goes to the shortest bucket.  No rows give no rows.

    ``length`` gives a text's tokens (words by default).  Columns other than
    those it and the two names refer to play no part.
    """
    spark = docs.sparkSession
    length = word_count(F.col(text_col).cast("string")) if length is None else length
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), length.cast("long").alias("n_tokens")), "lengths")
    # one line for each length that occurs; these grow far slower than the texts
    histogram = rows.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values("n_tokens")
    borders = bucket_borders(histogram["n_tokens"].to_numpy(np.int64), histogram["rows"].to_numpy(np.int64), buckets)
    edges = F.from_json(F.lit(json.dumps(borders)), "array<long>")
    bucketed = (rows.withColumn("_edges", edges)
                .withColumn("bucket", F.size(F.filter("_edges", lambda e: e < F.col("n_tokens"))))
                .withColumn("padded_tokens", F.col("_edges")[F.col("bucket")]).drop("_edges"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), "padded_tokens"))).cast("long")
    # copies of one document are numbered, so that they end up apart
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("n_tokens"))
    ranked = with_rank(bucketed.withColumn("_copy", copy), "bucket", F.xxhash64("doc_id", "_copy", F.lit(seed)), "_place")
    return ranked.select("doc_id", "n_tokens", "bucket", "padded_tokens",
                         F.floor(F.col("_place") / per_batch).cast("long").alias("batch"),
                         (F.col("_place") % per_batch).alias("slot"))
