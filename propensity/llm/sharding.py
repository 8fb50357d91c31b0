"""Uniform shuffle into shards of exact size.

The rows lie in blocks.  How many rows each block sends to each shard is drawn
up front, as a random matrix with the blocks' and shards' sizes as its sums
(the law that dealing out a shuffled deck follows).  Each block then permutes
its rows and cuts them by its line of the matrix, and each shard permutes what
it received.  The result is a uniform shuffle whose shard sizes hold exactly.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.common import stored, with_rank


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows to send from each block (line) to each shard (column).

    Line sums are the blocks' sizes; column sums differ by one at most.
    """
    total = sum(block_rows)
    draw = np.random.default_rng(seed)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[draw.permutation(shards)[:total % shards]] += 1
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for line, rows in enumerate(block_rows):
        left = int(room.sum())
        for shard in range(shards):
            # of the places left in this and later shards, those that fall into this one
            others = left - int(room[shard])
            if rows and room[shard]:
                matrix[line, shard] = _hypergeometric(draw, int(room[shard]), others, rows)
            left, rows = others, rows - int(matrix[line, shard])
        room -= matrix[line]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """A hypergeometric draw; above the generator's range, by inversion of the law itself."""
    if good + bad < 1_000_000_000:
        return int(draw.hypergeometric(good, bad, sample))
    total = good + bad
    mean = sample * good / total
    spread = (mean * (bad / total) * ((total - sample) / max(1, total - 1))) ** 0.5
    # what lies farther out has a chance below 1e-25, less than a random double can tell from 0
    reach = math.ceil(12 * spread + 40)
    low, high = max(0, sample - bad, int(mean) - reach), min(good, sample, int(mean) + reach)
    x = np.arange(low, high, dtype=np.float64)
    growth = np.log((good - x) * (sample - x) / ((x + 1) * (bad - sample + x + 1)))
    chances = np.concatenate([[0.0], np.cumsum(growth)])
    up_to = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(up_to, draw.random() * up_to[-1], side="right"))


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 7, rows_per_block: int = 200_000,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows uniformly into ``shards`` shards, counts at most one apart.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8; a null text has none), ``text_crc32``, ``shard`` and ``slot``
    (the row's place in its shard, gapless from 0).  The same rows and seed
    give the same result.  Rows that agree in id and text are interchangeable;
    with fewer rows than shards, some shards stay empty.  Columns other than
    the two named ones play no part.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    slim = stored(docs.select(F.col(id_col).alias("doc_id"),
                              (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "shard-rows")
    # repeated rows still get keys of their own
    key = F.xxhash64("doc_id", "text_crc32", "size")
    total = slim.count()
    blocks = max(64, -(-total // rows_per_block))
    rows = slim.withColumn("block", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)))
    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().toLocalIterator()}
    names = sorted(sizes)
    cuts = np.cumsum(communication_matrix([sizes[b] for b in names], shards, seed), axis=1)
    lines = (spark.range(1, numPartitions=1)
             .select(F.explode(F.from_json(F.lit(json.dumps([{"b": b, "cuts": c} for b, c in zip(names, cuts.tolist())])),
                                           "array<struct<b: long, cuts: array<long>>>")).alias("line"))
             .select(F.col("line.b").alias("_block"), F.col("line.cuts").alias("_cuts")))
    inside = Window.partitionBy("block").orderBy(F.xxhash64(key, F.lit(seed + 1)), "doc_id")
    dealt = (rows.withColumn("place", F.row_number().over(inside))
             .join(lines, F.col("block") == F.col("_block"))
             .withColumn("shard", F.size(F.filter("_cuts", lambda c: c < F.col("place"))))
             .drop("block", "_block", "_cuts", "place"))
    return with_rank(stored(dealt, "shards"), "shard", F.xxhash64(key, F.lit(seed + 2)), "slot",
                     rows_per_block).select("doc_id", "size", "text_crc32", "shard", "slot")
