"""Near-duplicates by SimHash fingerprints and multi-index hashing.

Two fingerprints within ``max_bits`` differing bits agree up to half of those
bits in their left or in their right half.  So each half is indexed, and every
fingerprint looks up all keys in a small Hamming ball around its own halves;
the matches are verified over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import stored
from propensity.llm.components import connected_components

#: Beyond so many different fingerprints under one key, those that look the
#: key up enumerate the ball around their whole fingerprint instead.
CROWDED_KEY = 256


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space, joined by
    one space.  A text with fewer words is one shingle; without words, the
    fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with up to ``radius`` bits set, as signed 64-bit integers."""
    masks = [sum(1 << b for b in places) for r in range(radius + 1) for places in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs of different fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column ``print`` (long) of distinct values.
    """
    table = prints.select("print", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("print", 32).alias("key")),
        F.struct(F.lit(1).alias("half"), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)).alias("key")))).alias("k"))
    table = stored(table.select("print", "k.half", "k.key"), "halves")
    # of two neighbouring keys, the larger looks up the smaller
    near = F.filter(F.transform(F.lit(_ball(32, max_bits // 2)), lambda m: F.col("key").bitwiseXOR(m)),
                    lambda k: k <= F.col("key"))
    lookups = table.select(F.col("print").alias("a"), F.col("half").alias("_half"), F.explode(near).alias("_key"))
    crowded = stored(table.groupBy("half", "key").count().where(F.col("count") > CROWDED_KEY).drop("count"), "crowded")
    same_key = (F.col("half") == F.col("_half")) & (F.col("key") == F.col("_key"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (lookups.join(table.join(crowded, ["half", "key"], "left_anti").withColumnRenamed("print", "b"), same_key)
             .where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b"))
    if crowded.isEmpty():
        return pairs
    around = (lookups.join(crowded, same_key, "left_semi").select("a").distinct()
              .select("a", F.explode(F.transform(F.lit(_ball(64, max_bits)), lambda m: F.col("a").bitwiseXOR(m))).alias("b"))
              .where("a != b"))
    return pairs.unionByName(around.join(prints, F.col("b") == F.col("print"), "left_semi"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest ``doc_id`` reachable.
    Texts that are null, empty or without words share the fingerprint 0, which
    links like any other.  No rows give no rows.  Columns other than the two
    named ones play no part.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            prints = [fingerprint(text or b"", shingle_words, seed) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(prints_of, f"doc_id {id_type}, print long"), "fingerprints")
    # equal fingerprints are one node, named by their smallest id
    nodes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    links = linked_fingerprints(nodes.select("print"), max_bits)
    named = (links.join(nodes.select(F.col("print").alias("a"), F.col("node").alias("x")), "a")
             .join(nodes.select(F.col("print").alias("b"), F.col("node").alias("y")), "b").select("x", "y"))
    roots = connected_components(named)
    groups = (nodes.join(roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left")
              .select(F.col("print").alias("_print"), F.coalesce("root", "node").alias("component_id")))
    return (rows.join(groups, F.col("print") == F.col("_print"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
