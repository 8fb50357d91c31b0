"""Exact de-duplication by an exchange of compressed fingerprints.

Every part of the corpus sends the sorted fingerprints of its texts, as
Golomb-Rice coded gaps, to the owners of the fingerprint ranges.  An owner
answers each part with a bitmap of the fingerprints that another part has
too.  Only those suspects' texts are then shuffled and compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import stored

#: Fingerprints are so many bits longer than the count of texts needs: about
#: one text in 2**SPARE_BITS is suspected without a cause.
SPARE_BITS = 8


def encode_gaps(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted distinct integers: count, parameter, unary
    quotients of the gaps, then their fixed-width remainders."""
    n = len(values)
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    k = max(0, int(np.log2(max(1.0, float(values[-1]) / n)))) if n else 0
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n, dtype=bool)
    unary[np.cumsum(quotients + 1) - 1] = True
    low = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(bool)
    return np.array([n, k, len(unary)], dtype=np.int64).tobytes() + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode_gaps(code: bytes) -> np.ndarray:
    """The integers that :func:`encode_gaps` coded."""
    n, k, length = np.frombuffer(code, dtype=np.int64, count=3)
    body = np.frombuffer(code, dtype=np.uint8, offset=24)
    cut = -(-int(length) // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(body[:cut], count=int(length))), prepend=-1) - 1
    low = np.unpackbits(body[cut:], count=int(n * k)).reshape(int(n), int(k)).astype(np.uint64)
    remainders = (low << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(k)) + remainders, dtype=np.uint64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's SHA-256 after lower-casing A-Z, with the part it lies in."""
    part = TaskContext.get().partitionId()
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).to_pylist()
        shas = [hashlib.sha256((text or b"").lower()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.full(len(shas), part, np.int32)), pa.array(shas, pa.binary())],
            ["doc_id", "part", "sha"])


def _fingerprints(shas: pd.Series, bits: int) -> np.ndarray:
    """The leading ``bits`` bits of each digest."""
    head = np.frombuffer(b"".join(s[:8] for s in shas), dtype=">u8").astype(np.uint64)
    return head >> np.uint64(64 - bits)


def suspects(prints: DataFrame, texts: int) -> DataFrame:
    """``doc_id`` of the rows whose fingerprint another row shares.

    ``prints``: a stored table with ``doc_id``, ``part`` and ``sha`` (binary).
    """
    spark = prints.sparkSession
    bits = min(60, max(1, texts).bit_length() + SPARE_BITS)
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-texts // 1_000_000))
    width = -(-(1 << bits) // owners)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        """One coded message to each owner: the part's distinct fingerprints."""
        values = np.unique(_fingerprints(rows["sha"], bits))
        owner = (values // np.uint64(width)).astype(np.int64)
        names, first = np.unique(owner, return_index=True)
        pieces = np.split(values, first[1:])
        return pd.DataFrame({"part": rows["part"].iloc[0], "owner": names,
                             "code": [encode_gaps(p - np.uint64(int(o) * width)) for o, p in zip(names, pieces)]})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """For each message, a bitmap of the fingerprints that also came in another."""
        sent = [decode_gaps(code) for code in rows["code"]]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[counts > 1]
        return pd.DataFrame({"part": rows["part"], "owner": rows["owner"],
                             "bitmap": [np.packbits(np.isin(v, shared)).tobytes() for v in sent]})

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The part's rows whose fingerprint is repeated here or elsewhere."""
        if rows.empty:
            return pd.DataFrame({"doc_id": pd.Series(dtype="int64")})
        own = _fingerprints(rows["sha"], bits)
        values, at, counts = np.unique(own, return_inverse=True, return_counts=True)
        hit = counts > 1
        owner = (values // np.uint64(width)).astype(np.int64)
        for name, bitmap in zip(answers["owner"], answers["bitmap"]):
            low, high = np.searchsorted(owner, [name, name + 1])
            hit[low:high] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=high - low).astype(bool)
        return pd.DataFrame({"doc_id": rows["doc_id"][hit[at]]})

    id_type = prints.schema["doc_id"].dataType.simpleString()
    sent = prints.select("part", "sha").groupBy("part").applyInPandas(send, "part int, owner long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "part int, owner long, bitmap binary")
    return prints.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(mark, f"doc_id {id_type}")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the
    normalised text).  An id that occurs twice is judged once for each of its
    rows; a row without an id is kept only if its group has no id at all.  No
    rows give no rows.  Columns other than the two named ones play no part.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    prints = stored(texts.mapInArrow(_digests, f"doc_id {id_type}, part int, sha binary"), "digests")
    found = stored(suspects(prints, prints.count()).distinct(), "suspects").withColumnRenamed("doc_id", "_id")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    groups = (texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
              .select("doc_id", F.translate(F.coalesce("text", F.lit("")), upper, lower).alias("text"))
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("_sha"), "keep_id", "group_size"))
    return (prints.join(groups, F.col("sha") == F.col("_sha"), "left")
            .select("doc_id",
                    F.when(F.col("_sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(F.col("_sha").isNull(), F.lit(True))
                     .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
