"""Removing repeated passages by prefix-free parsing.

A rolling hash cuts every text into phrases.  Each phrase reaches one passage
length beyond the next cut, so a passage of the text lies whole inside exactly
one phrase, and the same passage elsewhere lies in a phrase cut at the same
place.  Phrases that occur twice are repeated whole.  The others go, once
each, into a dictionary, whose suffix array shows the passages that two of its
phrases share.  With the parse's counts, that orders the whole corpus up to
the passage length without sorting its suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import mix64, stored, text_blocks

#: Bits of a sort value that hold a position; a block has fewer bytes.
POSITION_BITS = 30
#: Different phrases with one cut that a task can sort (about 6 MB of text);
#: the passages of larger groups are compared across all tasks.
CROWDED_CUT = 20_000
PHRASES_PER_TASK = 4_000


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    return np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), 0, (1,))


def _range_hash(words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of at least eight bytes."""
    out = (stop - start).astype(np.uint64)
    live, at = np.arange(len(start)), start
    while len(live):
        out[live] = (out[live] ^ words[at]) * np.uint64(0x9E3779B97F4A7C15)
        out[live] ^= out[live] >> np.uint64(31)
        more = at + 8 < stop[live]
        live, at = live[more], np.minimum(at[more] + 8, stop[live[more]] - 8)
    return mix64(out)


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into phrases.

    A passage's cut is the place with the lowest hash in its first three
    quarters, so it depends on the passage alone.  Returns for each run of
    passages with one cut: first and last passage start, hash of what all of
    them share from the cut on, and hash of the whole phrase.
    """
    reach = length * 3 // 4
    first, last = offsets[:-1], offsets[1:] - length
    some = last >= first
    turns = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(turns, first[some], 1)
    np.add.at(turns, last[some] + 1, -1)
    at = np.flatnonzero(np.cumsum(turns, dtype=np.int8))
    if not len(at):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    words = _words_at(data)
    low = mix64(words) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | np.arange(len(data), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    cut = np.minimum(low[at], low[at + reach - span]).astype(np.int64) & ((1 << POSITION_BITS) - 1)
    head = np.flatnonzero(np.diff(cut, prepend=-1))
    start, stop, cut = at[head], at[np.append(head[1:], len(at)) - 1], cut[head]
    return start, stop, _range_hash(words, cut, cut + length - reach + 1), _range_hash(words, start, stop + length)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Each suffix's rank among all, compared on its first ``depth`` bytes
    (eight at least), by doubling.  Equal ranks mean equal bytes."""
    ranks = np.unique(_words_at(data).byteswap(), return_inverse=True)[1].astype(np.int64)
    known = 8
    while known < depth:
        step = min(known, depth - known)
        after = np.concatenate([ranks[step:], np.full(min(step, len(ranks)), -1)])[:len(ranks)]
        ranks = np.unique(ranks * (len(ranks) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        known += step
    return ranks


def _runs(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive positions with one owner."""
    head = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    return head, np.append(head[1:], len(at)) - 1


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Runs of starts of passages that occur twice or more: ``doc_id``,
    ``start`` and ``stop`` (the last start).  ``docs``: ``doc_id``, ``text``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                start, stop, cut, phrase = parse(data, offsets, length)
                owner = np.searchsorted(offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(owner)),
                     pa.array((start - offsets[owner]).astype(np.int32)), pa.array((stop - offsets[owner]).astype(np.int32)),
                     pa.array(cut.view(np.int64)), pa.array(phrase.view(np.int64))],
                    ["doc_id", "start", "stop", "cut", "phrase"])

    phrases = docs.mapInArrow(phrases_of, f"doc_id {id_type}, start int, stop int, cut long, phrase long")
    # nothing can repeat where the bytes after the cut occur once
    shared = phrases.groupBy(F.col("cut").alias("_cut")).count().where("count > 1").select("_cut")
    parsed = stored(phrases.join(shared, F.col("cut") == F.col("_cut")).drop("_cut"), "phrases")
    entries = stored(parsed.groupBy("cut", "phrase")
                     .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "stop")).alias("at")), "phrase-counts")
    again = entries.where("times > 1").select(F.col("cut").alias("_cut"), F.col("phrase").alias("_phrase"))
    whole = (parsed.join(again, (F.col("cut") == F.col("_cut")) & (F.col("phrase") == F.col("_phrase")))
             .select("doc_id", "start", "stop"))

    # the dictionary: each different phrase once, where one of its cut's phrases occurs only once
    open_cuts = (entries.groupBy(F.col("cut").alias("_cut")).agg(F.min("times").alias("_least"), F.count(F.lit(1)).alias("_phrases"))
                 .where("_least = 1"))
    wanted = (entries.join(open_cuts, F.col("cut") == F.col("_cut"))
              .select("at.doc_id", F.struct("at.start", "at.stop", "cut", (F.col("times") == 1).alias("open"),
                                            (F.col("_phrases") > CROWDED_CUT).alias("crowded")).alias("p"))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("p").alias("ps")))
    dictionary = stored(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
                        .select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("ps").alias("p"))
                        .select("doc_id", "p.*", F.substring("text", F.col("p.start") + 1, F.col("p.stop") - F.col("p.start") + length)
                                .alias("bytes")), "dictionary")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Passages that two phrases share, by the phrases' suffix array."""
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        sizes = rows["bytes"].map(len).to_numpy()
        count = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        ranks = suffix_ranks(data, length)[(np.cumsum(sizes) - sizes)[owner] + inside]
        again = (np.bincount(ranks)[ranks] > 1) & rows["open"].to_numpy(dtype=bool)[owner]
        inside, owner = inside[again], owner[again]
        first, last = _runs(inside, owner)
        base = rows["start"].to_numpy()[owner[first]]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[first]], "start": base + inside[first], "stop": base + inside[last]})

    tasks = max(1, -(-dictionary.count() // PHRASES_PER_TASK))
    sorted_ = (dictionary.where("not crowded").withColumn("task", F.pmod(F.xxhash64("cut"), F.lit(tasks)))
               .groupBy("task").applyInPandas(compare, f"doc_id {id_type}, start int, stop int"))
    passages = (dictionary.where("crowded")
                .select("doc_id", "open", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("stop") - F.col("start"))).alias("i"))
                .select("doc_id", "open", (F.col("start") + F.col("i")).alias("start"),
                        F.xxhash64(F.substring("bytes", F.col("i") + 1, length)).alias("a"),
                        F.crc32(F.substring("bytes", F.col("i") + 1, length)).alias("b")))
    twice = passages.groupBy(F.col("a").alias("_a"), F.col("b").alias("_b")).count().where("count > 1").drop("count")
    spread = (passages.where("open").join(twice, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
              .select("doc_id", "start", F.col("start").alias("stop")))
    return whole.unionByName(sorted_).unionByName(spread)


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte that a repeated passage of ``length`` bytes covers.

    A passage is repeated if it also starts anywhere else in the corpus, in
    the same text included; all occurrences go, judged on the texts as given.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes; cuts
    may fall inside a character).  A null text has no bytes; texts shorter
    than a passage stay whole.  Ids must be unique, but for rows repeated
    entirely, which are copies of each other.  Columns other than the two
    named ones play no part.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = stored(repeated_passages(texts, length).groupBy(F.col("doc_id").alias("_id"))
                   .agg(F.collect_set(F.struct("start", "stop")).alias("runs")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            rows = []
            for text, runs in zip(texts, batch.column(2).to_pylist()):
                text = text or b""
                kept, at, spans = [], 0, 0
                for start, stop in sorted((r["start"], r["stop"] + length) for r in runs or ()):
                    spans += start > at or not spans
                    if start > at:
                        kept.append(text[at:start])
                    at = max(at, stop)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "runs")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))
