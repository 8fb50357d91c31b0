"""Mixing a corpus to target domain weights with soft domain membership.

A classifier learned from a table of labelled documents gives every document
a probability of belonging to each domain.  Projected-gradient least squares
then finds a nonnegative rate for every document, such that the expected
tokens of each domain, summed over the corpus, meet the targets.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import stored, text_blocks, word_keys, words_of

#: Buckets that words are hashed into; one more stands for the text as such.
BUCKETS = 1 << 18


@dataclass(frozen=True)
class DomainModel:
    """Weights of every bucket (the last: of any text) for each domain."""

    weights: np.ndarray  # (BUCKETS + 1, domains)


def _buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: the first one's place, the count of words of each, and
    the different buckets of each text end to end with their start."""
    for first, last, data, offsets in text_blocks(column):
        data, starts, ends, owner = words_of(data, offsets)
        bucket = (word_keys(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
        # every text also has the last bucket, so that none is without
        cells = np.unique(np.concatenate([owner * (BUCKETS + 1) + bucket, np.arange(last - first) * (BUCKETS + 1) + BUCKETS]))
        begin = np.searchsorted(cells, np.arange(last - first) * (BUCKETS + 1))
        yield first, np.bincount(owner, minlength=last - first), cells % (BUCKETS + 1), begin


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_weights(features: list[np.ndarray], domain: np.ndarray, domains: int, penalty: float = 1e-4, max_steps: int = 60) -> np.ndarray:
    """Multinomial logistic regression on binary features by L-BFGS.

    The last bucket's weights are not penalised.  A domain without an example
    has no probability.
    """
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    sizes = np.array([len(f) for f in features])
    starts, truth = np.cumsum(sizes) - sizes, np.eye(domains)[domain]
    absent = np.where(truth.any(axis=0), 0.0, -1e9)
    free = np.where(used == BUCKETS, 0.0, penalty)[:, None]

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        w = flat.reshape(len(used), domains)
        p = _softmax(np.stack([np.add.reduceat(w[:, d][column], starts) for d in range(domains)], axis=1) + absent)
        miss = (p - truth) / len(truth)
        slope = np.stack([np.bincount(column, np.repeat(miss[:, d], sizes), len(used)) for d in range(domains)], axis=1)
        cost = -np.log(np.maximum((p * truth).sum(axis=1), 1e-300)).mean() + 0.5 * (free * w * w).sum()
        return cost, (slope + free * w).ravel()

    w = np.zeros(len(used) * domains)
    cost, slope = loss(w)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_steps):
        way, parts = slope.copy(), []
        for moved, turned in reversed(moves):
            parts.append(moved @ way / (moved @ turned))
            way -= parts[-1] * turned
        if moves:
            way *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1])
        for (moved, turned), part in zip(moves, reversed(parts)):
            way += (part - turned @ way / (moved @ turned)) * moved
        length = 1.0 if moves else 1.0 / max(1e-12, float(np.abs(slope).sum()))
        for _ in range(30):
            after, slope_after = loss(w - length * way)
            if after <= cost - 1e-4 * length * (way @ slope):
                break
            length /= 2
        else:
            break
        if (turned := slope_after - slope) @ way < 0:
            moves = [*moves[-9:], (-length * way, turned)]
        done = cost - after <= 1e-7 * max(1.0, cost)
        w, cost, slope = w - length * way, after, slope_after
        if done:
            break
    weights = np.zeros((BUCKETS + 1, domains))
    weights[used] = w.reshape(len(used), domains)
    weights[BUCKETS] += absent
    return weights


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], max_labelled: int = 20_000, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text") -> DomainModel:
    """Learn to tell the domains apart by the words that occur in a text.

    ``labels`` has ``doc_id`` and ``domain``.  At most ``max_labelled`` of its
    rows, drawn by a hash of the id, are used, so that the draw can be
    broadcast, no text is shuffled and one task can fit the model.  Labels
    outside ``domains`` are ignored.  Without a labelled document, every text
    belongs to all domains alike.
    """
    drawn = (labels.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("_id"), F.col("domain").alias("_domain"))
             .orderBy(F.xxhash64("_id", F.lit(seed)), "_id", "_domain").limit(max_labelled))
    number = (F.array_position(F.array(*map(F.lit, domains)), F.col("_domain")) - 1).cast("int").alias("domain")
    known = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("text"))
             .join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("text", number))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, buckets, begin in _buckets(batch.column(0)):
                lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(buckets)), pa.int32()), pa.array(buckets, pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(first, len(words))], ["buckets", "domain"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"buckets": [], "domain": []}), *batches])
        if len(rows):
            weights = fit_weights(list(rows["buckets"]), rows["domain"].to_numpy(dtype=int), len(domains))
            yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    fitted = stored(known.mapInArrow(features, "buckets array<int>, domain int"), "labelled").coalesce(1).mapInPandas(fit, "weights binary").first()
    if fitted is None:
        return DomainModel(np.zeros((BUCKETS + 1, len(domains)), np.float32))
    return DomainModel(np.frombuffer(fitted["weights"], np.float32).reshape(-1, len(domains)))


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``membership`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, buckets, begin in _buckets(batch.column(1)):
                p = _softmax(np.add.reduceat(shared.value[buckets], begin, axis=0).astype(np.float64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32()), pa.array(p.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(p)), pa.array(words, pa.int64()), lists],
                                                 ["doc_id", "n_tokens", "membership"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(judge, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, membership array<double>")


def _rate(membership: Column, steps: list[list[float]]) -> Column:
    """The rate after all gradient steps, from 1: each lowers it by the
    membership's product with the step, but not below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.lit([[float(x) for x in step] for step in steps])
    down = lambda step: sum((membership[d] * step[d] for d in range(len(steps[0]))), F.lit(0.0))
    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - down(step)))


def mix(docs: DataFrame, model: DomainModel, shares: Mapping[str, float], tolerance: float = 1e-3,
        max_steps: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fit a rate for every document, so that the domains' expected tokens are
    in the proportions of ``shares`` and the corpus keeps its token count.

    ``shares`` names the domains in the order that ``model`` learned them in.
    Returns one row per input row: ``doc_id``, ``n_tokens`` (words),
    ``membership`` (probability of each domain, in that order) and ``rate``,
    how often the document is to be used on average (0: never).  Null and
    empty texts have no tokens; their rate follows from the membership of a
    text without words.  A domain that no document belongs to cannot be
    filled; the others come as near to their targets as they can.  Each domain
    is to be within ``tolerance`` of its own target (of all tokens if that is
    0); a warning tells what was reached if ``max_steps`` do not suffice.
    Columns other than the two named ones play no part.
    """
    domains = list(shares)
    rows = stored(memberships(docs, model, id_col, text_col), "memberships")
    p, size = F.col("membership"), range(len(domains))
    first = rows.agg(F.sum("n_tokens")).first()
    total = float(first[0] or 0)
    target = np.array([shares[d] for d in domains], dtype=float)
    target *= total / target.sum()
    steps: list[list[float]] = []
    if total:
        allowed = tolerance * np.where(target > 0, target, total)
        for left in range(max_steps, -1, -1):
            rate = _rate(p, steps)
            # documents whose rate is 0 do not answer to a step, so the curvature leaves them out
            used = F.when(F.col("_rate") > 0, F.col("n_tokens")).otherwise(0)
            found = rows.withColumn("_rate", rate).agg(*(F.sum(F.col("n_tokens") * p[d] * F.col("_rate")) for d in size),
                                                       *(F.sum(used * p[a] * p[b]) for a in size for b in size)).first()
            now, curvature = np.array(found[:len(domains)], dtype=float), np.array(found[len(domains):], dtype=float).reshape(len(domains), -1)
            if (np.abs(now - target) <= allowed).all():
                break
            if not left:
                reached = ", ".join(f"{d} {x / total:.4%} of {t / total:.4%}" for d, x, t in zip(domains, now, target))
                warnings.warn(f"domains missed their targets after {max_steps} steps: {reached}", stacklevel=2)
                break
            steps.append((np.linalg.inv(curvature + 1e-6 * total * np.eye(len(domains))) @ (now - target)).tolist())
    return rows.withColumn("rate", _rate(p, steps))


def drawn_copies(docs: DataFrame, rates: DataFrame, seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as its rate says, the fraction
    being drawn by a hash of its id.  The columns stay those of ``docs``."""
    luck = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    times = (rates.select(F.col("doc_id").alias("_id"), F.floor(F.col("rate") + luck).cast("int").alias("_times"))
             .where("_times > 0").dropDuplicates(["_id"]))
    return (docs.join(times, F.col(id_col).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns))
