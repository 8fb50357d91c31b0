"""Language-model scores by logistic mixing of bit predictors.

A text is coded word by word, each word byte by byte and each byte bit by bit.
Several predictors look the next bit up under hashed contexts: the last one,
two or three bytes, and the word so far, in the whole corpus and in texts of
one class (such as a language).  Their logits are added with weights that a
gate picks by how often the word's beginning was seen; the weights are learned
online, each word being predicted as if it had been met once less.  A last map
corrects the probabilities by how often such predictions came true.

A word's probability given the class depends on the word alone, so the corpus
exchanges each part's different words once instead of every word's place.  A
text's classes are mixed by what its words tell of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import mix64, prefix_sums, range_sum, stored, text_blocks, word_keys, words_of

#: The end of a text, coded as a word that no text can hold.
END = b"\n"
#: Table sizes of the contexts that all tasks share, in bits: last byte, last two, last three, first bytes of a word.
SHARED_BITS = (16, 20, 21, 20)
#: Contexts of so many first bytes and more stay in the task that has all words with those bytes.
HEAD_BYTES = 3
MAX_CLASSES = 8
#: Text bytes whose different words are exchanged together.
PART_BYTES = 32 << 20
WORDS_PER_TASK = 30_000
BLOCK_WORDS = 4_000
GATES, CORRECTIONS = 24, 33
#: Added to both counts of a bit: the three byte contexts, the word so far, and the same in one class.
PRIORS = np.array([0.4, 0.3, 0.2, 0.05, 0.05], dtype=np.float32)
FIRST_WEIGHTS = np.array([0.05, 0.1, 0.2, 0.25, 0.5])


def _parts(batches: Iterator[pa.RecordBatch], classes: int) -> Iterator[pa.RecordBatch]:
    """Each part's texts as numbers of its different words, and those words
    with their counts in the texts to learn from."""
    names = ["part", "doc_id", "learn", "kind", "n_bytes", "low", "high", "times", "number", "word", "counts"]
    part = TaskContext.get().partitionId() << 32
    for batch, data, offsets in ((batch.slice(first, last - first), data, offsets) for batch in batches
                                 for first, last, data, offsets in text_blocks(batch.column(1), PART_BYTES)):
        n = batch.num_rows
        learn, kind = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy(zero_copy_only=False)
        data, starts, ends, owner = words_of(data, offsets)
        different, first, number = np.unique(word_keys(data, starts, ends), return_index=True, return_inverse=True)
        size = ends[first] - starts[first]
        borders = np.concatenate([[0], np.cumsum(size)])
        letters = data[np.repeat(starts[first] - borders[:-1], size) + np.arange(borders[-1])]
        counts = np.zeros((len(different) + 1) * classes, dtype=np.int64)
        known = learn[owner]
        counts[:-classes] = np.bincount(number[known] * classes + kind[owner[known]], minlength=len(different) * classes)
        counts[-classes:] = np.bincount(kind[learn], minlength=classes)  # the texts' ends
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(different), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(letters)])
        words = pa.concat_arrays([words.cast(pa.binary()), pa.array([END], pa.binary())])
        cells, times = np.unique(owner * (len(different) + 1) + number, return_counts=True)
        line = cells // (len(different) + 1)
        number = (cells % (len(different) + 1)).astype(np.int32)
        cut = np.searchsorted(line, np.arange(n + 1))
        # sorted numbers are stored as gaps, in two halves, of which one is nearly always 0
        gaps = np.diff(number, prepend=np.int32(0))
        some = cut[:-1] < cut[1:]
        gaps[cut[:-1][some]] = number[cut[:-1][some]]
        binary = lambda values, width: pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), n, [None, pa.py_buffer((cut * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())
        none = lambda count, kind: pa.nulls(count, kind)
        w = len(words)
        counts = pa.ListArray.from_arrays(pa.array(np.arange(w + 1, dtype=np.int32) * classes), pa.array(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part)), batch.column(0), batch.column(2), batch.column(3), pa.array(np.diff(offsets)),
             binary(gaps.astype("<u2"), 2), binary((gaps >> 16).astype("<u2"), 2), binary(times.astype("<i4"), 4), none(n, pa.int32()), none(n, pa.binary()), none(n, counts.type)], names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(w, part)), none(w, batch.column(0).type), none(w, pa.bool_()), none(w, pa.int32()), none(w, pa.int64()),
             none(w, pa.binary()), none(w, pa.binary()), none(w, pa.binary()), pa.array(np.arange(w, dtype=np.int32)), words, counts], names)
        part += 1


class Letters:
    """All bytes of some words, each word with a closing space, and the
    contexts that they stand in."""

    def __init__(self, words: pd.Series):
        size = words.map(len).to_numpy() + 1
        self.data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        self.first = np.cumsum(size) - size
        self.owner = np.repeat(np.arange(len(words)), size)
        start = self.first[self.owner]
        place = np.arange(len(self.data))
        back = [np.where(place - n >= start, self.data[np.maximum(place - n, 0)], 0).astype(np.uint64) for n in (1, 2, 3)]
        self.early = place - start < HEAD_BYTES
        self.contexts = [back[0] << np.uint64(8), mix64(back[0] << np.uint64(8) | back[1] | np.uint64(1 << 20)),
                         mix64(back[0] << np.uint64(16) | back[1] << np.uint64(8) | back[2] | np.uint64(2 << 24)),
                         range_sum(prefix_sums(self.data), start, place)]

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of the eight bits: the byte's bits before it, with a
        leading one, and the bit."""
        for k in range(8):
            yield (1 << k | self.data >> (8 - k) if k else np.ones_like(self.data)).astype(np.uint64), self.data >> (7 - k) & 1

    def spread(self, context: int, node: np.ndarray) -> np.ndarray:
        """A hash of the context and the byte's bits so far."""
        return (self.contexts[context] + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)

    def slot(self, context: int, node: np.ndarray, bits: int) -> np.ndarray:
        if context == 0:
            return (self.contexts[0] | node).astype(np.int64)
        return (self.spread(context, node) >> np.uint64(64 - bits)).astype(np.int64)


def _shared_counts(groups: Iterator[pa.RecordBatch], classes: int) -> Iterator[pa.RecordBatch]:
    """Counts of both bits under the contexts that all tasks share."""
    sizes = [1 << b for b in SHARED_BITS[:3]] + [classes << SHARED_BITS[3]]
    tables = [np.zeros(2 * size, dtype=np.int64) for size in sizes]
    for batch in groups:
        counts = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, classes))
        words = pd.Series(batch.column(0).to_pylist(), dtype=object)
        for low in range(0, len(words), BLOCK_WORDS):
            letters, count = Letters(words[low:low + BLOCK_WORDS]), counts[low:low + BLOCK_WORDS]
            total, early = count.sum(axis=1)[letters.owner], np.flatnonzero(letters.early)
            for node, bit in letters.bits():
                for c in range(3):
                    np.add.at(tables[c], 2 * letters.slot(c, node, SHARED_BITS[c]) + bit, total)
                slot = 2 * letters.slot(3, node, SHARED_BITS[3])[early] + bit[early]
                for z in range(classes):
                    np.add.at(tables[3], slot * classes + z, count[letters.owner[early], z])
    start = 0
    while tables:  # one at a time, as they are large
        table = tables.pop(0)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(start + used, pa.int64()), pa.array(table[used])], ["cell", "n"])
        start += len(table)


def shared_tables(cells: np.ndarray, n: np.ndarray, classes: int) -> np.ndarray:
    """The logits of the three byte contexts, then the counts of the word's first bytes."""
    sizes = [2 << b for b in SHARED_BITS[:3]]
    counts = np.zeros(sum(sizes) + (classes * 2 << SHARED_BITS[3]), dtype=np.float32)
    counts[cells] = n
    *pairs, heads = np.split(counts, np.cumsum(sizes))
    return np.concatenate([*(np.log((p[1::2] + a) / (p[::2] + a)) for p, a in zip(pairs, PRIORS)), heads])


class BitMixer:
    """Predicts the bits of one task's words in every class, some words at a time."""

    def __init__(self, words: pd.Series, counts: np.ndarray, shared: np.ndarray):
        self.counts, self.classes = counts.astype(np.float32), counts.shape[1]
        edges = np.cumsum([0, *(1 << b for b in SHARED_BITS[:3])])
        self.shared = [shared[a:b] for a, b in zip(edges, edges[1:])]
        heads = shared[edges[-1]:].reshape(-1, self.classes)
        self.blocks = [(low, Letters(words[low:low + BLOCK_WORDS])) for low in range(0, len(words), BLOCK_WORDS)]
        size = sum(len(letters.data) for _, letters in self.blocks)
        self.bits = int(np.clip(np.ceil(np.log2(4 * size + 1)), 10, 24))
        # the first bytes' counts come from all tasks, the rest from the words here
        self.words = np.zeros((len(heads) + (2 << self.bits), self.classes), dtype=np.float32)
        self.words[:len(heads)] = heads
        for low, letters in self.blocks:
            late = np.flatnonzero(~letters.early)
            times = self.counts[low + letters.owner[late]]
            for node, bit in letters.bits():
                slot = self._cell(letters, node, bit)[late]
                for z in range(self.classes):
                    np.add.at(self.words[:, z], slot, times[:, z])

    def _cell(self, letters: Letters, node: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Where the count of the bit after the word so far is kept."""
        shift = np.where(letters.early, np.uint64(64 - SHARED_BITS[3]), np.uint64(64 - self.bits))
        slot = (letters.spread(3, node) >> shift).astype(np.int64)
        return 2 * (slot + np.where(letters.early, 0, 1 << SHARED_BITS[3])) + bit

    def steps(self, letters: Letters, without: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the eight bits of all bytes: how far the three byte
        contexts and the word so far speak for the bit that came, and how
        often it and the other one came after the word so far in each class.
        ``without`` of the word's own occurrences are left out."""
        one = np.ones(self.classes, np.float32)
        for node, bit in letters.bits():
            logits = np.empty((5, len(bit)), dtype=np.float32)
            sign = bit.astype(np.float32) * 2 - 1
            for c in range(3):
                logits[c] = self.shared[c].take(letters.slot(c, node, SHARED_BITS[c])) * sign
            cell = self._cell(letters, node, bit)
            came, other = self.words.take(cell, axis=0), self.words.take(cell ^ 1, axis=0)
            logits[3] = np.log((np.maximum(came @ one - without, 0) + PRIORS[3]) / (other @ one + PRIORS[3]))
            yield logits, np.maximum(came - without, 0) if without else came, other


def _gated(logits: np.ndarray, came: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Fill in the logit of the word so far in one class; the gate follows
    from how often that was seen."""
    logits[4] = np.log((came + PRIORS[4]) / (other + PRIORS[4]))
    return np.minimum(np.float32(1.5) * np.log2(1 + came + other), GATES - 1).astype(np.int64)


def _mixed(predictions: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sum(weights[:, k][gate] * predictions[k] for k in range(len(predictions)))


def _cell(logit: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The cell of the last map that a prediction falls into."""
    return gate * CORRECTIONS + np.clip(np.rint(logit * 2), -(CORRECTIONS // 2), CORRECTIONS // 2).astype(np.int64) + CORRECTIONS // 2


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logit, 60)))


def train(mixer: BitMixer) -> tuple[np.ndarray, np.ndarray]:
    """Weights by gate, learned online from block to block, with the evidence
    behind each gate's; and how often the bits of each map cell came."""
    weights = np.tile(FIRST_WEIGHTS, (GATES, 1))
    curvature = np.tile(np.eye(len(FIRST_WEIGHTS)) * 50, (GATES, 1, 1))
    hits = np.zeros(GATES * CORRECTIONS)
    for low, letters in mixer.blocks:
        counts = mixer.counts[low + letters.owner]
        seen = [np.flatnonzero(counts[:, z]) for z in range(mixer.classes)]
        for logits, came, other in mixer.steps(letters, 1):
            for z, some in enumerate(seen):
                x, times = logits[:, some], counts[some, z]
                gate = _gated(x, came[some, z], other[some, z])
                total = _mixed(x, gate, weights)
                miss = 1 - _chance(total)
                hits += np.bincount(_cell(total, gate), weights=times, minlength=len(hits))
                order = np.argsort(gate.astype(np.int8), kind="stable")
                x, pull = x[:, order], (times * miss)[order]
                cut = np.searchsorted(gate[order], np.arange(GATES + 1))
                for g in np.flatnonzero(np.diff(cut)):
                    part = slice(cut[g], cut[g + 1])
                    # no less than the loss's own curvature, so that one frequent word can't overshoot
                    curvature[g] += (x[:, part] * pull[part]) @ x[:, part].T
                    weights[g] += np.clip(np.linalg.solve(curvature[g], x[:, part] @ pull[part]), -0.1, 0.1)
    return np.concatenate([weights, np.trace(curvature, axis1=1, axis2=2)[:, None]], axis=1), hits


def log_probabilities(mixer: BitMixer, weights: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability in each class."""
    middle = np.tile(np.arange(CORRECTIONS) - CORRECTIONS // 2, GATES) / 2
    hits = hits + 20 * _chance(middle)
    # a bit that did not come is the other one, with the opposite logit
    true = hits / (hits + hits.reshape(GATES, -1)[:, ::-1].ravel())
    true, weights = true.astype(np.float32), weights.astype(np.float32)
    out = []
    for _, letters in mixer.blocks:
        total = np.zeros((mixer.classes, len(letters.data)))
        for logits, came, other in mixer.steps(letters, 0):
            for z in range(mixer.classes):
                gate = _gated(logits, came[:, z], other[:, z])
                logit = _mixed(logits, gate, weights)
                total[z] += np.log((3 * _chance(logit) + true[_cell(logit, gate)]) / 4)
        out.append(np.add.reduceat(total, letters.first, axis=1).T)
    return np.concatenate(out)


def score_texts(docs: DataFrame, learn: Column, class_col: str | None = "lang", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows of ``learn``.

    Words are runs without ASCII white space, A-Z lower-cased; the end of a
    text counts as one more.  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that the model learned from),
    ``train_tokens`` (all it learned from), ``base_score`` (log10 probability
    under smoothed word frequencies), ``score`` (log10 probability under the
    mixed model) and ``bits_per_byte``.  A null text counts as empty: only its
    end is scored.  ``class_col`` tells the classes of the texts to learn
    from; texts without one form a class too, and rare classes beyond the
    eighth join that one.  It is never used in scoring a text.  With
    nothing to learn from, all bits are even.  Columns other than the named
    ones play no part.
    """
    kind = F.coalesce(F.col(class_col).cast("string"), F.lit("")) if class_col else F.lit("")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), kind.alias("kind"))
    frequent = (texts.where("learn").groupBy("kind").count()
                .orderBy(F.desc("count"), "kind").limit(MAX_CLASSES).collect())
    id_type, classes = texts.schema["doc_id"].dataType.simpleString(), max(1, len(frequent))
    place = F.array_position(F.array(*(F.lit(r["kind"]) for r in frequent)).cast("array<string>"), F.col("kind"))
    number = F.when(place > 0, place - 1).otherwise(classes - 1)
    parts = stored(texts.withColumn("kind", number.cast("int")).mapInArrow(
        lambda batches: _parts(batches, classes),
        f"part long, doc_id {id_type}, learn boolean, kind int, n_bytes long, low binary, high binary, times binary, number int, word binary, counts array<long>"), "parts")

    sums = [F.sum(F.col("counts")[z]).alias(f"c{z}") for z in range(classes)]
    words = stored(parts.where("word is not null").groupBy("word").agg(*sums)
                   .select("word", F.array(*(f"c{z}" for z in range(classes))).alias("counts")), "words")
    seen = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    all_words, vocabulary, train_tokens = words.agg(F.count(F.lit(1)), F.count_if(seen > 0), F.sum(seen)).first()
    train_tokens = train_tokens or 0
    cells = (words.where(seen > 0).mapInArrow(lambda b: _shared_counts(b, classes), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())  # bounded by the tables' sizes
    shared = docs.sparkSession.sparkContext.broadcast(shared_tables(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(), classes))
    tasks = max(1, -(-(all_words or 0) // WORDS_PER_TASK))
    # one row holds all words of a task, so that both passes over them need no shuffle
    dealt = stored(words.groupBy(F.pmod(F.xxhash64(F.substring("word", 1, HEAD_BYTES)), F.lit(tasks)).alias("task"))
                   .agg(F.collect_list(F.struct("word", "counts")).alias("words")).select("words"), "word-groups")

    def mixers(batches: Iterator[pa.RecordBatch], seen: bool) -> Iterator[tuple[pd.Series, np.ndarray, BitMixer]]:
        for batch in batches:
            for i in range(batch.num_rows):
                group = batch.column(0).slice(i, 1).flatten()
                counts = group.field("counts").flatten().to_numpy().reshape(-1, classes)
                names = pd.Series(group.field("word").to_pylist(), dtype=object)
                known = counts.any(axis=1) | (not seen)
                if known.any():
                    names, counts = names[known].reset_index(drop=True), counts[known]
                    yield names, counts, BitMixer(names, counts, shared.value)

    def learn_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, mixer in mixers(batches, True):
            weights, hits = train(mixer)
            del mixer  # its table must go before the next one is made
            # each gate's weights count by the evidence behind them
            weights[:, :-1] *= weights[:, -1:]
            every = np.concatenate([weights.ravel(), hits])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(every), dtype=np.int32)), pa.array(every)], ["cell", "x"])

    learned = dealt.mapInArrow(learn_weights, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    width = len(FIRST_WEIGHTS) + 1
    every = np.zeros(GATES * width + GATES * CORRECTIONS)
    every[learned["cell"]] = learned["x"]
    weights, hits = every[:GATES * width].reshape(GATES, width), every[GATES * width:]
    weights = weights[:, :-1] / np.maximum(weights[:, -1:], 1e-9)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, counts, mixer in mixers(batches, False):
            chances = log_probabilities(mixer, weights, hits).astype(np.float32)
            del mixer
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(names) + 1, dtype=np.int32) * classes), pa.array(chances.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(counts.sum(axis=1)), lists], ["_word", "c", "chances"])

    scored = dealt.mapInArrow(score_words, "_word binary, c long, chances array<float>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All answers to one part as one row."""
        for batch in batches:
            part, number, c = (batch.column(i).to_numpy() for i in range(3))
            chances = batch.column(3).flatten().to_numpy().reshape(-1, classes)
            order = np.lexsort((number, part))
            names, first = np.unique(part[order], return_index=True)
            pieces = [np.split(x[order], first[1:]) for x in (number, c, chances.astype("<f4"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array([np.ascontiguousarray(x).tobytes() for x in piece], pa.binary()) for piece in pieces)],
                ["_part", "number", "c", "chances"])

    answers = (parts.where("word is not null").select("part", "number", "word")
               .join(scored, F.col("word") == F.col("_word")).select("part", "number", "c", "chances")
               .mapInArrow(pack, "_part long, number binary, c binary, chances binary"))
    kinds = {r["kind"]: r["count"] for r in parts.where("learn").groupBy("kind").count().collect()}
    prior = np.log([(kinds.get(z, 0) + 0.5) / (sum(kinds.values()) + 0.5 * classes) for z in range(classes)])

    def add_up(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Each text's sums over its words."""
        number, c, chances = (np.frombuffer(b"".join(answers[name]), kind) for name, kind in (("number", "<i4"), ("c", "<i8"), ("chances", "<f4")))
        order = np.argsort(number)
        c, chances = c[order], chances.reshape(-1, classes)[order].astype(np.float64)
        base = np.log10((c + 1) / (train_tokens + vocabulary + 1))
        out = []
        for low, high, times in zip(rows["low"], rows["high"], rows["times"]):
            at = np.cumsum(np.frombuffer(low, "<u2") + (np.frombuffer(high, "<u2").astype(np.int64) << 16))
            n = np.frombuffer(times, "<i4")
            each = prior + n @ chances[at] + chances[-1]
            best = each.max()
            out.append((n.sum() + 1, n[c[at] > 0].sum() + (c[-1] > 0), n @ base[at] + base[-1],
                        (best + np.log(np.exp(each - best).sum())) / np.log(10)))
        tokens, known, base, score = zip(*out) if out else ((),) * 4
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_tokens": tokens, "n_known": known, "train_tokens": train_tokens, "base_score": base,
                             "score": score, "bits_per_byte": -np.array(score) * np.log2(10) / (rows["n_bytes"].to_numpy() + 1)})

    return (parts.where("word is null").select("part", "doc_id", "n_bytes", "low", "high", "times").groupBy("part").cogroup(answers.groupBy("_part"))
            .applyInPandas(add_up, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"))
