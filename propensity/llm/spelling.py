"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words one edit apart agree in their first half or in their last half, so each
word is compared only with those that share a half with it.  A task holds a
bit-sliced index of its words: for every position and letter, a bitset of the
words with that letter there.  A word's letters then narrow 64 words at a
time, in four sets: no error so far, one letter replaced, one more, one fewer
(the last two read the index one position further or less far).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import stored

#: Letters of words, after lower-casing A-Z.
LETTERS = "a-zÀ-ÿ"
#: Characters searched for words at a time.
PIECE = 1 << 20
#: Rows of words that a task compares at a time.
ROWS_PER_TASK = 50_000
#: Bitsets of 64 words that are narrowed at a time.
SETS_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with
    only A-Z lower-cased.  Shorter and rarer ones are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, other, found, read = re.compile(f"[{LETTERS}]{{{min_length},}}"), re.compile(f"[^{LETTERS}]"), Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                text = (value.as_py() or b"").lower().decode("utf-8", "replace")
                start = 0
                while start < len(text):
                    border = other.search(text, start + PIECE)
                    end = border.start() if border else len(text)
                    found.update(run.findall(text, start, end))
                    read, start = read + end - start, end
                    if read > 16 * PIECE:
                        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                        found, read = Counter(), 0
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _bits(values: np.ndarray) -> np.ndarray:
    """The bitset with one bit set, by the place of a word among all."""
    return np.uint64(1) << (values & 63).astype(np.uint64)


class SlicedIndex:
    """Bitsets of words by position and letter, and by length.

    ``words`` are padded with 0 to one width; word i is bit i % 64 of set
    i // 64.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        at = np.arange(len(words))
        self.letters = np.unique(words)
        self.sets = np.zeros((words.shape[1] + 1, len(words) // 64 + 1, len(self.letters)), np.uint64)
        letter = np.searchsorted(self.letters, words)
        for place in range(words.shape[1]):
            np.bitwise_or.at(self.sets[place], (at >> 6, letter[:, place]), _bits(at))
        self.lengths = {int(n): np.zeros(len(words) // 64 + 1, np.uint64) for n in np.unique(lengths)}
        for n, line in self.lengths.items():
            same = at[lengths == n]
            np.bitwise_or.at(line, same >> 6, _bits(same))

    def near(self, asked: np.ndarray, sets: np.ndarray, start: np.ndarray, lengths: list[int], half: int,
             same_half: np.ndarray) -> np.ndarray:
        """For each asked word (one line of letters) and set number, the words
        of the set within exactly one edit, among those in ``start`` and of
        the given lengths.

        Where ``same_half`` holds, only words with the same first ``half``
        letters count; elsewhere, only those with other ones.
        """
        length = asked.shape[1]
        letter = np.searchsorted(self.letters, asked)
        exact, none = start.copy(), np.zeros(len(sets), np.uint64)
        replaced, longer, shorter, kept = none, none, none, start
        for i in range(length):
            here, after = self.sets[i][sets, letter[:, i]], self.sets[i + 1][sets, letter[:, i]]
            before = self.sets[i - 1][sets, letter[:, i]] if i else none
            longer = (longer | exact) & after
            shorter = (shorter & before) | exact
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
            if i == half - 1:
                kept = np.where(same_half, exact, ~exact)
        size = lambda n: self.lengths[n][sets] if n in lengths and n in self.lengths else none
        return ((replaced & size(length)) | ((longer | exact) & size(length + 1)) | (shorter & size(length - 1))) & kept


def _near_words(rows: pd.DataFrame, half: int, shorter_length: int) -> Iterator[pd.DataFrame]:
    """Near words among rows whose shorter word has ``shorter_length`` letters.
    Equal groups of ``key, i, j`` are compared, words of part j with those of part i."""
    rows = rows.sort_values(["key", "i", "j", "n", "word"], ascending=[True, True, True, False, True], ignore_index=True)
    lengths = rows["word"].str.len().to_numpy()
    width = shorter_length + 1
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in rows["word"]).encode("latin-1"), np.uint8).reshape(-1, width)
    index = SlicedIndex(letters, lengths)
    heads = (rows[["key", "i", "j"]] != rows[["key", "i", "j"]].shift()).any(axis=1).to_numpy()
    group = np.cumsum(heads) - 1
    first = np.flatnonzero(heads)
    last = np.append(first[1:], len(rows)) - 1
    known, asking = (rows["own"] == rows["i"]).to_numpy(), (rows["own"] == rows["j"]).to_numpy()
    allowed = np.zeros(len(rows) // 64 + 1, np.uint64)
    np.bitwise_or.at(allowed, np.flatnonzero(known) >> 6, _bits(np.flatnonzero(known)))
    word, count, prefix = rows["word"].to_numpy(), rows["n"].to_numpy(), (rows["side"] == 0).to_numpy()
    for length in (shorter_length, width):
        # two of the longer words are compared where words of their length are the shorter ones
        targets = [shorter_length, width] if length == shorter_length else [shorter_length]
        query = np.flatnonzero(asking & (lengths == length) & (last[group] > first[group]))
        spans = (last[group[query]] >> 6) - (first[group[query]] >> 6) + 1
        piece = np.cumsum(spans) // SETS_AT_ONCE
        for number in np.unique(piece):
            some, span = query[piece == number], spans[piece == number]
            owner = np.repeat(some, span)
            begin = np.cumsum(span) - span
            sets = (first[group[owner]] >> 6) + np.arange(len(owner)) - np.repeat(begin, span)
            low = np.maximum(first[group[owner]] - sets * 64, 0).astype(np.uint64)
            high = np.minimum(last[group[owner]] - sets * 64, 63).astype(np.uint64)
            inside = (~np.uint64(0) << low) & (~np.uint64(0) >> (np.uint64(63) - high))
            near = index.near(letters[owner, :length], sets, inside & allowed[sets], targets, half, prefix[owner])
            hit = np.flatnonzero(near)
            if not len(hit):
                continue
            asked, at = np.unique(owner[hit], return_index=True)
            total = np.add.reduceat(np.bitwise_count(near[hit]).astype(np.int64), at)
            # words of a group are sorted by preference, so the lowest bit is the best
            lowest = near[hit[at]]
            best = sets[hit[at]] * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
            yield pd.DataFrame({"word": word[asked], "n_near": total, "form": word[best], "form_n": count[best]})


def near_words(words: DataFrame, min_length: int = 5, part_words: int = 16_384) -> DataFrame:
    """``word``, its count of words one edit away (``n_near``), and the most
    frequent of those (``form``, ``form_n``; ties: the first by code points).

    ``words`` has distinct ``word`` of at least ``min_length`` letters, and
    ``n``.  Words without a near one are left out.  More than ``part_words``
    words with the same half are compared part by part.
    """
    size = F.char_length("word")
    places = F.array(*(F.struct((size - less).alias("shorter"), F.lit(side).alias("side")) for less in (0, 1) for side in (0, 1)))
    keyed = (words.select("word", "n", F.explode(places).alias("p")).where(F.col("p.shorter") >= min_length)
             .select("word", "n", "p.*").withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
             .withColumn("key", F.when(F.col("side") == 0, F.xxhash64("shorter", "side", F.left("word", "half")))
                         .otherwise(F.xxhash64("shorter", "side", F.right("word", "half")))))
    keyed = stored(keyed, "halves")
    total = keyed.count()
    crowded = (keyed.groupBy(F.col("key").alias("_key")).count().where(F.col("count") > part_words)
               .select("_key", F.ceil(F.col("count") / part_words).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.concat(F.transform(others, lambda j: F.struct(F.col("own").alias("i"), j.alias("j"))),
                     F.transform(F.filter(others, lambda i: i != F.col("own")), lambda i: F.struct(i.alias("i"), F.col("own").alias("j"))))
    tasks = max(1, -(-total // ROWS_PER_TASK))
    dealt = (keyed.join(crowded, F.col("key") == F.col("_key"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("pair", F.explode(pairs))
             .select("word", "n", "shorter", "half", "side", "key", "own", "pair.*")
             .withColumn("task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})]
        for shorter, some in rows.groupby("shorter"):
            found += _near_words(some, int(some["half"].iloc[0]), int(shorter))
        return pd.concat(found[1:] or found)

    near = dealt.repartition(tasks, "task").groupBy("task").applyInPandas(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias("best")
    return (near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to its form, and so on; returns ``word`` and
    the last one, ``root``.  Each pass doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        links = stored(links.join(onward, F.col("root") == F.col("_word"), "left")
                       .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0, text_col: str = "text") -> DataFrame:
    """Group the words of all texts under their likely spelling.

    Words are counted by :func:`word_counts`.  Two are near if they differ by
    one letter inserted, deleted or replaced.  A word's ``form`` is its most
    frequent near word (ties: the first by code points), if that occurs at
    least ``ratio`` times as often; ``root`` is the form reached by following
    forms to the last, or the word itself.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``, one row per word.  Null and empty texts have no
    words; without words there are no rows.  Other columns play no part.
    """
    words = stored(word_counts(docs, min_length, min_count, text_col), "words")
    near = near_words(words, min_length).withColumnRenamed("word", "_word")
    fits = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(near, F.col("word") == F.col("_word"), "left")
                    .select("word", F.when(fits, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            F.when(fits, F.col("form_n")).alias("form_n")), "variants")
    roots = last_forms(judged.where("form is not null")).withColumnRenamed("word", "_word")
    return (judged.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
