"""Language identification of mixed texts.

The script of a word narrows the languages it can be in; letter trigrams score
it in each of them.  A Viterbi pass over a text's words, which charges every
switch between languages, then labels spans of one language each.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points at which a range of letters of one script (or closely mixed
#: scripts) begins: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic
#: scripts by block, Thai, Lao, Tibetan, Myanmar, Georgian, Hangul, other,
#: Latin additions, Greek additions, other, kana, Han and Hangul syllables.
SCRIPT_STARTS = [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80,
                 0xD00, 0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000,
                 0x3040, 0x3400, 0xAC00, 0xD800]
#: Scripts that continue an earlier range, by their place in the list above.
SAME_SCRIPT = {23: 0, 24: 1, 28: 21}
TRIGRAM_BITS = 16
#: Set in the table of letters for a combining mark, such as a vowel sign.
MARK = np.uint32(1 << 31)
BLOCK_CHARS = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages with the log-probability of each hashed trigram, and
    the languages that each script can belong to."""

    languages: list[str]
    trigrams: np.ndarray  # (2 ** TRIGRAM_BITS, languages)
    scripts: np.ndarray  # (scripts, languages), boolean


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case form of each letter, ``MARK`` and the code of each combining
    mark, and 0 for all else, by code point."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
        elif unicodedata.category(char).startswith("M"):
            table[code] = MARK | np.uint32(code)
    return table


def _joined(letters: np.ndarray) -> np.ndarray:
    """Marks count as letters of the word that they follow; others go."""
    marks = np.flatnonzero(letters >= MARK)
    if len(marks):
        head = np.diff(marks, prepend=-2) > 1
        follows = (letters[marks[head] - 1] > 0) & (marks[head] > 0)
        letters[marks] = np.where(follows[np.cumsum(head) - 1], letters[marks] ^ MARK, 0)
    return letters


def _blocks(texts: list[str | None], table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Letters of texts in blocks: ``(first text, letters, offsets)``; a
    non-letter follows each text."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") < BLOCK_CHARS):
            size += len(texts[last] or "") + 1
            last += 1
        part = [t or "" for t in texts[first:last]]
        codes = np.frombuffer("\n".join([*part, ""]).encode("utf-32-le", "replace"), dtype="<u4")
        yield first, _joined(table[codes]), np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        first = last


def _trigrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the letters, and the bucket of each one's trigram (the
    letter with its neighbours; none beyond the word)."""
    at = np.flatnonzero(letters)
    before = np.where(at > 0, letters[at - 1], 0).astype(np.uint32)
    mixed = before * np.uint32(0x9E3779B1) ^ letters[at] * np.uint32(0x85EBCA77) ^ letters[at + 1] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return at, (mixed >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int64)


def _script(letters: np.ndarray) -> np.ndarray:
    found = np.searchsorted(SCRIPT_STARTS, letters, side="right") - 1
    same = np.arange(len(SCRIPT_STARTS))
    for later, earlier in SAME_SCRIPT.items():
        same[later] = earlier
    return same[found]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a language; the model's size depends on the
    count of languages alone."""
    table = docs.sparkSession.sparkContext.broadcast(_letters())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, letters, offsets in _blocks(batch.column(0).to_pylist(), table.value):
                at, bucket = _trigrams(letters)
                owner = np.searchsorted(offsets, at, side="right") - 1 + first
                names, code = np.unique(langs[first:first + len(offsets) - 1].astype(str), return_inverse=True)
                kind, script = code[owner - first], _script(letters[at])
                width = (1 << TRIGRAM_BITS) + len(SCRIPT_STARTS)
                cells = np.bincount(kind * width + bucket, minlength=len(names) * width)
                cells += np.bincount(kind * width + (1 << TRIGRAM_BITS) + script, minlength=len(names) * width)
                for name, line in zip(names, cells.reshape(len(names), width)):
                    totals[name] = totals.get(name, 0) + line
        for name, line in totals.items():
            used = np.flatnonzero(line)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(line[used], pa.int64())], ["lang", "cell", "n"])

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
    cells = (known.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
             .toPandas())  # at most 65,566 cells for each language
    languages = sorted(cells["lang"].unique())
    counts = np.zeros(((1 << TRIGRAM_BITS) + len(SCRIPT_STARTS), len(languages)))
    counts[cells["cell"], np.searchsorted(languages, cells["lang"])] = cells["n"]
    trigrams, scripts = counts[:1 << TRIGRAM_BITS], counts[1 << TRIGRAM_BITS:]
    trigrams = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * len(trigrams)))
    return LanguageModel(languages, trigrams.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def _viterbi(scores: np.ndarray, words: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word.  ``scores``: a line per word, the texts
    end to end; ``words``: each text's count.  All texts advance together."""
    order = np.argsort(-words, kind="stable")
    start = (np.cumsum(words) - words)[order]
    steps = int(words.max(initial=0))
    active = len(words) - np.searchsorted(np.sort(words), np.arange(steps), side="right")
    came = np.empty(len(scores), dtype=np.int16)
    stays = np.empty(scores.shape, dtype=bool)
    value = np.zeros((len(words), scores.shape[1]), dtype=np.float32)
    for t in range(steps):
        rows = start[:active[t]] + t
        v = value[:active[t]]
        top = v.max(axis=1)
        came[rows] = v.argmax(axis=1)
        switch = (top - penalty)[:, None]
        stays[rows] = v >= switch
        # kept relative to the best, so that long texts lose no precision
        np.maximum(v, switch, out=v)
        v += scores[rows] - top[:, None]
    state = value.argmax(axis=1)
    path = np.empty(len(scores), dtype=np.int16)
    for t in range(steps - 1, -1, -1):
        rows, s = start[:active[t]] + t, state[:active[t]]
        path[rows] = s
        state[:active[t]] = np.where(stays[rows, s], s, came[rows])
    return path


SPANS = "array<struct<lang: string, start: int, end: int>>"


def identify(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Label the languages of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (the language of
    most letters), ``score`` (its share of the letters, 0 to 1) and ``spans``
    (language, first character and the one past the last; white space and
    signs between two words belong to no span's end).  Texts that are null or
    without a letter get ``und``, score 0 and no spans, as does every text
    when no language was learned.  Ties go to the language first in
    alphabetical order.  Columns other than the two named ones play no part.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = np.array([*model.languages, "und"], dtype=object)
    kinds = len(model.languages)
    allowed = np.where(model.scripts.any(axis=1, keepdims=True), model.scripts, True) if kinds else None
    shared = docs.sparkSession.sparkContext.broadcast((model.trigrams, allowed, _letters()))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, allowed, table = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, letters, offsets in _blocks(texts, table):
                n = len(offsets) - 1
                ids = batch.column(0).slice(first, n)
                at, bucket = _trigrams(letters)
                best, score = np.full(n, kinds), np.zeros(n)
                lang, begin, end, owner = (np.zeros(0, np.int64) for _ in range(4))
                if len(at) and kinds:
                    heads = np.flatnonzero(np.diff(at, prepend=-2) > 1)
                    begin, end = at[heads], at[np.append(heads[1:], len(at)) - 1] + 1
                    owner = np.searchsorted(offsets, begin, side="right") - 1
                    words = np.add.reduceat(trigrams[bucket], heads, axis=0)
                    words[~allowed[_script(letters[begin])]] -= 100
                    lang = _viterbi(words, np.bincount(owner, minlength=n), switch_penalty).astype(np.int64)
                    share = np.bincount(owner * kinds + lang, weights=end - begin, minlength=n * kinds).reshape(n, kinds)
                    some = share.sum(axis=1) > 0
                    best[some] = share[some].argmax(axis=1)
                    score[some] = share[some].max(axis=1) / share[some].sum(axis=1)
                    head = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
                    end = end[np.append(head[1:], len(lang)) - 1] if len(head) else end
                    lang, begin, owner = lang[head], begin[head], owner[head]
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[lang], pa.string()), pa.array(begin - offsets[owner], pa.int32()),
                     pa.array(end - offsets[owner], pa.int32())], ["lang", "start", "end"])
                borders = np.searchsorted(owner, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(names[best], pa.string()), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(borders, pa.int32()), spans)],
                    ["doc_id", "lang_pred", "score", "spans"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(label, f"doc_id {id_type}, lang_pred string, score double, spans {SPANS}")


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row's id puts it in the fold that no model learns from."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == fold
