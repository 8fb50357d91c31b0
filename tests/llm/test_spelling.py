"""Spelling variants against a plain version, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from propensity.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}
    root = {}
    for w in words:
        last = w
        while form[last]:
            last = form[last]
        root[w] = last
    return {w: (form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts():
    draw = random.Random(11)
    words = ["".join(draw.choices("abü", k=draw.randint(4, 8))) for _ in range(260)]
    words += ["river", "rivers", "rver", "rivver", "RIVER", "Éclair", "éclair", "÷÷÷÷÷", "y" * 3000, "y" * 3001, "z" * 40]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    return [*texts, *["river rivver-" * 30 + "rivve " * 3] * 2, "y" * 3000 + " " + "y" * 3001, None, "", "12 !", *["y" * 3000 + "1" + "y" * 3001] * 3]


def found(table, **options):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.variants(table, **options).collect()}


def test_variants_match_the_plain_version(spark, monkeypatch):
    texts = made_up_texts()
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    expected = plain(texts)
    assert found(table) == expected and sum(v[0] is not None for v in expected.values()) > 20
    monkeypatch.setattr(spelling, "PIECE", 50)
    monkeypatch.setattr(spelling, "SETS_AT_ONCE", 7)
    monkeypatch.setattr(spelling, "ROWS_PER_TASK", 100)
    assert found(table) == expected


@pytest.mark.parametrize("part_words", [16_384, 9])
def test_crowded_halves_lose_no_near_word(spark, part_words):
    draw = random.Random(3)
    words = {"same" + "".join(draw.choices("abcd", k=4)): draw.randint(3, 9) for _ in range(150)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r["word"]: (r["n_near"], r["form"]) for r in spelling.near_words(table, part_words=part_words).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    assert got == {w: (len(v), min(v, key=lambda x: (-words[x], x))) for w, v in near.items() if v}


def test_no_words_give_no_rows(spark):
    table = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.variants(table).count() == 0 and spelling.variants(table.where("text = 'x'")).count() == 0
