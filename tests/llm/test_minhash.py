"""Near-duplicates by MinHash against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from propensity.llm import minhash


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(texts, percent=85):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return [(len(s), top(i), top(i) == i) for i, s in enumerate(sets)]


def made_up_texts():
    draw = random.Random(17)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "木"]
    texts = []
    for size, copies, changes in ((60, 40, 2), (300, 40, 12), (90, 12, 1), (500, 25, 20), (200, 30, 8), (40, 3, 0)):
        base = draw.choices(vocabulary, k=size)
        for _ in range(copies):
            # chains: each copy may start from the one before it
            words = list(base)
            for _ in range(draw.randint(0, changes)):
                words[draw.randrange(size)] = draw.choice(vocabulary)
            base = words if draw.random() < 0.3 else base
            texts.append(" ".join(words))
    texts += [" ".join(draw.choices(vocabulary, k=draw.randint(1, 80))) for _ in range(30)]
    texts += [None, "", " \t", "a b", "A  b", "a b c d", "ab", "x " * 30_000, "x " * 40_000, texts[0].upper(), texts[0]]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("part_rows", [1_024, 7])
def test_components_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(minhash, "PART_ROWS", part_rows)
    texts = made_up_texts()
    # the other columns carry names that the operator uses inside
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, node int").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(table).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_estimates_follow_the_similarity():
    draw = random.Random(2)
    words = [str(draw.random()).encode() for _ in range(3_000)]
    a, b = b" ".join(words[:2_000]), b" ".join(words[200:2_200])
    data = minhash.np.frombuffer(a + b, minhash.np.uint8)
    sets = minhash.shingle_sets(data, minhash.np.array([0, len(a), len(a + b)]), 5)
    _, low = minhash.sketches(sets)
    bits = low[0].view("u8") ^ low[1].view("u8")
    agree = minhash.MINIMA - int(minhash.np.bitwise_count((bits | bits >> minhash.np.uint64(1)) & minhash.np.uint64(minhash._EVERY_OTHER)).sum())
    true = len(set(sets[0]) & set(sets[1])) / len(set(sets[0]) | set(sets[1]))
    assert (agree / minhash.MINIMA - 0.25) / 0.75 == pytest.approx(true, abs=0.12)


def test_repeated_and_missing_ids(spark):
    long_text = " ".join(map(str, range(50)))
    rows = [(1, "a b c"), (1, "d e f"), (2, "d e f"), (None, "d e f"), (None, "alone"), (3, long_text), (None, long_text), (4, None), (4, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 1, False), (0, 3, False), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (4, 4, True)]


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
