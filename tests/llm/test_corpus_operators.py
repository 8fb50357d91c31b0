"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from propensity.llm import exact_dedup, language, mixing, packing, repeats, scoring, sharding, simhash, url_lists, vector_search

random.seed(5)
VOCABULARY = ["river", "Stone", "cloud", "ist", "über", "und", "the", "of", "a", "木"]
WORDS = [" ".join(random.choices(VOCABULARY, k=n)) for n in (3, 40, 90, 200, 500)]
TEXTS = [*WORDS, WORDS[1].upper(), WORDS[1], WORDS[2] + " " + WORDS[1], None, "", "  \t\n", "a", "a" * 900, WORDS[3][:300] + " x " + WORDS[4],
         "\x85 b c", WORDS[2], "ÄÖ " * 150]


@pytest.fixture(scope="module")
def docs(spark):
    # extra columns carry names that operators use inside
    rows = [(i, t, "en" if i % 2 else None, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, count int").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def raw(text):
    return (text or "").encode()


def test_gap_code_round_trip():
    for values in ([0], [5], [0, 1, 2, 1 << 40], sorted(random.sample(range(1 << 30), 500))):
        values = np.array(values, dtype=np.uint64)
        assert (exact_dedup.decode_gaps(exact_dedup.encode_gaps(values)) == values).all()


def test_exact_duplicates(docs):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(raw(t).lower(), []).append(i)
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert len(got) == len(TEXTS)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text).hexdigest()


def test_repeats_match_brute_force(docs):
    length, texts = 200, [raw(t) for t in TEXTS]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    got = by_id(repeats.remove_repeats(docs, length))
    for i, t in enumerate(texts):
        gone = np.zeros(len(t), dtype=bool)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j:j + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(t), int(gone.sum()), spans, kept)


def test_crowded_cuts_give_the_same_repeats(docs, monkeypatch):
    expected = {i: r["n_removed"] for i, r in by_id(repeats.remove_repeats(docs)).items()}
    monkeypatch.setattr(repeats, "CROWDED_CUT", 1)
    assert {i: r["n_removed"] for i, r in by_id(repeats.remove_repeats(docs)).items()} == expected


def plain_fingerprint(text):
    words = raw(text).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = [plain_fingerprint(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    got = by_id(simhash.near_duplicates(docs))
    assert [(got[i]["fingerprint"], got[i]["component_id"]) for i in range(len(TEXTS))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]


@pytest.mark.parametrize("crowded", [256, 0])
def test_linked_fingerprints_lose_no_pair(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_KEY", crowded)
    base = random.getrandbits(62)
    values = list({base, base ^ 1, base ^ 3, base ^ (1 << 40), base ^ (1 << 40) ^ 4, base ^ 7 << 50, 0, 1, 3 << 31, *(random.getrandbits(62) for _ in range(20))})
    pairs = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), 2).collect()
    expected = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    assert {frozenset((r["a"], r["b"])) for r in pairs} == expected


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shuffle_into_shards(docs, shards=4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(TEXTS) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(raw(TEXTS[r["doc_id"]])) + 8, zlib.crc32(raw(TEXTS[r["doc_id"]])))


def test_large_tables_are_dealt_by_the_exact_law():
    draw, good, bad = np.random.default_rng(8), 500_000_000, 1_500_000_000
    got = np.bincount([sharding._hypergeometric(draw, good, bad, 3) for _ in range(20_000)], minlength=4) / 20_000
    assert got == pytest.approx([math.comb(3, n) * 0.25 ** n * 0.75 ** (3 - n) for n in range(4)], abs=0.015)
    many = [sharding._hypergeometric(draw, good, bad, 200_000) for _ in range(4_000)]
    assert np.mean(many) == pytest.approx(50_000, abs=15) and np.std(many) == pytest.approx(193.6, rel=0.06)
    assert sharding._hypergeometric(draw, good, bad, good + bad) == good


def test_buckets_pad_least():
    lengths = sorted(random.choices(range(1, 40), k=60))
    values, rows = np.unique(lengths, return_counts=True)
    borders = packing.bucket_borders(values, rows, 3)
    padding = lambda tops: sum(min(t for t in tops if t >= n) - n for n in lengths)
    best = min(padding((a, b, max(lengths))) for a in values for b in values)
    assert padding(borders) == best and len(borders) <= 3


@pytest.mark.parametrize("buckets", [1, 2, 5, 16])
def test_borders_among_long_texts_are_exact(buckets):
    draw = np.random.default_rng(buckets)
    for n in (1, 2, 3, 40, 300):
        values = np.unique((draw.pareto(1, n) * 2_000).astype(np.int64))
        rows = draw.integers(1, 50, len(values))
        count, total = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(rows * values))
        cost = lambda i, j: values[j - 1] * (count[j] - count[i]) - (total[j] - total[i])  # lengths i to j - 1 in one bucket
        least = [0] + [float("inf")] * len(values)
        for _ in range(buckets):
            least = [0] + [min(least[i] + cost(i, j) for i in range(j)) for j in range(1, len(values) + 1)]
        borders = packing.bucket_borders(values, rows, buckets)
        cuts = [0, *(np.searchsorted(values, borders) + 1)]
        assert len(borders) <= buckets and borders[-1] == values[-1]
        assert sum(cost(i, j) for i, j in zip(cuts, cuts[1:])) == least[-1]


def test_batches_keep_their_budget(docs):
    rows = packing.pack_into_batches(docs, buckets=3, token_budget=150).collect()
    assert len(rows) == len(TEXTS) and all(r["n_tokens"] <= r["padded_tokens"] for r in rows)
    for size in Counter((r["bucket"], r["batch"], r["padded_tokens"]) for r in rows).items():
        assert size[1] == 1 or size[0][2] * size[1] <= 150


def test_language_spans(spark):
    known = [(i, "the house and the garden " * 5, "en") if i % 2 else (i, "der Hund und die Katze " * 5, "de") for i in range(20)]
    model = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the garden and the house der Hund und die Katze der Hund"), (2, None), (3, "12 !"), (4, "木")], "doc_id long, text string")
    got = by_id(language.identify(asked, model, switch_penalty=4.0))
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "de"] and got[1]["lang_pred"] == "de" and 0.5 < got[1]["score"] < 1
    assert (got[2]["lang_pred"], got[3]["lang_pred"], got[2]["score"]) == ("und", "und", 0.0)
    assert got[4]["lang_pred"] in ("de", "en")


def test_combining_marks_continue_a_word(spark):
    known = [(i, "यह हिन्दी की किताब है " * 5, "hi") if i % 2 else (i, "der Hund und die Katze " * 5, "de") for i in range(20)]
    model = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "हिन्दी"), (2, "\u0301 \ufe0f\u0301 1\ufe0f"), (3, "\u093f हि")], "doc_id long, text string")
    got = by_id(language.identify(asked, model))
    assert got[1]["lang_pred"] == "hi" and [tuple(s) for s in got[1]["spans"]] == [("hi", 0, 6)]
    assert got[2]["lang_pred"] == "und" and [tuple(s) for s in got[3]["spans"]] == [("hi", 2, 4)]
    assert len(np.flatnonzero(next(language._blocks(["हिन्दी"], language._letters()))[1])) == 6


def test_scores(docs):
    learn = F.col("doc_id") % 4 != 0
    got = by_id(scoring.score_texts(docs, learn))
    tokens = [[*raw(t).lower().split(), scoring.END] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_long_words_keep_their_whole_score(docs):
    got = by_id(scoring.score_texts(docs, F.lit(False)))
    # with nothing learned, every bit counts one; the word and the text's end each close with one more byte
    i = TEXTS.index("a" * 900)
    assert got[i]["score"] == pytest.approx(-8 * (901 + 2) * math.log10(2))


def test_mixing_meets_its_targets(spark):
    rows = [(i, ("good " if i % 4 else "bad ") * 9 + VOCABULARY[i % 9], "g" if i % 4 else "b") for i in range(80)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs, docs.select("doc_id", "domain"), ["g", "b"])
    rates = mixing.mix(docs, model, {"g": 0.9, "b": 0.1}).collect()
    for d, share in enumerate((0.9, 0.1)):
        got = sum(r["rate"] * r["n_tokens"] * r["membership"][d] for r in rates) / sum(r["n_tokens"] for r in rates)
        assert got == pytest.approx(share, abs=0.002)
    assert len(rates) == 81 and min(r["rate"] for r in rates) >= 0


def test_mixing_holds_rare_domains_to_their_own_targets(spark):
    rows = [(i, "good " * 9 if i % 50 else "bad " * 9, "g" if i % 50 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs, docs.select("doc_id", "domain"), ["g", "b"])
    # the corpus has 2 % of the rare domain: that is within 2 % of all tokens, but twice the target
    rates = mixing.mix(docs, model, {"g": 0.99, "b": 0.01}, tolerance=0.02).collect()
    assert sum(r["rate"] * r["n_tokens"] * r["membership"][1] for r in rates) / 3600 == pytest.approx(0.01, rel=0.02)
    with pytest.warns(UserWarning, match="missed their targets"):
        mixing.mix(docs, model, {"g": 0.99, "b": 0.01}, max_steps=0)


def test_mixing_tells_single_words_apart(spark):
    # two words that the low 15 bits of their buckets do not tell apart
    bucket = lambda word: int(next(mixing._buckets(pa.array([word])))[2].min())
    seen = {}
    for word in (f"w{i}" for i in range(5_000)):
        other = seen.setdefault(bucket(word) % (1 << 15), word)
        if bucket(other) != bucket(word):
            break
    docs = spark.createDataFrame([(i, (word, other)[i % 2], "gb"[i % 2]) for i in range(40)], "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs, docs.select("doc_id", "domain"), ["g", "b"])
    assert all(r["membership"][r["doc_id"] % 2] > 0.9 for r in mixing.mix(docs, model, {"g": 0.5, "b": 0.5}).collect())


def test_domain_weights_reach_the_optimum():
    draw = np.random.default_rng(1)
    features = [np.append(np.unique(draw.integers(0, 12, 4)), mixing.BUCKETS) for _ in range(300)]
    domain = np.array([int(f[0] > 2) if draw.random() < 0.8 else 2 for f in features])
    w = mixing.fit_weights(features, domain, 3, penalty=0.01, max_steps=500)
    # at the optimum, the mean miss of each feature balances its penalty
    p = mixing._softmax(np.stack([w[f].sum(axis=0) for f in features])) - np.eye(3)[domain]
    for bucket in [*range(12), mixing.BUCKETS]:
        slope = sum(m for f, m in zip(features, p) if bucket in f) / 300 + (0.01 * w[bucket] if bucket < 12 else 0)
        assert np.abs(slope).max() < 1e-3


def test_copies_of_a_document_end_up_apart(spark):
    rows = spark.createDataFrame([(i % 150, "w " * 20) for i in range(600)], "doc_id long, text string")
    got = sorted(packing.pack_into_batches(rows, token_budget=200).collect(), key=lambda r: (r["bucket"], r["batch"], r["slot"]))
    assert len(got) == 600 and sum(a["doc_id"] == b["doc_id"] for a, b in zip(got, got[1:])) < 30


def test_url_lists_follow_their_dates(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([("ads", "*.shop.example", day(5), True), ("ads", "*.shop.example", day(10), False),
                                     ("old", "news.example/a", day(1), True), ("old", None, day(1), True)],
                                    "list_name string, entry string, listed_at timestamp, active boolean")
    asked = [("http://www.Shop.example:80/x?y", 4, []), ("http://www.shop.example/", 5, ["ads"]), ("https://shop.example./z#f", 9, ["ads"]),
             ("http://shop.example", 10, []), ("http://news.example/a/b", 7, ["old"]), ("http://news.example/ab", 7, []),
             ("http://myshop.example", 7, []), (None, 7, []), ("no address", 7, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(asked)], "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r for r in url_lists.filter_captures(captures, entries).collect()}
    assert [got[i]["lists"] for i in range(len(asked))] == [lists for _, _, lists in asked]
    assert all(r["allowed"] == (not r["lists"]) for r in got.values())


def test_vector_search_recall(spark):
    points = np.random.default_rng(3).normal(size=(900, 12)) * np.linspace(0.5, 2, 900)[:, None]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10, shard_rows=400)
    hits, rows = 0, found.collect()
    for q in range(0, 900, 20):
        score = points @ points[q]
        score[q] = -np.inf
        own = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert len(own) == 10 and all(r["score"] == pytest.approx(score[r["vec_id"]]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 450


def test_vector_search_finds_copies(spark):
    draw = np.random.default_rng(4)
    # 20 groups of 15 copies among vectors that stand alone
    points = np.concatenate([np.repeat(draw.integers(-9, 10, (20, 8)), 15, axis=0), draw.integers(-4, 5, (300, 8))]).astype(float)
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    rows = vector_search.nearest(table, F.col("vec_id") % 15 == 0, k=10, shard_rows=400).collect()
    hits = 0
    for q in range(0, 600, 15):
        score = points @ points[q]
        score[q] = -np.inf
        hits += len({r["vec_id"] for r in rows if r["query_id"] == q} & set(np.lexsort((np.arange(600), -score))[:10].tolist()))
    assert len(rows) == 400 and hits >= 0.98 * 400


def test_vector_search_takes_queries_in_blocks(spark):
    points = np.random.default_rng(6).normal(size=(300, 8))
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    search = lambda **sizes: vector_search.nearest(table, F.lit(True), k=5, shard_rows=150, **sizes)
    expected = {tuple(r) for r in search().collect()}
    assert len(expected) == 1500 and {tuple(r) for r in search(query_rows=50).collect()} == expected


def test_empty_tables_give_no_rows(docs):
    none = docs.where("doc_id < 0")
    model = language.fit(none)
    for result in (exact_dedup.exact_duplicates(none), repeats.remove_repeats(none), simhash.near_duplicates(none),
                   sharding.shuffle_into_shards(none), packing.pack_into_batches(none), language.identify(none, model),
                   scoring.score_texts(none, F.lit(True)),
                   mixing.mix(none, mixing.fit_domains(none, none.withColumn("domain", F.lit("a")), ["a", "b"]), {"a": 1, "b": 1})):
        assert result.count() == 0
