"""Model choice against counting every pair of customers."""

from __future__ import annotations

import pytest

from propensity.plans import catalog, champion


def _by_pairs(rows):
    """Area and greatest gap of ``(label, score)`` rows, pair by pair."""
    held, free = ([s for y, s in rows if y == label] for label in (1, 0))
    if not held or not free:
        return None, None
    auc = sum((a > b) + (a == b) / 2 for a in held for b in free) / len(held) / len(free)
    share = lambda scores, cut: sum(s > cut for s in scores) / len(scores)
    return auc, max(abs(share(held, c) - share(free, c)) for _, c in rows)


def test_quality_equals_counting_pairs(spark, tmp_path):
    # scores made up for the test: ties, one class only, and a model without rows
    scores = {("logistic", "b"): [(i * 7 % 5 % 2, float(i * 13 % 11)) for i in range(60)],
              ("imported", "a"): [(i * 7 % 5 % 2, float(i * 13 % 11) * 2 + 1) for i in range(60)],
              ("imported", "c"): [(i % 2, float(i % 3)) for i in range(30)],
              ("logistic", "one"): [(1, 0.5), (1, 0.7)]}
    rows = spark.createDataFrame([(*m, y, s) for m, pairs in scores.items() for y, s in pairs],
                                 "model_kind string, model_version string, cc_acct_ind int, s double")
    models = spark.createDataFrame([*scores, ("logistic", "none")], "model_kind string, model_version string")
    got = {(r.model_kind, r.model_version): r
           for r in champion.champion(champion.ranking_quality(rows, str(tmp_path / "r")), models).collect()}
    assert got.keys() == {*scores, ("logistic", "none")}
    for model, pairs in scores.items():
        auc, ks = _by_pairs(pairs)
        assert got[model].n == len(pairs)
        assert got[model].auc == (None if auc is None else pytest.approx(auc))
        if auc is not None:
            assert got[model].ks == pytest.approx(ks)
    assert got["logistic", "none"].n == 0 and got["logistic", "none"].auc is None
    best = max(r.auc for r in got.values() if r.auc is not None)
    assert [m for m, r in got.items() if r.chosen] == [min((m for m, r in got.items() if r.auc is not None and r.auc > best - 1e-9),
                                                            key=lambda m: m[1])]


def test_every_usable_model_is_listed(spark, sf0001):
    rows = catalog.choose_champion_model(spark, sf0001).collect()
    compared = {r.model_version: r.n for r in catalog.compare_imported_models(spark, sf0001).collect() if r.readable}
    assert {r.model_version: r.n for r in rows if r.model_kind == "imported"} == compared
    assert sum(r.chosen for r in rows) == 1
