"""Profile queries on real tables against brute-force recomputation."""

from __future__ import annotations

import math

import pytest

from propensity import model_spec as ms
from propensity.plans import catalog


def _edges(values, integral):
    lo, hi = min(values), max(values)
    if lo == hi:
        return [lo, lo]
    if integral and hi - lo < 10:
        return [lo + i for i in range(int(hi - lo) + 1)]
    edges = [round(lo + i * (hi - lo) / 10, 2) for i in range(11)]
    edges[0] = math.floor(lo * 100) / 100
    edges[-1] = math.ceil(hi * 100) / 100
    return edges


def _counts(values, edges):
    k = len(edges) - 1
    out = [0] * k
    for v in values:
        for b in range(k):
            if edges[b] <= v and (v < edges[b + 1] or (b == k - 1 and v <= edges[b + 1])):
                out[b] += 1
                break
    return out


@pytest.fixture(scope="module")
def train_rows(spark, sf001):
    return [r.asDict() for r in catalog._split(spark, sf001).train.collect()]


def test_histograms_brute_force(spark, sf001, train_rows):
    got = {r["column_name"]: r for r in catalog.equal_width_histogram(spark, sf001).collect()}
    integral = {c for c in ms.CONTINUOUS_FEATURES if not c.endswith(("_bal", "_tran_amt"))}
    for c in ms.CONTINUOUS_FEATURES:
        values = [float(r[c]) for r in train_rows if r[c] is not None]
        edges = _edges(values, c in integral)
        assert got[c]["edges"] == pytest.approx(edges, abs=1e-9), c
        assert got[c]["counts"] == _counts(values, got[c]["edges"]), c
        assert sum(got[c]["counts"]) == len(values)


def test_training_profile_laws(spark, sf001, train_rows):
    rows = catalog.training_profile(spark, sf001).collect()
    assert len(rows) == 24
    n = len(train_rows)
    for r in rows:
        assert r["nulls"] + r["cnt"] == n, r["column_name"]
        if r["kind"] == "continuous":
            assert sum(r["counts"]) == r["cnt"] and r["frequency"] is None
        else:
            assert sum(r["frequency"].values()) == r["cnt"] and r["edges"] is None
    kinds = {r["column_name"]: (r["group_name"], r["kind"]) for r in rows}
    assert kinds[ms.TARGET] == ("predictors", "categorical")
    assert kinds["female_ind"] == ("features", "categorical")
    assert kinds["income_bins"] == ("features", "continuous")
