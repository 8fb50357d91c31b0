"""Drift and lift reports against brute-force computations on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from propensity.plans import monitoring


def test_psi_brute_force(spark):
    rng = random.Random(4)
    train = [(float(rng.randint(0, 20)),) for _ in range(500)]
    batch = [(float(rng.randint(5, 30)),) for _ in range(300)] + [(None,)] * 3
    t = spark.createDataFrame(train, "x double")
    b = spark.createDataFrame(batch, "x double")
    row = monitoring.feature_drift(t, b, ["x"]).first()
    edges = [0.0 + 2.0 * i for i in range(11)]  # 10 equal-width bins over 0..20
    def shares(values):
        v = np.array([x for (x,) in values if x is not None])
        inner = [((v >= edges[i]) & ((v < edges[i + 1]) if i < 9 else (v <= edges[i + 1]))).sum()
                 for i in range(10)]
        cells = np.array([(v < 0).sum(), *inner, (v > 20).sum()], dtype=float)
        return cells / cells.sum()
    p, q = np.maximum(shares(train), 1e-4), np.maximum(shares(batch), 1e-4)
    assert row["psi"] == pytest.approx(float(((q - p) * np.log(q / p)).sum()), rel=1e-12)
    assert row["training_rows"] == 500 and row["batch_rows"] == 300 and row["shift"] == "major"


def test_identical_distributions_are_stable(spark):
    df = spark.createDataFrame([(float(i % 7),) for i in range(100)], "x double")
    row = monitoring.feature_drift(df, df, ["x"]).first()
    assert row["psi"] == 0.0 and row["shift"] == "stable"


def test_decile_lift_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1000):
        p = rng.random()
        rows.append((i, p, int(rng.random() < p) if i % 50 else None))
    df = spark.createDataFrame(rows, "cust_id long, Probability double, cc_acct_ind int")
    got = {r["decile"]: r for r in monitoring.decile_lift(df).collect()}
    probs = sorted(p for _, p, _ in rows)
    cuts = [probs[math.ceil(q / 10 * len(probs)) - 1] for q in range(1, 10)]
    overall = np.mean([y for _, _, y in rows if y is not None])
    for d in range(1, 11):
        members = [(p, y) for _, p, y in rows if 10 - sum(p > c for c in cuts) == d]
        labelled = [y for _, y in members if y is not None]
        assert got[d]["customers"] == len(members)
        assert got[d]["mean_probability"] == pytest.approx(np.mean([p for p, _ in members]))
        assert got[d]["uptake_rate"] == pytest.approx(np.mean(labelled))
        assert got[d]["lift"] == pytest.approx(np.mean(labelled) / overall)
    assert sum(r["customers"] for r in got.values()) == 1000
