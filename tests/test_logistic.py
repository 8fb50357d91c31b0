"""Logistic regression, scoring and diagnostics against closed forms and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from propensity.model_spec import INTERCEPT
from propensity.operators import diagnostics, logistic, metrics


def test_one_binary_feature_has_log_odds_solution(spark):
    # x = 0: 1 positive of 4; x = 1: 3 positives of 4
    rows = [(0, 1), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1), (1, 0)]
    df = spark.createDataFrame(rows, "x int, y int")
    fit = logistic.fit(df, ["x"], "y")
    coefs = fit.coefficients
    assert coefs[INTERCEPT] == pytest.approx(-math.log(3), abs=1e-7)
    assert coefs["x"] == pytest.approx(2 * math.log(3), abs=1e-7)
    assert fit.coefficient_rows[0][0] == INTERCEPT
    # standard error of a log odds ratio: sqrt(1/a + 1/b + 1/c + 1/d)
    se = dict((r[0], r[2]) for r in fit.coefficient_rows)["x"]
    assert se == pytest.approx(math.sqrt(1 / 1 + 1 / 3 + 1 / 3 + 1 / 1), rel=1e-6)
    rep = fit.report
    assert rep["n_rows"] == 8 and rep["df"] == 1 and rep["converged"]
    ll = 2 * (math.log(0.25) + 3 * math.log(0.75))
    assert rep["log_likelihood"] == pytest.approx(ll, rel=1e-7)
    assert rep["null_log_likelihood"] == pytest.approx(8 * math.log(0.5), rel=1e-12)
    assert rep["aic"] == pytest.approx(4 - 2 * ll, rel=1e-7)


def test_fit_matches_newton_iterations(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    beta = np.array([0.3, -1.0, 0.5, 2.0])
    p = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    y = (rng.uniform(size=400) < p).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, y int")
    fit = logistic.fit(df, ["a", "b", "c"], "y").coefficients
    design = np.column_stack([np.ones(400), x])
    b = np.zeros(4)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-design @ b))
        w = mu * (1 - mu)
        b = b + np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (y - mu))
    got = np.array([fit[INTERCEPT], fit["a"], fit["b"], fit["c"]])
    assert np.allclose(got, b, rtol=1e-6, atol=1e-8)


def test_scoring_drops_rows_with_null_terms(spark):
    coefs = {INTERCEPT: -math.log(3), "x": 2 * math.log(3)}
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id int, x int")
    rows = {r["id"]: r for r in logistic.score(df, coefs, ["id"], "p", "c").collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["p"] == pytest.approx(0.25) and rows[1]["c"] == 0
    assert rows[2]["p"] == pytest.approx(0.75) and rows[2]["c"] == 1


def test_metrics_small_case(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(pairs, "y int, p int")
    row = metrics.classification_metrics(df, "y", "p").first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"], row["n"]) == (3, 1, 2, 4, 10)
    assert [format(row[k], ".2f") for k in ("accuracy", "recall", "precision", "f1")] == \
        ["0.70", "0.60", "0.75", "0.67"]
    cells = {(r["actual"], r["predicted"]): r["row_count"]
             for r in metrics.confusion_matrix(df, "y", "p").collect()}
    assert cells == {(0, 0): 4, (0, 1): 1, (1, 0): 2, (1, 1): 3}


def test_no_positive_predictions_give_zero_precision(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    row = metrics.classification_metrics(df, "y", "p").first()
    assert row["precision"] == 0.0 and row["f1"] == 0.0 and row["recall"] == 0.0


def test_threshold_table_is_monotone(spark):
    df = spark.createDataFrame([(i % 2, i / 100) for i in range(100)], "y int, prob double")
    rows = diagnostics.threshold_table(df, "y", "prob").orderBy("cutoff").collect()
    assert len(rows) == 20
    totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in rows}
    assert totals == {100}
    assert all(a["tp"] >= b["tp"] and a["fp"] >= b["fp"] for a, b in zip(rows, rows[1:]))


def test_near_dependency_matches_svd(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=200)
    b = a * 2 + rng.normal(scale=1e-3, size=200)  # nearly collinear with a
    c = rng.normal(size=200)
    df = spark.createDataFrame([(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)],
                               "a double, b double, c double")
    rows = diagnostics.near_dependency_report(df, ["a", "b", "c"]).collect()
    design = np.column_stack([np.ones(200), a, b, c])
    design = design / np.linalg.norm(design, axis=0)
    sv = np.linalg.svd(design, compute_uv=False)
    eig = sorted({r["eigenvalue"] for r in rows}, reverse=True)
    assert np.allclose(eig, sv ** 2, rtol=1e-8)
    worst = max(rows, key=lambda r: r["condition_index"])
    assert worst["condition_index"] == pytest.approx(sv[0] / sv[-1], rel=1e-6)
    flagged = {r["term"] for r in rows if r["flagged"] and r["variance_proportion"] > 0.5}
    assert flagged == {"a", "b"}
    by_term = {}
    for r in rows:
        by_term.setdefault(r["term"], 0.0)
        by_term[r["term"]] += r["variance_proportion"]
    assert all(v == pytest.approx(1.0) for v in by_term.values())


def test_training_split_fit_matches_numpy_newton(spark, sf001):
    from propensity import model_spec as ms
    from propensity.plans import features as feat
    from propensity.plans import modeling
    features = feat.features_from_raw(spark, sf001)
    train = modeling.lazy_split(features).train
    fit = logistic.fit(train, ms.FEATURES, ms.TARGET)
    rows = train.where(" AND ".join(f"{c} IS NOT NULL" for c in ms.FEATURES)).collect()
    x = np.array([[1.0] + [float(r[c]) for c in ms.FEATURES] for r in rows])
    y = np.array([float(r[ms.TARGET]) for r in rows])
    b = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ b))
        info = x.T @ (x * (mu * (1 - mu))[:, None])
        step = np.linalg.solve(info, x.T @ (y - mu))
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    mu = 1 / (1 + np.exp(-x @ b))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (mu * (1 - mu))[:, None]))))
    table = {r[0]: r for r in fit.coefficient_rows}
    for j, name in enumerate([INTERCEPT] + ms.FEATURES):
        assert table[name][1] == pytest.approx(b[j], rel=1e-5, abs=1e-9), name
        assert table[name][2] == pytest.approx(se[j], rel=1e-4), name
    z = x @ b
    ll = float(np.sum(y * z - np.logaddexp(0.0, z)))  # stable form of the log-likelihood
    assert fit.report["log_likelihood"] == pytest.approx(ll, rel=1e-8)
    assert fit.report["converged"]
