"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

from propensity import model_spec as ms
from propensity.operators import logistic
from propensity.plans import features as feat
from propensity.sources import raw, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_runs_without_python_and_prunes_columns(spark, sf001):
    plan = plan_of(feat.features_from_raw(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    # the memo text of transactions never leaves the scan
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "bank_transactions" in ln]
    assert scans and all("memo" not in ln for ln in scans)


def test_logistic_scoring_does_not_shuffle(spark, tmp_path, sf001):
    path = str(tmp_path / "features")
    features = store.replace_table(feat.features_from_raw(spark, sf001), path)
    coefs = logistic.coefficients_of(raw.logit_models(spark, sf001),
                                     raw.logit_models(spark, sf001).first()["model_version"])
    scored = logistic.score(features, coefs, ["cust_id", ms.TARGET])
    plan = plan_of(scored)
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_model_store_reads_only_the_requested_version(spark, tmp_path, sf001):
    path = str(tmp_path / "store")
    models = raw.logit_models(spark, sf001)
    store.write_versions(models, path)
    version = models.first()["model_version"]
    df = store.read_versions(spark, path, version=version)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(model_version" in plan
    assert df.select("model_version").distinct().count() == 1
    assert len(os.listdir(path)) >= 3
