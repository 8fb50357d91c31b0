"""Train, evaluate and score run in sequence against one model store."""

from __future__ import annotations

import json


from propensity.plans import features as feat
from propensity.plans import jobs
from propensity.sources import store


def test_train_evaluate_score_in_sequence(spark, sf001, tmp_path):
    table = str(tmp_path / "bank_features")
    feat.build_and_store(spark, sf001, table)
    data_conf = {"features": table, "predictions": str(tmp_path / "predictions")}
    model_conf = {"hyperParameters": {"cond_ind_threshold": 25, "variance_prop_threshold": 0.5}}
    store_dir = str(tmp_path / "models")

    coefs = jobs.train(spark, data_conf, model_conf, "v1", store_dir).collect()
    assert len(coefs) == 24 and coefs[0]["term"] == "(Intercept)"
    jobs.train(spark, data_conf, model_conf, "v2", store_dir)
    jobs.train(spark, data_conf, model_conf, "v1", store_dir)  # a rerun replaces v1 only
    stored = store.read_versions(spark, f"{store_dir}/models")
    assert stored.where("model_version = 'v1'").count() == 24
    assert stored.where("model_version = 'v2'").count() == 24
    report = store.read_versions(spark, f"{store_dir}/models_rpt", version="v1").first()
    assert report["df"] == 23 and report["n_rows"] > 0

    metrics = jobs.evaluate(spark, data_conf, model_conf, "v1", store_dir).first()
    assert metrics["tp"] + metrics["fp"] + metrics["fn"] + metrics["tn"] == metrics["n"]
    doc = store.read_json_document(spark, f"{store_dir}/evaluations/v1/metrics.json")
    assert set(doc) == {"Accuracy", "Recall", "Precision", "f1-score"}
    assert doc["Accuracy"] == "{:.2f}".format(metrics["accuracy"])

    first = jobs.score(spark, data_conf, model_conf, "v1", store_dir).count()
    again = jobs.score(spark, data_conf, model_conf, "v1", store_dir).count()
    assert first == again == store.read_table(spark, data_conf["predictions"]).count()
    profile_doc = store.read_json_document(spark, f"{store_dir}/profiles/v1/scoring.json")
    assert profile_doc["num_rows"] == first
    cnt = profile_doc["features"]["income_bins"]["statistics"]
    hist = cnt["histogram"]
    assert sum(hist["values"]) + hist["under"] + hist["over"] == cnt["cnt"]
    training = jobs.training_profile_document(spark, store_dir, "v1")
    assert json.dumps(training)
    assert training["predictors"]["cc_acct_ind"]["category_labels"] == {"0": "false", "1": "true"}
