"""Append-only storage: replacing publishes, nothing is removed."""

from __future__ import annotations

import os

from propensity.sources import store


def test_replace_publishes_a_newer_snapshot(spark, tmp_path):
    path = str(tmp_path / "table")
    store.replace_table(spark.createDataFrame([(1,)], "x int"), path)
    store.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert sorted(r["x"] for r in store.read_table(spark, path).collect()) == [2, 3]
    assert len([n for n in os.listdir(path) if n.startswith(store.SNAPSHOT_PREFIX)]) == 2


def test_versions_replace_only_their_own(spark, tmp_path):
    path = str(tmp_path / "models")
    rows = "model_version string, term string, coefficient double"
    store.write_versions(spark.createDataFrame([("a", "t", 1.0), ("b", "t", 2.0)], rows), path)
    store.write_versions(spark.createDataFrame([("a", "t", 5.0), ("a", "u", 6.0)], rows), path)
    store.write_versions(spark.createDataFrame([("a", "t", 5.0), ("a", "u", 6.0)], rows), path)
    got = sorted(tuple(r) for r in store.read_versions(spark, path)
                 .select("model_version", "term", "coefficient").collect())
    assert got == [("a", "t", 5.0), ("a", "u", 6.0), ("b", "t", 2.0)]


def test_documents_keep_history_and_read_newest(spark, tmp_path):
    path = str(tmp_path / "metrics.json")
    store.write_json_document(spark, {"Accuracy": "0.50"}, path)
    store.write_json_document(spark, {"Accuracy": "0.75"}, path)
    assert store.read_json_document(spark, path) == {"Accuracy": "0.75"}
    assert len(os.listdir(path)) >= 2


def test_stored_feature_table_is_replaced(spark, sf0001, odd):
    from propensity.plans import catalog
    for folder in (sf0001, odd):
        built = catalog.build_bank_features(spark, folder)
        assert store.read_table(spark, catalog._stored(spark, "bank_features")).count() == built.count()
