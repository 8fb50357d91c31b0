"""Behaviour that depends on how inputs are laid out or written."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from propensity.operators import pmml, scorer
from propensity.plans import catalog
from propensity.sources import store


def test_stream_reads_single_files_and_folders_alike(spark, sf0001, tmp_path):
    single, parts = tmp_path / "single", tmp_path / "parts"
    single.mkdir()
    shutil.copy(os.path.join(sf0001, "bank_transactions.parquet"), single)
    spark.read.parquet(str(single / "bank_transactions.parquet")).repartition(3).write.parquet(str(parts / "bank_transactions.parquet"))
    counts = [catalog.stream_account_activity(spark, str(folder)).agg(F.count("*"), F.sum("transactions")).first() for folder in (single, parts)]
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_model_versions_are_text(spark, tmp_path):
    path = str(tmp_path / "models")
    for version in ("001", "01", "1"):
        store.write_versions(spark.createDataFrame([(version, 1.0)], "model_version string, coefficient double"), path)
    assert {r["model_version"] for r in store.read_versions(spark, path).collect()} == {"001", "01", "1"}


def test_only_whole_json_objects_count(spark):
    # made-up scorer results, some malformed on purpose
    texts = {'{"predicted_cc_acct_ind": 1}': "kept", '{"predicted_cc_acct_ind": "0"}': "kept", "{'predicted_cc_acct_ind': 1}": "malformed",
             '{"predicted_cc_acct_ind": 1} trailing': "malformed", '{"predicted_cc_acct_ind": "1d"}': "not_0_or_1", '{"predicted': "malformed"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", scorer.reason(F.col("t")).alias("reason")).collect()
    assert {r["t"]: r["reason"] for r in rows} == texts


def test_model_with_a_bad_number_is_unreadable(spark):
    # a made-up document whose only leaf has a score that is no number
    text = (b'<PMML><MiningModel><Segmentation multipleModelMethod="sum"><Segment><TreeModel><Node score="x"><True/></Node>'
            b'</TreeModel></Segment></Segmentation></MiningModel></PMML>')
    found = pmml.decoded(spark.createDataFrame([("v", "m", text)], "model_version string, model_id string, model binary")).first()
    assert not found["readable"] and found["error"]


def test_profiles_are_written_as_documents(spark, sf0001):
    catalog.scoring_profile(spark, sf0001)
    document = store.read_json_document(spark, catalog._stored(spark, "scoring_profile.json"))
    assert document["num_rows"] > 0 and document["features"]
