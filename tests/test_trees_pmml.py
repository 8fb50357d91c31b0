"""PMML decoding and scoring, and the boosted-tree export round trip.

The small ensemble document below is made up for the test."""

from __future__ import annotations

import math

import pytest

from propensity.operators import pmml, trees

DOC = b"""<?xml version="1.0" encoding="UTF-8"?>
<PMML xmlns="http://www.dmg.org/PMML-4_4" version="4.4">
<DataDictionary numberOfFields="3"/>
<MiningModel functionName="classification">
<MiningSchema><MiningField name="y" usageType="target"/><MiningField name="a"/><MiningField name="b"/></MiningSchema>
<LocalTransformations>
<DerivedField name="mm_a"><NormContinuous field="a"><LinearNorm orig="10" norm="0"/><LinearNorm orig="20" norm="1"/></NormContinuous></DerivedField>
</LocalTransformations>
<Segmentation multipleModelMethod="sum">
<Segment id="0"><True/><TreeModel><Node score="0.5"><True/></Node></TreeModel></Segment>
<Segment id="1"><True/><TreeModel><Node><True/>
  <Node score="-1.0"><SimplePredicate field="mm_a" operator="lessThan" value="0.5"/></Node>
  <Node><SimplePredicate field="mm_a" operator="greaterOrEqual" value="0.5"/>
    <Node score="2.0"><SimplePredicate field="b" operator="lessThan" value="3"/></Node>
    <Node score="0.25"><SimplePredicate field="b" operator="greaterOrEqual" value="3"/></Node>
  </Node>
</Node></TreeModel></Segment>
</Segmentation></MiningModel></PMML>"""


def expected(a, b):
    mm = (a - 10) / 10
    m = 0.5 + (-1.0 if mm < 0.5 else (2.0 if b < 3 else 0.25))
    return 1 / (1 + math.exp(-m))


def test_decode_and_score_by_expression_and_batches(spark):
    spec = pmml.decode(DOC)
    assert spec["inputs"] == ["a", "b"] and len(spec["trees"]) == 2
    rows = [(1, 12.0, 1.0), (2, 15.0, 2.0), (3, 40.0, 9.0), (4, 0.0, None), (5, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    by_expr = {r["id"]: r for r in pmml.score(df, spec, ["id"]).collect()}
    by_batch = {r["id"]: r for r in pmml.score_batches(df, {"m": spec}, ["id"]).collect()}
    assert sorted(by_expr) == sorted(by_batch) == [1, 2, 3]
    for i, a, b in rows[:3]:
        assert by_expr[i]["probability_1"] == pytest.approx(expected(a, b), rel=1e-12)
        assert by_batch[i]["probability_1"] == pytest.approx(expected(a, b), rel=1e-12)
        assert by_expr[i]["predicted_cc_acct_ind"] == int(expected(a, b) > 0.5)


@pytest.mark.parametrize("doc", [DOC[:200], b"\x00\x01 not xml", b"<other/>",
                                 DOC.replace(b'operator="lessThan"', b'operator="isIn"')])
def test_unreadable_documents_are_rejected(doc):
    with pytest.raises(pmml.ModelFormatError):
        pmml.decode(doc)


def test_decoded_registry_marks_unreadable_rows(spark):
    reg = spark.createDataFrame([("v1", "m", bytearray(DOC)), ("v2", "m", bytearray(DOC[:100]))],
                                "model_version string, model_id string, model binary")
    rows = {r["model_version"]: r for r in pmml.decoded(reg).collect()}
    assert rows["v1"]["readable"] and not rows["v2"]["readable"]
    with pytest.raises(pmml.ModelFormatError, match="v2"):
        pmml.load_spec(reg, "v2")


def test_exported_ensemble_reproduces_trained_probabilities(spark, tmp_path):
    import random
    rng = random.Random(5)
    rows = []
    for i in range(300):
        a, b, c = rng.uniform(0, 50), rng.randint(0, 3), 7.0  # c is constant
        y = int(a + 10 * b + rng.gauss(0, 8) > 40)
        rows.append((i, a, b, c, y))
    df = spark.createDataFrame(rows, "id int, a double, b int, c double, y int")
    fitted = trees.fit(df, ["a", "b", "c"], "y", n_trees=8, max_depth=3)
    path = str(tmp_path / "model")
    fitted.save(path)
    nodes = trees.node_table(spark, path)
    assert {"tree_id", "weight", "node_id", "threshold"} <= set(nodes.columns)
    spec = pmml.decode(trees.export_pmml(spark, path, ["a", "b", "c"], "y"))
    trained = {r["id"]: r["probability"] for r in fitted.predict(df, ["id"]).collect()}
    imported = {r["id"]: r["probability_1"] for r in pmml.score(df, spec, ["id"]).collect()}
    assert trained.keys() == imported.keys()
    for k in trained:
        assert imported[k] == pytest.approx(trained[k], rel=1e-9)
        assert (imported[k] > 0.5) == (trained[k] > 0.5)


def test_model_files_are_evaluated_without_registration(spark, tmp_path):
    from pyspark.sql import functions as F

    from propensity import model_spec as ms
    from propensity.plans import acceptance, modeling
    from propensity.sources import registry
    folder = tmp_path / "files"
    assert acceptance.evaluate_files(spark, str(folder), None, str(tmp_path / "out")).count() == 0
    good = DOC.replace(b'"a"', b'"income_bins"').replace(b'"b"', b'"tot_children"')
    # broken on purpose: cut off, a leaf score that is no number, an unknown input
    documents = {"1.0": good, "cut": good[:300], "word": good.replace(b'"2.0"', b'"high"'), "nan": good.replace(b'"2.0"', b'"NaN"'), "other": DOC}
    for version, document in documents.items():
        registry.write_model_file(spark, document, str(folder / f"{version}.model"))
    rows = spark.range(200).select(F.col("id").alias("cust_id"), *((F.col("id") % (i + 2)).cast("int").alias(c) for i, c in enumerate(ms.FEATURES)),
                                   (F.col("id") % 2).cast("int").alias(ms.TARGET))
    splits = modeling.lazy_split(rows)
    found = {r["model_version"]: r for r in acceptance.evaluate_files(spark, str(folder), splits, str(tmp_path / "out")).collect()}
    assert {v: r["readable"] for v, r in found.items()} == {"1.0": True, "cut": False, "word": False, "nan": False, "other": False}
    assert found["1.0"]["n"] == splits.test.count() and found["cut"]["n"] is None
    assert (tmp_path / "out" / "1.0" / "metrics.json").exists() and (tmp_path / "out" / "1.0" / "evaluation_profile.json").exists()


def test_model_file_loads_into_registry_shape(spark, tmp_path):
    from propensity.sources import registry
    path = str(tmp_path / "model.pmml")
    registry.write_model_file(spark, DOC, path)
    rows = registry.load_model_files(spark, path, "v9", "m9")
    assert rows.columns[:4] == ["model_version", "model_id", "model_type", "model"]
    spec = pmml.load_spec(rows, "v9", "m9")
    assert spec == pmml.decode(DOC)
