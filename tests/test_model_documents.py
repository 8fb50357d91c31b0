"""Odd model documents and scorer results: rejected or listed, never a stopped job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from propensity import session
from propensity.operators import pmml, scorer
from propensity.plans import acceptance, catalog, imported
from propensity.sources import raw, registry, store


def document(field="income_bins", points="<LinearNorm orig='0' norm='0'/><LinearNorm orig='9' norm='1'/>", depth=1):
    """A made-up ensemble of one tree."""
    test = "<SimplePredicate field='d' operator='lessThan' value='0.5'/>"
    node = f"<Node>{'<True/>'}" + f"<Node>{test}" * depth + "</Node>" * depth + "<Node score='1'><True/></Node></Node>"
    node = node.replace(f"{test}</Node>", f"{test}<Node score='-1'><True/></Node></Node>", 1)
    return (f"<PMML><MiningModel><MiningSchema><MiningField name='{field}'/></MiningSchema><LocalTransformations>"
            f"<DerivedField name='d'><NormContinuous field='{field}'>{points}</NormContinuous></DerivedField></LocalTransformations>"
            f"<Segmentation multipleModelMethod='sum'><Segment><True/><TreeModel>{node}</TreeModel></Segment></Segmentation></MiningModel></PMML>").encode()


MODELS = {"good": document(), "column": document("shoe_size"), "deep": document(depth=1500),
          "points": document(points="<LinearNorm orig='1' norm='0'/><LinearNorm orig='1' norm='1'/>"), "text": b"no model"}


def test_unreadable_documents_are_listed(spark):
    table = spark.createDataFrame([(v, "id", "PMML", d) for v, d in MODELS.items()], "model_version string, model_id string, model_type string, model binary")
    found = {r["model_version"]: r["readable"] for r in imported.decoded_models(table).collect()}
    assert found == {v: v == "good" for v in MODELS}
    with pytest.raises(pmml.ModelFormatError):
        pmml.decode(MODELS["points"])


def test_models_in_groups_score_as_one_by_one(spark):
    # made-up models that differ in one leaf; some rows lack the input
    texts = {f"m{i}": document().replace(b"score='1'", f"score='{i / 10}'".encode()) for i in range(23)}
    table = spark.createDataFrame([(v, "id", "PMML", d) for v, d in [*texts.items(), ("m0", texts["m0"])]],
                                  "model_version string, model_id string, model_type string, model binary")
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 9) for i in range(101)], "i int, income_bins int")
    models = pmml.decoded(table)
    expected = pmml.score_batches(rows, pmml.small_specs(models), ["i"], with_margin=True).collect()
    got = pmml.score_groups(rows, models, ["i"], with_margin=True, group_bytes=1_000, block_rows=30).collect()
    assert len(got) == 23 * 80 and sorted(got) == sorted(expected)
    assert pmml.score_groups(rows, models.limit(0), ["i"]).count() == pmml.score_groups(rows.limit(0), models, ["i"]).count() == 0


def test_many_models_are_not_sent_to_every_executor(spark, monkeypatch, sf0001):
    few = {r["model_version"]: r for r in catalog.compare_imported_models(spark, sf0001).collect()}
    agreed, chosen = catalog.scorer_agreement(spark, sf0001).collect(), catalog.choose_champion_model(spark, sf0001).collect()
    monkeypatch.setattr(pmml, "MAX_BROADCAST_BYTES", 0)
    many = {r["model_version"]: r for r in catalog.compare_imported_models(spark, sf0001).collect()}
    assert many == few and any(r["n"] for r in many.values())
    assert sorted(catalog.scorer_agreement(spark, sf0001).collect()) == sorted(agreed)
    assert {r["model_version"] for r in catalog.choose_champion_model(spark, sf0001).collect() if r["chosen"]} == \
        {r["model_version"] for r in chosen if r["chosen"]}


def test_accepted_files_are_registered_once(spark, odd):
    models = raw.model_registry(spark, odd)
    folder, table = session.new_run_dir(spark, "files"), session.new_run_dir(spark, "registry")
    store.replace_table(models.limit(1), table)
    old = store.read_table(spark, table).first()
    for version, content in {**MODELS, old["model_version"]: MODELS["good"], "later": MODELS["good"]}.items():
        registry.write_model_file(spark, content, os.path.join(folder, "family", f"{version}.pmml"))
    refused = {r["model_version"]: r["reason"] for r in acceptance.register_files(spark, folder, table, [*MODELS, old["model_version"]]).collect()}
    assert refused.keys() == {"column", "deep", "points", "text", "later", old["model_version"]}
    assert refused["later"] == "not accepted" and refused[old["model_version"]] == "already registered"
    for _ in range(2):
        rows = {r["model_version"]: r for r in store.read_table(spark, table).collect()}
        assert rows.keys() == {old["model_version"], "good"} and rows[old["model_version"]] == old
        assert bytes(rows["good"]["model"]) == MODELS["good"] and rows["good"]["deployed_at"] is None and rows["good"]["model_id"] == "family"
        acceptance.register_files(spark, folder, table, ["good"])


def test_nothing_may_follow_a_scorer_result(spark):
    good = '{"predicted_cc_acct_ind": 1}'
    texts = [good, f" {good} ", f"{good}] trailing", f"{good}, {good}", f"{good}]", f"[{good}]", good[:-1], "1", "{}", None, f"{good} x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kept = {r["i"] for r in rows.where(scorer.predicted_class(F.col("t")) == 1).collect()}
    assert kept == {0, 1}
