"""Cross-validated choice of the boosted trees, and what queries do to stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from propensity import session
from propensity.operators import pmml, trees
from propensity.plans import catalog, modeling
from propensity.sources import store


def test_every_candidate_predicts_every_training_row_once(spark, sf001):
    stored = session.new_run_dir(spark, "features")
    store.replace_table(catalog.build_bank_features(spark, sf001), stored)
    folder = session.new_run_dir(spark, "tuned")
    rows = catalog.tune_boosted_trees(spark, sf001, [0.1, 0.3], [2, 3], n_trees=3, model_dir=folder, features=stored).collect()
    train = modeling.lazy_split(store.read_table(spark, stored)).train.dropna()
    assert [r["n"] for r in rows] == [train.count()] * 4
    best = min(rows, key=lambda r: (-r["accuracy"], r["max_depth"], r["learning_rate"]))
    assert [r for r in rows if r["chosen"]] == [best]
    majority = train.groupBy("cc_acct_ind").count().agg(F.max("count")).first()[0] / train.count()
    assert best["accuracy"] >= majority - 0.05
    exported = catalog.export_boosted_trees(spark, sf001, features=stored, model_dir=folder).first()
    assert len(pmml.decode(bytes(exported["model"]))["trees"]) == 3


def test_folds_never_touch_the_model_that_predicts_them(spark):
    # the label is noise of the key, so only a model that saw a row can predict it well
    rows = spark.range(600).select(F.col("id"), F.rand(3).alias("x"), F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("y"))
    (_, _, n, correct), = trees.cross_validate(rows, ["x"], "y", "id", [(0.5, 7)], n_trees=5)
    assert n == 600 and 0.4 < correct / n < 0.6


def test_no_training_rows(spark):
    empty = spark.createDataFrame([], "id long, x double, y int")
    assert trees.cross_validate(empty, ["x"], "y", "id", [(0.1, 3)]) == [(0.1, 3, 0, 0)]


def test_reading_queries_leave_the_stored_table(spark, sf001, sf0001):
    before = catalog.build_bank_features(spark, sf001).count()
    catalog.label_balance(spark, sf0001).collect()
    folder = os.path.join(session.warehouse_dir(spark), "bank_features")
    assert store.read_table(spark, folder).count() == before
    # with a stored table, the raw extracts are not read
    scores = catalog.label_balance
    assert sum(r["row_count"] for r in scores(spark, "/no/such/folder", features=folder).collect()) == before
