"""Model life-cycle entry points: train, evaluate, score.

Each takes a data configuration (``features``: the feature table;
``predictions``: the predictions table; optional ``split``: a stored split
table), a model configuration (``hyperParameters``) and a model version, and
works against one model store: a folder, or a catalog name that its tables
start with.  Tables are Parquet paths or catalog table names.

* ``train`` fits on the training split, stores the coefficients and the
  ``_rpt`` fit report under the version (replacing only that version), the
  near-dependency report and the success table at 20 cutoffs, and records
  the training profile document.
* ``evaluate`` scores the test split with a stored version, writes the
  metrics document and confusion matrix, and records the evaluation profile
  binned by the stored training profile's edges.
* ``score`` replaces the predictions table with every scorable feature row's
  prediction and records the scoring profile on the same edges.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import diagnostics
from propensity.plans import modeling
from propensity.sources import store


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table folder, a Parquet path or a catalog table."""
    return store.read_table(spark, name)


def _split(spark: SparkSession, data_conf: Mapping, seed: int = 42) -> modeling.Split:
    features = read_table(spark, data_conf["features"])
    if data_conf.get("split"):
        return modeling.Split(features, read_table(spark, data_conf["split"]))
    return modeling.lazy_split(features, seed)


def _profile_path(spark: SparkSession, store_dir: str, version: str, kind: str) -> str:
    return os.path.join(store.documents_dir(spark, store_dir), "profiles", version, f"{kind}.json")


def _training_edges(spark: SparkSession, store_dir: str, version: str) -> list[dict]:
    doc = store.read_json_document(spark, _profile_path(spark, store_dir, version, "training"))
    return [{"column_name": name, "kind": "continuous",
             "edges": body["statistics"]["histogram"]["edges"]}
            for name, body in doc["features"].items() if body["type"] == "continuous"]


def train(spark: SparkSession, data_conf: Mapping, model_conf: Mapping, model_version: str,
          store_dir: str) -> DataFrame:
    """Fit and store one model version; returns its coefficient table.

    After the fit, the training profile, the near-dependency report and the
    success table are independent passes, submitted side by side."""
    hp = dict(model_conf.get("hyperParameters", {}))
    sp = _split(spark, data_conf)
    fitted = modeling.train_logistic(spark, sp.train, store_dir, model_version,
                                     hyperparameters=hp, with_profile=False)
    with ThreadPoolExecutor(max_workers=3) as pool:
        done = [pool.submit(modeling.write_training_profile, spark, sp.train, store_dir, model_version),
                pool.submit(_near_dependency, spark, sp.train, hp, model_version, store_dir),
                pool.submit(_success_table, sp.train, fitted.coefficients, model_version, store_dir)]
        for future in done:
            future.result()
    return fitted.coefficient_table(spark)


def _near_dependency(spark: SparkSession, train: DataFrame, hp: Mapping, version: str,
                     store_dir: str) -> None:
    rows = train.where(" AND ".join(f"{c} IS NOT NULL" for c in [ms.TARGET, *ms.FEATURES]))
    near = diagnostics.near_dependencies(
        diagnostics.cross_products(rows, ms.FEATURES), [ms.INTERCEPT] + ms.FEATURES,
        float(hp.get("cond_ind_threshold", ms.COND_INDEX_THRESHOLD)),
        float(hp.get("variance_prop_threshold", ms.VARIANCE_PROP_THRESHOLD)))
    table = spark.createDataFrame(
        near, "component int, eigenvalue double, condition_index double, term string, "
              "variance_proportion double, flagged boolean")
    store.write_versions(table.withColumn("model_version", F.lit(version)),
                         store.member_table(store_dir, "near_dependency"))


def _success_table(train: DataFrame, coefs: Mapping[str, float], version: str,
                   store_dir: str) -> None:
    success = diagnostics.threshold_table(modeling.predictions(train, coefs), ms.TARGET,
                                          "Probability")
    store.write_versions(success.withColumn("model_version", F.lit(version)),
                         store.member_table(store_dir, "success_table"))


def evaluate(spark: SparkSession, data_conf: Mapping, model_conf: Mapping, model_version: str,
             store_dir: str) -> DataFrame:
    """Test-split metrics of a stored version (documents written beside the model)."""
    sp = _split(spark, data_conf)
    coefs = modeling.load_model(spark, store_dir, model_version)
    out_dir = os.path.join(store.documents_dir(spark, store_dir), "evaluations", model_version)
    return modeling.evaluate_logistic(spark, sp.test, coefs, out_dir,
                                      _training_edges(spark, store_dir, model_version))


def score(spark: SparkSession, data_conf: Mapping, model_conf: Mapping, model_version: str,
          store_dir: str) -> DataFrame:
    """Replace the predictions table with a stored version's predictions for
    the rows that have every feature, also those the fit left out."""
    features = read_table(spark, data_conf["features"]).dropna(subset=ms.FEATURES)
    coefs = modeling.load_model(spark, store_dir, model_version)
    return modeling.score_customers(spark, features, coefs, data_conf["predictions"],
                                    _training_edges(spark, store_dir, model_version),
                                    _profile_path(spark, store_dir, model_version, "scoring"))


def training_profile_document(spark: SparkSession, store_dir: str, version: str) -> dict:
    return store.read_json_document(spark, _profile_path(spark, store_dir, version, "training"))

