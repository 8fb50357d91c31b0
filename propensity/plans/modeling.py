"""Train, evaluate and score the propensity logistic regression.

The jobs mirror a model's life cycle:

* :func:`publish_split` stores the repeatable train/test split of labelled
  feature rows and publishes the two split views.
* :func:`train_logistic` fits on the training view, stores the coefficients
  under a model version (replacing only that version), stores the fit report
  as the model's ``_rpt`` table and records the training profile.
* :func:`evaluate_logistic` scores the test view with a stored version and
  writes metrics, the confusion matrix and the evaluation profile.
* :func:`score_customers` scores a whole feature table, replaces the
  predictions table and records the scoring profile.

Scoring is a projection with the coefficients inlined as literals: it never
shuffles feature rows, and metrics are one aggregate.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import logistic, metrics, profile, split, transforms
from propensity.sources import store

TRAIN_VIEW = "bank_features_train_v"
TEST_VIEW = "bank_features_test_v"
STAGED_PREDICTIONS = "bank_predictions_tmp"


@dataclass
class Split:
    """Feature rows with their split: a stored ``splits`` table, or, when it
    is not stored, the hash rule itself (then a view is a plain filter)."""
    features: DataFrame
    splits: DataFrame | None = None
    seed: int = 42

    def view(self, split_id: int) -> DataFrame:
        if self.splits is not None:
            return split.view(self.features, self.splits, split_id)
        labelled = self.features.where(F.col(ms.TARGET).isNotNull())
        return labelled.where(split.split_id_expr(F.col("cust_id"), self.seed) == F.lit(split_id))

    @property
    def assignment(self) -> DataFrame:
        if self.splits is not None:
            return self.splits
        labelled = self.features.where(F.col(ms.TARGET).isNotNull())
        return split.assign(labelled, "cust_id", self.seed)

    @property
    def train(self) -> DataFrame:
        return self.view(1)

    @property
    def test(self) -> DataFrame:
        return self.view(2)


def publish_split(features: DataFrame, table_dir: str, seed: int = 42,
                  exact: bool = False) -> tuple[Split, DataFrame]:
    """Store ``(cust_id, split_id)`` for labelled rows at ``table_dir`` and
    publish the training and test views; returns the split and view counts."""
    labelled = features.where(F.col(ms.TARGET).isNotNull())
    assign = split.assign_exact if exact else split.assign
    stored = store.replace_table(assign(labelled, "cust_id", seed), table_dir)
    result = Split(features, stored)
    result.train.createOrReplaceTempView(TRAIN_VIEW)
    result.test.createOrReplaceTempView(TEST_VIEW)
    return result, split.counts(stored)


def create_lasting_views(spark: SparkSession, features: str, splits: str) -> None:
    """Put the training and test views of two stored tables into the catalog,
    where later sessions find them."""
    for number, name in ((1, TRAIN_VIEW), (2, TEST_VIEW)):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {store.relation(spark, features)} "
                  f"WHERE cust_id IN (SELECT cust_id FROM {store.relation(spark, splits)} WHERE split_id = {number})")


def lazy_split(features: DataFrame, seed: int = 42) -> Split:
    """The same repeatable split as :func:`publish_split`, evaluated on the
    fly from the hash rule: no stored table and no join."""
    return Split(features, None, seed)


def model_rows(rows: DataFrame, coefs: Mapping[str, float]) -> DataFrame:
    return rows.where(logistic.terms_not_null(coefs))


# ---------------------------------------------------------------- training

def training_edges(train: DataFrame, features: Sequence[str] = ms.FEATURES) -> list[dict]:
    """Only the histogram edges of the training profile (one min/max pass),
    enough to bin scored rows for drift profiles."""
    continuous = [c for c in features if c not in ms.CATEGORICAL_FEATURES]
    bounds = transforms.fit_min_max(train, continuous)
    return [{"column_name": c, "kind": "continuous",
             "edges": profile.histogram_edges(lo, hi, profile._integral(train, c))}
            for c, (lo, hi) in bounds.items()]


def training_profile_entries(train: DataFrame, features: Sequence[str] = ms.FEATURES) -> list[dict]:
    return profile.profile(train, features, [ms.TARGET],
                           ms.CATEGORICAL_FEATURES + [ms.TARGET])


def train_logistic(spark: SparkSession, train: DataFrame, store_dir: str, version: str,
                   features: Sequence[str] = ms.FEATURES,
                   hyperparameters: Mapping | None = None,
                   with_profile: bool = True) -> logistic.LogisticFit:
    """Fit, store the model and its ``_rpt`` report under ``version``, and
    (unless ``with_profile`` is false) write the training profile next to them."""
    hp = dict(hyperparameters or {})
    fitted = logistic.fit(train, features, ms.TARGET, positive=1,
                          max_iter=int(hp.get("max_iter", 25)))
    table = fitted.coefficient_table(spark).withColumn("model_version", F.lit(version))
    store.write_versions(table, store.member_table(store_dir, "models"))
    report = fitted.report_table(spark).withColumn("model_version", F.lit(version))
    store.write_versions(report, store.member_table(store_dir, "models_rpt"))
    if with_profile:
        write_training_profile(spark, train, store_dir, version, features)
    return fitted


def write_training_profile(spark: SparkSession, train: DataFrame, store_dir: str, version: str,
                           features: Sequence[str] = ms.FEATURES) -> None:
    """The training profile document of ``version`` (features and target)."""
    entries = training_profile_entries(train, features)
    num_rows = train.count()
    store.write_json_document(
        spark, profile.profile_document(entries, num_rows, {ms.TARGET: ms.TARGET_LABELS}),
        os.path.join(store.documents_dir(spark, store_dir), "profiles", version, "training.json"))


def load_model(spark: SparkSession, store_dir: str, version: str) -> dict[str, float]:
    models = store.read_versions(spark, store.member_table(store_dir, "models"), version=version)
    return logistic.coefficients_of(models, version)


# -------------------------------------------------------------- evaluation

def predictions(rows: DataFrame, coefs: Mapping[str, float], threshold: float = 0.5) -> DataFrame:
    """``cust_id, Probability, pred_cc_acct_ind, cc_acct_ind`` for scorable rows."""
    return (logistic.score(rows, coefs, ["cust_id", ms.TARGET], "Probability",
                           "pred_cc_acct_ind", threshold)
                    .select("cust_id", "Probability", "pred_cc_acct_ind", ms.TARGET))


def evaluation_metrics(scored: DataFrame) -> DataFrame:
    return metrics.classification_metrics(scored, ms.TARGET, "pred_cc_acct_ind")


def with_predicted_class(rows: DataFrame, coefs: Mapping[str, float], threshold: float = 0.5,
                         features: Sequence[str] = ms.FEATURES) -> DataFrame:
    """The features of every scorable row, with the predicted class in the
    label's place, as :func:`drift_profile` takes them."""
    return logistic.score(rows, coefs, features, "_p", ms.TARGET, threshold).drop("_p")


def drift_profile(scored: DataFrame, training_entries: list[dict],
                  features: Sequence[str] = ms.FEATURES) -> list[dict]:
    """Profile of scored rows (features and the predicted class as the
    target), binned by the training profile's edges (out-of-range values in
    under/over)."""
    edges = {e["column_name"]: e.get("edges") for e in training_entries if e["kind"] == "continuous"}
    with_pred = scored.select(*features, ms.TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return profile.profile(with_pred, features, [ms.TARGET],
                               ms.CATEGORICAL_FEATURES + [ms.TARGET], training_edges=edges)
    finally:
        with_pred.unpersist()


def evaluate_logistic(spark: SparkSession, test: DataFrame, coefs: Mapping[str, float],
                      out_dir: str, training_entries: list[dict] | None = None) -> DataFrame:
    """Metrics of ``coefs`` on ``test``; writes metrics.json, the confusion
    matrix, stages the scored rows as a session view and writes the
    evaluation profile when a training profile is given."""
    scored = store.materialize(predictions(test, coefs), os.path.join(out_dir, "scored"))
    result = evaluation_metrics(scored)
    row = result.first()
    store.write_json_document(spark, store.metrics_document(metrics.as_dict(row)),
                              os.path.join(out_dir, "metrics.json"))
    store.replace_table(metrics.confusion_matrix(scored, ms.TARGET, "pred_cc_acct_ind"),
                        os.path.join(out_dir, "confusion_matrix"))
    scored.createOrReplaceTempView(STAGED_PREDICTIONS)
    if training_entries is not None:
        entries = drift_profile(with_predicted_class(test, coefs), training_entries)
        store.write_json_document(spark, profile.profile_document(entries, scored.count()),
                                  os.path.join(out_dir, "evaluation_profile.json"))
    return spark.createDataFrame([tuple(row)], result.schema)


# ----------------------------------------------------------------- scoring

def scores(rows: DataFrame, coefs: Mapping[str, float], threshold: float = 0.5) -> DataFrame:
    """``cust_id, Probability, cc_acct_ind`` (the predicted class)."""
    return (logistic.score(rows, coefs, ["cust_id"], "Probability", ms.TARGET, threshold)
                    .select("cust_id", "Probability", ms.TARGET))


def score_customers(spark: SparkSession, features: DataFrame, coefs: Mapping[str, float],
                    predictions_dir: str, training_entries: list[dict] | None = None,
                    profile_path: str | None = None) -> DataFrame:
    """Replace the predictions table at ``predictions_dir`` (a rerun replaces,
    never appends) and record the scoring profile."""
    stored = store.replace_table(scores(features, coefs), predictions_dir)
    if training_entries is not None and profile_path:
        entries = drift_profile(with_predicted_class(features, coefs), training_entries)
        store.write_json_document(spark, profile.profile_document(entries, stored.count()),
                                  profile_path)
    return stored


def score_all_versions(rows: DataFrame, versions: Mapping[str, Mapping[str, float]],
                       threshold: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """Every row scored by every version: ``model_version, cust_id,
    Probability, pred`` (plus ``keep`` columns).  One pass; each row fans out
    to one struct per version (no join), and versions whose terms are null
    are skipped."""
    structs = []
    for version, coefs in sorted(versions.items()):
        p = logistic.probability(coefs)
        structs.append(F.struct(F.lit(version).alias("model_version"), p.alias("Probability")))
    out = (rows.select("cust_id", *keep, F.explode(F.array(*structs)).alias("s"))
               .where(F.col("s.Probability").isNotNull())
               .select("s.model_version", "cust_id", "s.Probability", *keep))
    return out.withColumn("pred", (F.col("Probability") > F.lit(threshold)).cast("int"))
