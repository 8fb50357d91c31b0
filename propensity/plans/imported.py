"""Boosted-tree models and imported (bring-your-own) model documents.

* Train a scaled boosted-tree ensemble on the training split, export it as a
  node table and a PMML document, and re-import it for scoring.
* Stage a registry document for one run without deploying it, find the
  latest deployed model, score feature rows with any readable PMML tree
  ensemble, and evaluate or compare imported models on the test split.

Imported documents are decoded on the executors; each model becomes one
native scoring expression, so scoring is a projection over the feature rows
and several models are scored in the same pass.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity import session
from propensity.functions.exprs import sigmoid
from propensity.operators import metrics, pmml, scorer, trees
from propensity.sources import store

STAGED_VIEW = "staged_models_tmp"
STAGED_PREDICTIONS = "bank_predictions_tmp"


# ------------------------------------------------------------ boosted trees

def train_boosted(train: DataFrame, model_dir: str | None = None, **params) -> trees.BoostedTrees:
    """Fit the scaled ensemble on the training rows; save it when a folder is given."""
    fitted = trees.fit(train, ms.FEATURES, ms.TARGET, **params)
    if model_dir:
        fitted.save(model_dir)
    return fitted


def boosted_predictions(fitted: trees.BoostedTrees, test: DataFrame) -> DataFrame:
    """``cust_id, probability, pred, cc_acct_ind`` for test rows without null features."""
    return fitted.predict(test, ["cust_id", ms.TARGET]).select(
        "cust_id", "probability", "pred", ms.TARGET)


def export_document(spark: SparkSession, model_dir: str, version: str, model_id: str) -> DataFrame:
    """A registry row holding the saved ensemble as a PMML document."""
    doc = trees.export_pmml(spark, model_dir, ms.FEATURES, ms.TARGET)
    return spark.createDataFrame(
        [(version, model_id, "PMML", bytearray(doc))],
        "model_version string, model_id string, model_type string, model binary") \
        .withColumn("created_at", F.current_timestamp()) \
        .withColumn("deployed_at", F.lit(None).cast("timestamp"))


# --------------------------------------------------------- registry access

def stage(registry: DataFrame, version: str, model_id: str) -> DataFrame:
    """Rows of one (version, model id), exact text match, bytes unchanged,
    published as a session-only view; nothing is deployed."""
    staged = (registry.where((F.col("model_version") == F.lit(version))
                             & (F.col("model_id") == F.lit(model_id)))
                      .select("model_version", "model_id", "model"))
    staged.createOrReplaceTempView(STAGED_VIEW)
    return staged


# The most recently deployed model; ties on deployed_at go to the smallest version.
LATEST_DEPLOYED_SQL = (
    "SELECT model_id, model_version, deployed_at FROM {registry} "
    "WHERE deployed_at IS NOT NULL "
    "ORDER BY deployed_at DESC, model_version ASC LIMIT 1")


def latest_deployed(registry: DataFrame) -> DataFrame:
    """The row with the greatest ``deployed_at`` (ties: smallest version),
    as a SQL query over the registry; Spark plans ORDER BY ... LIMIT 1 as a
    distributed top-1 (TakeOrderedAndProject), never a full sort."""
    return registry.sparkSession.sql(LATEST_DEPLOYED_SQL, registry=registry)


def decoded_models(registry: DataFrame, model_type: str = "PMML") -> DataFrame:
    """Every document of ``model_type``, decoded once and stored; one that reads
    columns which the feature table lacks counts as unreadable."""
    found = pmml.decoded(registry.where(F.col("model_type") == F.lit(model_type)), ms.FEATURE_TABLE_COLUMNS)
    return store.materialize(found, session.new_run_dir(registry.sparkSession, "decoded_models"))


# ----------------------------------------------------------------- scoring

def score_document(rows: DataFrame, spec: Mapping) -> DataFrame:
    """``cust_id, cc_acct_ind, score_result`` (JSON with class and probability)."""
    return pmml.score_json(pmml.score(rows, spec, ["cust_id", ms.TARGET]), ["cust_id", ms.TARGET])


def score_models(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows scored by every readable one of ``models`` (see :func:`decoded_models`),
    however many there are; columns as in :func:`score_many`."""
    readable = models.where("readable")
    specs = pmml.small_specs(readable)
    return score_many(rows, specs, keep) if specs else pmml.score_groups(rows, readable, keep)


def score_many(rows: DataFrame, specs: Mapping[str, Mapping], keep: Sequence[str]) -> DataFrame:
    """Rows scored by several models in one pass: ``model_version``, ``keep``,
    ``probability_1``, ``predicted_cc_acct_ind``.  A row a model cannot score
    (a null input) is left out for that model; a row whose trees give no
    score keeps a null probability and class."""
    if sum(pmml.count_nodes(s) for s in specs.values()) > pmml.MAX_EXPRESSION_NODES:
        return pmml.score_batches(rows, specs, keep)
    structs = []
    for version, spec in sorted(specs.items()):
        s = F.struct(F.lit(version).alias("model_version"), sigmoid(pmml.margin(spec)).alias("p"))
        structs.append(F.when(pmml.inputs_not_null(spec), s))
    rows = pmml.with_derived(rows, list(specs.values()))
    out = (rows.select(*[F.col(k) for k in keep], F.explode(F.array(*structs)).alias("s"))
               .where(F.col("s").isNotNull())
               .select("s.model_version", *keep, F.col("s.p").alias("probability_1")))
    return out.withColumn("predicted_cc_acct_ind", (F.col("probability_1") > F.lit(0.5)).cast("int"))


def kept_predictions(scored_json: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scored rows into valid 0/1 class predictions (``y_pred``) and
    rejected rows, reading the class back from ``score_result``."""
    with_class = scored_json.withColumn("y_pred", scorer.predicted_class(F.col("score_result")))
    return with_class.where(F.col("y_pred").isNotNull()), with_class.where(F.col("y_pred").isNull())


def evaluate_spec(spark: SparkSession, test: DataFrame, spec: Mapping,
                  out_dir: str | None = None) -> DataFrame:
    """Test metrics of one model over predictions whose class reads as 0 or 1,
    plus the count of rejected predictions, in one aggregate."""
    scored = score_document(test, spec).withColumn(
        "y_pred", scorer.predicted_class(F.col("score_result")))
    y, p = F.col(ms.TARGET), F.col("y_pred")
    counts = scored.agg(F.count_if(p.isNotNull()).alias("n"),
                        *metrics.count_columns(y, p)[1:],
                        F.count_if(p.isNull()).alias("rejected"))
    result = counts.select(*[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")],
                           *metrics.metric_columns(), F.col("rejected").cast("long"))
    if out_dir:
        row = result.first()
        store.write_json_document(spark, store.metrics_document(metrics.as_dict(row)),
                                  os.path.join(out_dir, "metrics.json"))
        kept = store.materialize(scored.where(p.isNotNull()).select("cust_id", p.alias(ms.TARGET)),
                                 os.path.join(out_dir, "predictions"))
        kept.createOrReplaceTempView(STAGED_PREDICTIONS)
        return spark.createDataFrame([tuple(row)], result.schema)
    return result
