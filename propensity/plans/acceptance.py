"""Imported models measured on the test split before they are accepted."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity import session
from propensity.operators import metrics, pmml, profile
from propensity.plans import imported, modeling
from propensity.sources import registry, store


def measure(spark: SparkSession, splits: modeling.Split, spec: Mapping, out_dir: str,
            training_entries: list[dict]) -> DataFrame:
    """Test metrics of one model; its metrics document, kept predictions and
    evaluation profile are written below ``out_dir``."""
    result = imported.evaluate_spec(spark, splits.test, spec, out_dir)
    predicted = F.col("predicted_cc_acct_ind")
    # stored first: a filter on the class would work the whole ensemble out twice
    scored = store.materialize(pmml.score(splits.test, spec, ms.FEATURES), os.path.join(out_dir, "scored"))
    rows = scored.where(predicted.isNotNull()).withColumn(ms.TARGET, predicted)
    entries = modeling.drift_profile(rows, training_entries)
    store.write_json_document(spark, profile.profile_document(entries, rows.count()),
                              os.path.join(out_dir, "evaluation_profile.json"))
    return result


def register_files(spark: SparkSession, folder: str, table: str, accepted: Sequence[str] | None = None) -> DataFrame:
    """Add the model files of ``folder`` to the registry ``table``.

    A file lies in a folder named by its model id and is named by its version.
    It is added, undeployed, if its version is among the ``accepted`` ones (all
    by default), can be read (see :func:`evaluate_files`) and is not in the
    registry yet; of files with one version, that with the smallest model id
    counts.  So a rerun adds nothing.

    Returns ``model_version, model_id, reason`` of the files not added.
    """
    files = registry.model_files_by_id(spark, folder)
    known = store.read_table(spark, table).select(F.col("model_version").alias("_version"), F.lit(True).alias("_known"))
    first = F.row_number().over(Window.partitionBy("model_version").orderBy("model_id")) == 1
    judged = (pmml.decoded(files, ms.FEATURE_TABLE_COLUMNS).drop("spec").withColumn("_first", first)
              .join(known, F.col("model_version") == F.col("_version"), "left"))
    wanted = F.lit(True) if accepted is None else F.col("model_version").isin(list(accepted))
    reason = (F.when(~wanted, "not accepted").when(F.col("_known"), "already registered")
              .when(~F.col("readable"), F.concat(F.lit("unreadable: "), F.coalesce("error", F.lit(""))))
              .when(~F.col("_first"), "another file has this version"))
    judged = store.replace_table(judged.select("model_version", "model_id", reason.alias("reason")),
                                 session.new_run_dir(spark, "model_file_registration"))
    added = files.join(judged.where("reason is null"), ["model_version", "model_id"], "left_semi")
    store.append_rows(added.select("model_version", "model_id", F.lit("PMML").alias("model_type"), "model",
                                   F.current_timestamp().alias("created_at"), F.lit(None).cast("timestamp").alias("deployed_at")), table)
    return judged.where("reason is not null")


def evaluate_files(spark: SparkSession, folder: str, splits: modeling.Split, out_dir: str) -> DataFrame:
    """One row per model file of ``folder``: its version (the file's name
    without its ending), whether it can be read, and its test metrics.

    A file can be read when it is a tree ensemble whose inputs are all columns
    of the feature table; the metrics of any other are null.  Nothing is
    registered.  An empty or missing folder gives no rows.
    """
    schema = "model_version string, readable boolean, n long, tp long, fp long, fn long, tn long, " \
             "accuracy double, recall double, precision double, f1 double"
    if not store.store_exists(spark, folder):
        return spark.createDataFrame([], schema)
    training = modeling.training_edges(splits.train)
    rows = []
    for file in pmml.decoded(registry.model_files(spark, folder), splits.features.columns).toLocalIterator():
        version, spec = file["model_version"], json.loads(file["spec"] or "null")
        if spec:
            found = measure(spark, splits, spec, os.path.join(out_dir, version), training).first()
            rows.append((version, True, *(found[c] for c in metrics.METRIC_COLUMNS)))
        else:
            rows.append((version, False, *[None] * len(metrics.METRIC_COLUMNS)))
    return spark.createDataFrame(rows, schema)
