"""Min-max-scaled gradient-boosted trees: train, export, re-import.

Training scales each feature to [0, 1] by the training minimum and maximum
(a constant column maps to 0) and fits MLlib's ``GBTClassifier`` -- a
distributed learner, so training rows never leave the executors.

Export writes the fitted ensemble as a *node table* (read straight from the
saved model's Parquet node data, one row per tree node) plus the scaler
bounds, and renders both as a PMML document: a ``MiningModel`` whose
segments are the trees, with the scaling as ``NormContinuous`` derived
fields.  MLlib predicts ``sigmoid(2 * sum(w_t * tree_t))``, so each leaf is
written with score ``2 * w_t * value``; a PMML evaluator summing segment
scores and applying the logistic link then reproduces the trained
probabilities.  MLlib sends ``x <= threshold`` left; PMML ``lessThan`` with
the next double above the threshold expresses exactly the same test.
"""

from __future__ import annotations

import math
import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from xml.sax.saxutils import quoteattr

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import transforms

SCALED_PREFIX = "mm_"


class BoostedTrees:
    """A fitted scaler plus ensemble."""

    def __init__(self, features: Sequence[str], bounds: Mapping[str, tuple], model: GBTClassificationModel):
        self.features = list(features)
        self.bounds = dict(bounds)
        self.model = model

    def scaled(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return transforms.apply_min_max(rows, {c: self.bounds[c] for c in self.features}, keep)

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns, ``probability`` of class 1 and ``pred`` (1 when > 0.5)."""
        complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in self.features))
        scaled = self.scaled(rows.where(complete), keep)
        assembled = VectorAssembler(inputCols=self.features, outputCol="_x").transform(scaled)
        out = self.model.setFeaturesCol("_x").transform(assembled)
        p = F.get(vector_to_array(F.col("probability")), 1)
        return (out.select(*[F.col(k) for k in keep], p.alias("probability"))
                   .withColumn("pred", (F.col("probability") > F.lit(0.5)).cast("int")))

    def save(self, path: str) -> None:
        """Save into a new folder ``path`` (an existing one is never replaced)."""
        self.model.write().save(os.path.join(path, "ensemble"))
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(c, float(lo), float(hi)) for c, (lo, hi) in self.bounds.items()],
                              "feature string, lo double, hi double") \
             .write.parquet(os.path.join(path, "scaler"))


def fit(train: DataFrame, features: Sequence[str], label: str, step_size: float = 0.2,
        max_depth: int = 5, n_trees: int = 20, seed: int = 42) -> BoostedTrees:
    """Scale on the training rows (nulls dropped) and fit the ensemble."""
    features = list(features)
    complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features + [label]))
    rows = train.where(complete)
    bounds = transforms.fit_min_max(rows, features)
    scaled = transforms.apply_min_max(rows, bounds, keep=[label])
    assembled = (VectorAssembler(inputCols=features, outputCol="_x").transform(scaled)
                 .withColumn("_y", F.col(label).cast("double")))
    gbt = GBTClassifier(featuresCol="_x", labelCol="_y", stepSize=step_size, maxDepth=max_depth,
                        maxIter=n_trees, seed=seed)
    # Boosting passes over the rows for every tree: cache them for the fit.
    assembled = assembled.select("_x", "_y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return BoostedTrees(features, bounds, gbt.fit(assembled))
    finally:
        assembled.unpersist()


def cross_validate(train: DataFrame, features: Sequence[str], label: str, key: str,
                   candidates: Sequence[tuple[float, int]], folds: int = 3, n_trees: int = 20, seed: int = 42,
                   side_by_side: int = 8) -> list[tuple[float, int, int, int]]:
    """Fit every candidate ``(step_size, max_depth)`` once without each fold
    and let it predict the fold left out.

    A hash of ``key`` deals the rows (nulls dropped) to ``folds``, the same
    for all candidates.  Scaling is learned with each fit, so a fold never
    touches the model that predicts it.  Returns step size, depth, predicted
    rows and correct ones of each candidate.  The fits of a fold share its
    cached rows and run ``side_by_side``.
    """
    features = list(features)
    complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features + [label]))
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)).cast("int")
    rows = train.where(complete).select(*features, label, fold.alias("_fold")).persist(StorageLevel.MEMORY_AND_DISK)
    totals = {c: [0, 0] for c in candidates}
    try:
        for left_out in range(folds):
            bounds = transforms.fit_min_max(rows.where(F.col("_fold") != left_out), features)
            if any(low is None for low, _ in bounds.values()):
                continue  # no row is left to learn from
            scaled = transforms.apply_min_max(rows, bounds, keep=[label, "_fold"])
            points = (VectorAssembler(inputCols=features, outputCol="_x").transform(scaled)
                      .select("_x", F.col(label).cast("double").alias("_y"), "_fold").persist(StorageLevel.MEMORY_AND_DISK))

            def measure(candidate: tuple[float, int]) -> None:
                gbt = GBTClassifier(featuresCol="_x", labelCol="_y", stepSize=candidate[0], maxDepth=candidate[1],
                                    maxIter=n_trees, seed=seed)
                model = gbt.fit(points.where(F.col("_fold") != left_out))
                predicted = (F.get(vector_to_array(F.col("probability")), 1) > 0.5).cast("double")
                found = (model.transform(points.where(F.col("_fold") == left_out))
                         .agg(F.count(F.lit(1)), F.count_if(predicted == F.col("_y"))).first())
                totals[candidate][0] += found[0]
                totals[candidate][1] += found[1]

            try:
                with ThreadPoolExecutor(max_workers=side_by_side) as pool:
                    list(pool.map(measure, totals))
            finally:
                points.unpersist()
    finally:
        rows.unpersist()
    return [(step, depth, n, correct) for (step, depth), (n, correct) in totals.items()]


def load(path: str, features: Sequence[str]) -> BoostedTrees:
    spark = SparkSession.getActiveSession()
    model = GBTClassificationModel.load(os.path.join(path, "ensemble"))
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in
              spark.read.parquet(os.path.join(path, "scaler")).collect()}
    return BoostedTrees(features, bounds, model)


def node_table(spark: SparkSession, saved_path: str) -> DataFrame:
    """One row per tree node of a saved ensemble, with its tree weight:
    ``tree_id, weight, node_id, feature_index, threshold, left, right, value``
    (``feature_index`` is -1 on leaves)."""
    ensemble = os.path.join(saved_path, "ensemble")
    nodes = spark.read.parquet(os.path.join(ensemble, "data"))
    # Tree metadata is stored as a tuple table: (tree id, metadata json, weight).
    meta = spark.read.parquet(os.path.join(ensemble, "treesMetadata"))
    id_col, weight_col = ("treeID", "weights") if "treeID" in meta.columns else ("_1", "_3")
    weights = meta.select(F.col(id_col).alias("tree_id"), F.col(weight_col).alias("weight"))
    flat = nodes.select(
        F.col("treeID").alias("tree_id"),
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.prediction").alias("value"))
    return flat.join(weights, "tree_id").select(
        "tree_id", "weight", "node_id", "feature_index", "threshold", "left", "right", "value")


def _num(x: float) -> str:
    return repr(float(x))


def to_pmml(nodes: Sequence, weights: Mapping[int, float], features: Sequence[str],
            bounds: Mapping[str, tuple], target: str) -> bytes:
    """Render a node table and scaler bounds as a PMML 4.4 document."""
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = r
    out = ['<?xml version="1.0" encoding="UTF-8"?>',
           '<PMML xmlns="http://www.dmg.org/PMML-4_4" version="4.4">',
           '<Header description="scaled gradient-boosted trees"/>',
           f'<DataDictionary numberOfFields="{len(features) + 1}">']
    out += [f'<DataField name={quoteattr(f)} optype="continuous" dataType="double"/>' for f in features]
    out.append(f'<DataField name={quoteattr(target)} optype="categorical" dataType="integer">'
               '<Value value="0"/><Value value="1"/></DataField>')
    out.append('</DataDictionary>')
    out.append('<MiningModel functionName="classification">')
    out.append('<MiningSchema>' + f'<MiningField name={quoteattr(target)} usageType="target"/>'
               + "".join(f'<MiningField name={quoteattr(f)}/>' for f in features) + '</MiningSchema>')
    out.append('<LocalTransformations>')
    for f in features:
        lo, hi = float(bounds[f][0]), float(bounds[f][1])
        upper, upper_norm = (hi, 1.0) if hi > lo else (lo + 1.0, 0.0)
        out.append(f'<DerivedField name={quoteattr(SCALED_PREFIX + f)} optype="continuous" '
                   f'dataType="double"><NormContinuous field={quoteattr(f)}>'
                   f'<LinearNorm orig="{_num(lo)}" norm="0"/>'
                   f'<LinearNorm orig="{_num(upper)}" norm="{_num(upper_norm)}"/>'
                   '</NormContinuous></DerivedField>')
    out.append('</LocalTransformations>')
    out.append('<Segmentation multipleModelMethod="sum">')

    def render(tree: dict, node_id: int, weight: float, predicate: str) -> str:
        r = tree[node_id]
        if r["feature_index"] is None or int(r["feature_index"]) < 0 or r["left"] is None or int(r["left"]) < 0:
            return f'<Node score="{_num(2.0 * weight * float(r["value"]))}">{predicate}</Node>'
        field = quoteattr(SCALED_PREFIX + features[int(r["feature_index"])])
        cut = _num(math.nextafter(float(r["threshold"]), math.inf))
        left = render(tree, int(r["left"]), weight,
                      f'<SimplePredicate field={field} operator="lessThan" value="{cut}"/>')
        right = render(tree, int(r["right"]), weight,
                       f'<SimplePredicate field={field} operator="greaterOrEqual" value="{cut}"/>')
        return f'<Node>{predicate}{left}{right}</Node>'

    for tid in sorted(by_tree):
        tree = by_tree[tid]
        root = min(tree)  # MLlib numbers the root 0 and children after their parent
        out.append(f'<Segment id="{tid}"><True/><TreeModel functionName="regression" '
                   f'splitCharacteristic="binarySplit">{render(tree, root, weights[tid], "<True/>")}'
                   '</TreeModel></Segment>')
    out.append('</Segmentation>')
    out.append('<Output><OutputField name="probability_1" optype="continuous" dataType="double" '
               'feature="probability" value="1"/></Output>')
    out.append('</MiningModel></PMML>')
    return "\n".join(out).encode("utf-8")


def export_pmml(spark: SparkSession, saved_path: str, features: Sequence[str], target: str) -> bytes:
    """PMML bytes of a saved scaled ensemble."""
    nodes = node_table(spark, saved_path).collect()
    weights = {int(r["tree_id"]): float(r["weight"]) for r in nodes}
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in
              spark.read.parquet(os.path.join(saved_path, "scaler")).collect()}
    return to_pmml(nodes, weights, features, bounds, target)
