"""Choosing the model to score with.

Every stored logistic version and every readable imported model scores the
same customers; each is then judged over all cutoffs at once, by the area under
its ROC curve and by its greatest gap between card holders and others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import logistic, pmml
from propensity.sources import store

MODEL = ["model_kind", "model_version"]
AUC_TOLERANCE = 1e-9


def log_odds(rows: DataFrame, versions: Mapping[str, Mapping[str, float]],
             models: DataFrame) -> DataFrame:
    """``model_kind, model_version, cc_acct_ind, s``: each row's log-odds under
    each model that can score it: the logistic ``versions`` and the readable
    imported ``models``.  One pass over the rows; two when the imported ensembles
    are too large for native expressions."""
    def scored(kind: str, version: str, s):
        return F.struct(F.lit(kind).alias("model_kind"), F.lit(version).alias("model_version"), s.alias("s"))

    structs = [scored("logistic", v, logistic.linear_predictor(c)) for v, c in sorted(versions.items())]
    specs = pmml.small_specs(models)
    large = specs is None or sum(pmml.count_nodes(s) for s in specs.values()) > pmml.MAX_EXPRESSION_NODES
    source = rows
    if not large:
        structs += [scored("imported", v, F.when(pmml.inputs_not_null(s), pmml.margin(s))) for v, s in sorted(specs.items())]
        source = pmml.with_derived(rows, list(specs.values()))
    parts = []
    if structs:
        parts.append(source.select(ms.TARGET, F.explode(F.array(*structs)).alias("m"))
                           .select("m.model_kind", "m.model_version", ms.TARGET, "m.s"))
    if large:
        found = (pmml.score_groups(rows, models, [ms.TARGET], with_margin=True) if specs is None
                 else pmml.score_batches(rows, specs, [ms.TARGET], with_margin=True))
        parts.append(found.select(F.lit("imported").alias("model_kind"), "model_version", ms.TARGET, F.col("margin").alias("s")))
    if not parts:
        return rows.sparkSession.createDataFrame([], f"model_kind string, model_version string, {ms.TARGET} int, s double")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.where(F.col("s").isNotNull() & ~F.isnan("s")).withColumn("s", F.round("s", 9))


def ranking_quality(scored: DataFrame, work_dir: str) -> DataFrame:
    """``model_kind, model_version, n, auc, ks`` of the scored rows.

    Rows are first counted per model and score.  The counts are dealt to tasks
    by ranges of the score and written to ``work_dir``; the rows below a score
    are then those of all lower ranges plus a running sum inside its own range,
    so that no task holds a whole model's scores.
    """
    y = F.col(ms.TARGET)
    counts = scored.groupBy(*MODEL, "s").agg(F.count_if(y == 1).alias("held"), F.count_if(y == 0).alias("free"))
    ranges = store.materialize(counts.repartitionByRange(*MODEL, "s").withColumn("_range", F.spark_partition_id()), work_dir)
    # One row per model and range: both windows below stay small.
    earlier = Window.partitionBy(*MODEL).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*MODEL)
    sizes = (ranges.groupBy(*MODEL, "_range").agg(F.sum("held").alias("h"), F.sum("free").alias("f"))
                   .select(*MODEL, "_range", F.sum("h").over(whole).alias("holders"), F.sum("f").over(whole).alias("others"),
                           F.coalesce(F.sum("h").over(earlier), F.lit(0)).alias("h0"),
                           F.coalesce(F.sum("f").over(earlier), F.lit(0)).alias("f0")))
    upto = Window.partitionBy(*MODEL, "_range").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    running = (ranges.withColumns({"h": F.sum("held").over(upto), "f": F.sum("free").over(upto)})
                     .join(sizes, [*MODEL, "_range"])
                     .withColumns({"h": F.col("h") + F.col("h0"), "f": F.col("f") + F.col("f0")}))
    # Pairs won by a holder with this score: others below, and half of the equal ones.
    won = F.col("held").cast("double") * (F.col("f") - F.col("free") / 2)
    gap = F.abs(F.try_divide(F.col("h"), F.col("holders")) - F.try_divide(F.col("f"), F.col("others")))
    pairs = F.col("holders").cast("double") * F.col("others")
    return (running.groupBy(*MODEL, "holders", "others")
                   .agg(F.sum(F.col("held") + F.col("free")).alias("n"), F.sum(won).alias("won"), F.max(gap).alias("ks"))
                   .select(*MODEL, "n", F.try_divide(F.col("won"), pairs).alias("auc"), "ks"))


def champion(quality: DataFrame, models: DataFrame) -> DataFrame:
    """All of ``models`` with their quality and whether each is the one chosen:
    the highest area, or the smallest version of those that equal it."""
    full = models.join(quality, MODEL, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    # One row per model, so unpartitioned windows are cheap here.
    best = F.max("auc").over(Window.partitionBy(F.lit(1)))
    level = F.coalesce(F.col("auc") >= best - F.lit(AUC_TOLERANCE), F.lit(False))
    place = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("_level"), "model_version", "model_kind"))
    return (full.withColumn("_level", level).withColumn("chosen", F.col("_level") & (place == 1))
                .select(*MODEL, "n", "auc", "ks", "chosen"))
