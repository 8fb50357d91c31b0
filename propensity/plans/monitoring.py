"""Model monitoring: feature drift and score lift.

* :func:`feature_drift` compares each continuous model feature's
  distribution in a scoring batch with the training split, on the training
  histogram's bins (values outside the training range fall in extra under
  and over bins), as a population stability index
  ``PSI = sum((q - p) * ln(q / p))`` with ``p`` the training share and ``q``
  the batch share of each bin.  A share of 0 is replaced by ``EPSILON`` so the
  index stays finite.  Conventional reading: below 0.1 stable, 0.1 to 0.25
  moderate shift, above 0.25 major shift.
* :func:`batch_drift` compares all model features of each scoring batch with a
  stored training profile document and lists those that drifted.
* :func:`decile_lift` ranks scored customers into ten probability deciles
  (cut points from ``percentile_approx``, so no global sort) and reports
  each decile's size, mean probability, observed uptake rate and lift over
  the overall rate.

Both reduce the data with grouped aggregates; only per-bin counts reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import profile

EPSILON = 1e-4
MODERATE_SHIFT = 0.1
MAJOR_SHIFT = 0.25


def _shares(counts: dict) -> list[float]:
    cells = [counts["under"], *counts["counts"], counts["over"]]
    total = sum(cells)
    return [c / total if total else 0.0 for c in cells]


def psi(expected: Sequence[float], actual: Sequence[float], epsilon: float = EPSILON) -> float:
    """Population stability index of two bin-share vectors."""
    total = 0.0
    for p, q in zip(expected, actual):
        p, q = max(p, epsilon), max(q, epsilon)
        total += (q - p) * math.log(q / p)
    return total


def feature_drift(train: DataFrame, batch: DataFrame,
                  columns: Sequence[str] = ms.CONTINUOUS_FEATURES) -> DataFrame:
    """``(column_name, bins, training_rows, batch_rows, psi, shift)`` per column."""
    columns = list(columns)
    stats = profile.univariate(train, columns)
    edges = {c: profile.histogram_edges(stats[c]["min"], stats[c]["max"], profile._integral(train, c))
             for c in columns}
    base = profile.histogram_counts(train, edges)
    now = profile.histogram_counts(batch, edges)
    rows = []
    for c in columns:
        if edges[c] is None:
            rows.append((c, 0, 0, int(sum(now[c]["counts"] or [])), None, None))
            continue
        index = psi(_shares(base[c]), _shares(now[c]))
        shift = "major" if index > MAJOR_SHIFT else "moderate" if index > MODERATE_SHIFT else "stable"
        rows.append((c, len(edges[c]) - 1,
                     sum(base[c]["counts"]) + base[c]["under"] + base[c]["over"],
                     sum(now[c]["counts"]) + now[c]["under"] + now[c]["over"], index, shift))
    return train.sparkSession.createDataFrame(
        rows, "column_name string, bins int, training_rows bigint, batch_rows bigint, "
              "psi double, shift string")


def _bin(column: str, body: Mapping) -> Column:
    """The profile's bin of a value, as text; null for a missing value."""
    value = F.col(column)
    if body["type"] == "categorical":
        return value.cast("string")
    edges = body["statistics"]["histogram"]["edges"]
    number = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    return profile.bin_index(number, edges).cast("string")


def _profile_counts(body: Mapping) -> dict[str, int]:
    if body["type"] == "categorical":
        return body["statistics"]["frequency"]
    return {str(i): n for i, n in enumerate(body["statistics"]["histogram"]["values"] or [])}


def batch_drift(batches: DataFrame, document: Mapping, threshold: float = MAJOR_SHIFT,
                by: str = "batch_date") -> DataFrame:
    """``(batch_date, column_name, psi)`` of each batch's features whose index
    against the training profile ``document`` is above ``threshold``.

    Values outside the training range have bins of their own, and so has each
    value of a categorical feature.  A feature without any value in a batch,
    or missing from the table, is listed with a null index; one without any
    value in the profile is left out.  The batches are read once and reduced
    to counts per batch, feature and bin.
    """
    spark = batches.sparkSession
    known = {c: body for c, body in document["features"].items() if sum(_profile_counts(body).values())}
    if not known:
        return spark.createDataFrame([], f"{by} {batches.schema[by].dataType.simpleString()}, column_name string, psi double")
    cells = [F.struct(F.lit(c).alias("column_name"),
                      (_bin(c, body) if c in batches.columns else F.lit(None).cast("string")).alias("bin"))
             for c, body in known.items()]
    counts = (batches.select(by, F.explode(F.array(*cells)).alias("cell")).select(by, "cell.column_name", "cell.bin")
                     .groupBy(by, "column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    baseline = spark.createDataFrame(
        [(c, b, n / sum(_profile_counts(body).values())) for c, body in known.items() for b, n in _profile_counts(body).items()],
        "column_name string, bin string, q double")
    # A profile bin that the batch lacks needs a row too.
    groups = counts.groupBy(by, "column_name").agg(F.sum(F.when(F.col("bin").isNotNull(), F.col("n"))).alias("total"))
    bins = (groups.join(baseline, "column_name").select(by, "column_name", "bin", "q", F.lit(0).cast("long").alias("n"))
                  .unionByName(counts.where(F.col("bin").isNotNull()).withColumn("q", F.lit(0.0)))
                  .groupBy(by, "column_name", "bin").agg(F.sum("q").alias("q"), F.sum("n").alias("n")))
    share = lambda x: F.when(x == 0, F.lit(EPSILON)).otherwise(x)
    p, q = share(F.col("n") / F.col("total")), share(F.col("q"))
    return (bins.join(groups, [by, "column_name"])
                .groupBy(by, "column_name").agg(F.sum((p - q) * F.ln(p / q)).alias("psi"))
                .where(F.col("psi").isNull() | (F.col("psi") > threshold)))


def decile_lift(scored: DataFrame, prob: str = "Probability", actual: str = ms.TARGET,
                accuracy: int = 10_000) -> DataFrame:
    """``(decile, customers, mean_probability, uptake_rate, lift)``; decile 1
    holds the highest probabilities.  Rows without a label count in size and
    mean probability but not in the uptake rate."""
    cuts = scored.agg(F.percentile_approx(prob, [i / 10 for i in range(1, 10)], accuracy)).first()[0]
    cuts = cuts or []
    decile = F.lit(10)
    for i, cut in enumerate(cuts, start=1):
        decile = decile - F.when(F.col(prob) > F.lit(cut), F.lit(1)).otherwise(F.lit(0))
    per = (scored.select(decile.alias("decile"), F.col(prob).alias("p"),
                         F.col(actual).cast("double").alias("y"))
                 .groupBy("decile")
                 .agg(F.count(F.lit(1)).alias("customers"), F.avg("p").alias("mean_probability"),
                      F.avg("y").alias("uptake_rate"), F.sum("y").alias("uptakes"),
                      F.count("y").alias("labelled")))
    # At most ten rows: the overall rate over an unpartitioned window is cheap.
    overall = F.sum("uptakes").over(Window.partitionBy()) / F.sum("labelled").over(Window.partitionBy())
    return per.select("decile", F.col("customers").cast("long"), "mean_probability", "uptake_rate",
                      F.try_divide(F.col("uptake_rate"), overall).alias("lift"))
