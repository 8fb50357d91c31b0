"""Model diagnostics: success counts at many cutoffs and near-dependencies.

Both reduce the data to a fixed-size summary in one distributed aggregate
(80 conditional counts; a 24 x 24 cross-product matrix).  Only that summary
reaches the driver, where the small eigen-decomposition runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.model_spec import COND_INDEX_THRESHOLD, INTERCEPT, VARIANCE_PROP_THRESHOLD

DEFAULT_CUTOFFS = [round(0.05 * i, 2) for i in range(20)]


def threshold_table(scored: DataFrame, actual: str, prob: str,
                    cutoffs: Sequence[float] = DEFAULT_CUTOFFS) -> DataFrame:
    """``(cutoff, tp, fp, fn, tn)``: a row is predicted positive when prob > cutoff."""
    y, p = F.col(actual), F.col(prob)
    aggs = []
    for i, c in enumerate(cutoffs):
        pos = p > F.lit(float(c))
        aggs += [F.count_if((y == 1) & pos).alias(f"tp{i}"), F.count_if((y == 0) & pos).alias(f"fp{i}"),
                 F.count_if((y == 1) & ~pos).alias(f"fn{i}"), F.count_if((y == 0) & ~pos).alias(f"tn{i}")]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"))
        for i, c in enumerate(cutoffs)]))
    return wide.select(rows.alias("r")).select(
        "r.cutoff", *[F.col(f"r.{c}").cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")])


def cross_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """``X'X`` of the design (an all-ones intercept column first): one matrix
    product per Arrow batch, added up inside each task and then by Spark.  A
    null adds nothing."""
    k = len(columns) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            values = [c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
            x = np.column_stack([batch.column(0).to_numpy(zero_copy_only=False), *values])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    design = df.select(F.lit(1.0).alias("x0"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns, 1)])
    sums = design.mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(k * k)
    for row in sums.collect():  # one row for each pair of columns
        gram[row["cell"]] = row["value"]
    return gram.reshape(k, k)


def near_dependencies(gram: np.ndarray, terms: Sequence[str],
                      cond_threshold: float = COND_INDEX_THRESHOLD,
                      prop_threshold: float = VARIANCE_PROP_THRESHOLD) -> list[tuple]:
    """Belsley-Kuh-Welsch collinearity diagnostics from a cross-product matrix.

    Columns are scaled to unit length; component 1 has the largest
    eigenvalue.  Returns ``(component, eigenvalue, condition_index, term,
    variance_proportion, flagged)`` rows.
    """
    lengths = np.sqrt(np.diag(gram))
    lengths[lengths == 0] = 1.0
    scaled = gram / np.outer(lengths, lengths)
    eigvals, eigvecs = np.linalg.eigh(scaled)
    order = np.argsort(eigvals)[::-1]
    eigvals, eigvecs = eigvals[order], eigvecs[:, order]
    lam_max = eigvals[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        cond = np.sqrt(lam_max / eigvals)
        phi = eigvecs ** 2 / eigvals[np.newaxis, :]
        props = phi / phi.sum(axis=1, keepdims=True)
    out = []
    for k in range(len(eigvals)):
        flagged = bool(cond[k] > cond_threshold and int((props[:, k] > prop_threshold).sum()) >= 2)
        for j, term in enumerate(terms):
            out.append((k + 1, float(eigvals[k]), float(cond[k]), term, float(props[j, k]), flagged))
    return out


def near_dependency_report(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Collinearity report of intercept plus ``features`` over rows without nulls."""
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features)))
    gram = cross_products(rows, features)
    table = near_dependencies(gram, [INTERCEPT] + list(features))
    return df.sparkSession.createDataFrame(
        table, "component int, eigenvalue double, condition_index double, term string, "
               "variance_proportion double, flagged boolean")
