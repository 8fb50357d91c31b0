"""Binary logistic regression: fit, report, store-friendly coefficient tables,
and scoring.

Fitting uses MLlib's ``GeneralizedLinearRegression`` (binomial family, logit
link, IRLS): the normal equations are aggregated across executors each
iteration and only the small coefficient system is solved on the driver.
Unlike ``LogisticRegression`` it reports standard errors.

Scoring turns a coefficient table into one native expression
``1 / (1 + exp(-(b0 + sum b_j x_j)))``: no join, no shuffle, no Python in the
row path.  A row with a null among the model's terms is not scored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.exprs import sigmoid
from propensity.model_spec import INTERCEPT

COEFFICIENT_SCHEMA = ("term string, coefficient double, std_error double, z double, "
                      "p_value double, odds_ratio double")
REPORT_SCHEMA = ("n_rows bigint, null_log_likelihood double, log_likelihood double, "
                 "lr_chi_square double, df int, mcfadden_r2 double, aic double, "
                 "iterations int, converged boolean")


# ---------------------------------------------------------------- scoring

def coefficients_of(models: DataFrame, version: str) -> dict[str, float]:
    """``term -> coefficient`` of one stored version (model-sized)."""
    rows = (models.where(F.col("model_version") == F.lit(version))
                  .select("term", "coefficient").collect())
    if not rows:
        raise ValueError(f"model version {version!r} not found")
    return {r["term"]: float(r["coefficient"]) for r in rows}


def versions_of(models: DataFrame) -> dict[str, dict[str, float]]:
    """All versions' coefficients, for scoring every version side by side."""
    terms = F.map_from_entries(F.collect_set(F.struct("term", "coefficient"))).alias("terms")
    return {r["model_version"]: r["terms"] for r in models.groupBy("model_version").agg(terms).collect()}


def linear_predictor(coefs: Mapping[str, float]) -> Column:
    """``b0 + sum b_j * x_j``; null when any term's column is null."""
    z = F.lit(float(coefs.get(INTERCEPT, 0.0)))
    for term, b in sorted(coefs.items()):
        if term != INTERCEPT:
            z = z + F.lit(float(b)) * F.col(term).cast("double")
    return z


def probability(coefs: Mapping[str, float]) -> Column:
    return sigmoid(linear_predictor(coefs))


def score(df: DataFrame, coefs: Mapping[str, float], keep: Sequence[str],
          prob_col: str = "Probability", class_col: str = "pred",
          threshold: float = 0.5) -> DataFrame:
    """``keep`` columns, probability and 0/1 class (1 when probability > threshold)
    for every row with no null among the model's terms."""
    p = probability(coefs)
    return (df.select(*[F.col(k) for k in keep], p.alias(prob_col))
              .where(F.col(prob_col).isNotNull())
              .withColumn(class_col, (F.col(prob_col) > F.lit(threshold)).cast("int")))


def terms_not_null(coefs: Mapping[str, float]) -> Column:
    cond = F.lit(True)
    for term in coefs:
        if term != INTERCEPT:
            cond = cond & F.col(term).isNotNull()
    return cond


# ---------------------------------------------------------------- fitting

class LogisticFit:
    """A fitted model: coefficient table rows and the fit report."""

    def __init__(self, coefficients: list[tuple], report: dict):
        self.coefficient_rows = coefficients
        self.report = report
        self.left_out: list[str] = []

    @property
    def coefficients(self) -> dict[str, float]:
        return {r[0]: r[1] for r in self.coefficient_rows}

    def coefficient_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows, COEFFICIENT_SCHEMA)

    def report_table(self, spark) -> DataFrame:
        r = self.report
        return spark.createDataFrame([(
            r["n_rows"], r["null_log_likelihood"], r["log_likelihood"], r["lr_chi_square"],
            r["df"], r["mcfadden_r2"], r["aic"], r["iterations"], r["converged"])], REPORT_SCHEMA)


def _normal_two_sided(z: float | None) -> float | None:
    if z is None or math.isnan(z) or math.isinf(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def fit(df: DataFrame, features: Sequence[str], label: str, positive=1,
        max_iter: int = 25, tol: float = 1e-8) -> LogisticFit:
    """Unpenalised maximum-likelihood logistic regression with an intercept.

    Rows with a null feature or label are dropped.  ``positive`` is the label
    value modelled as 1.  A feature that is constant over the fitted rows says
    nothing beside the intercept and would leave no term a standard error: it
    is left out of the model, logged, and named in the fit's ``left_out``.
    """
    features = list(features)
    rows = (df.where(F.col(label).isNotNull())
              .where(F.lit(True) if not features else
                     F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features)))
              .select(*[F.col(c).cast("double").alias(c) for c in features],
                      (F.col(label) == F.lit(positive)).cast("double").alias("_y")))
    if features:
        ranges = rows.agg(*[(F.min(c) == F.max(c)).alias(c) for c in features]).first()
        left_out = [c for c in features if ranges[c]]
        if left_out:
            logging.getLogger(__name__).warning("constant features left out of the model: %s", ", ".join(left_out))
            features = [c for c in features if c not in left_out]
    else:
        left_out = []
    # IRLS passes over the rows once per iteration: keep the assembled rows
    # cached for the fit (lost blocks are recomputed from lineage).
    assembled = (VectorAssembler(inputCols=features, outputCol="_x").transform(rows)
                 .select("_x", "_y").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_x",
                                          labelCol="_y", maxIter=max_iter, tol=tol, regParam=0.0,
                                          fitIntercept=True, linkPredictionCol="_eta")
        model = glr.fit(assembled)
        result = _fitted(model, assembled, features, max_iter)
        result.left_out = left_out
        return result
    finally:
        assembled.unpersist()


def _fitted(model, assembled: DataFrame, features: Sequence[str], max_iter: int) -> "LogisticFit":
    summary = model.summary
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    names = list(features) + [INTERCEPT]
    try:
        std_errors = [float(s) for s in summary.coefficientStandardErrors]
    except UnsupportedOperationException:  # singular information matrix: no standard errors exist
        std_errors = [None] * len(names)
    table = []
    for name, b, se in zip(names, coefs, std_errors):
        z = (b / se) if se not in (None, 0.0) and not math.isnan(se) else None
        table.append((name, b, se, z, _normal_two_sided(z), _safe_exp(b)))
    table = [table[-1]] + table[:-1]  # intercept first
    iterations = int(summary.numIterations)
    report = fit_report(model.transform(assembled), "_y", "_eta", len(features),
                        iterations, iterations < max_iter)
    return LogisticFit(table, report)


def _safe_exp(x: float) -> float | None:
    try:
        return math.exp(x)
    except OverflowError:
        return float("inf")


def fit_report(scored: DataFrame, label: str, eta: str, n_features: int,
               iterations: int, converged: bool) -> dict:
    """Goodness of fit from one aggregate over the scored training rows.

    The log-likelihood uses the linear predictor ``eta`` in the stable form
    ``y * eta - log(1 + exp(eta))``, exact even where the fitted probability
    rounds to 0 or 1."""
    y, z = F.col(label), F.col(eta)
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("n1"),
        F.sum(y * z - softplus).alias("ll"),
    ).first()
    n, n1, ll = int(row["n"]), float(row["n1"] or 0.0), float(row["ll"] or 0.0)
    n0 = n - n1
    null_ll = 0.0
    if n > 0:
        for k in (n1, n0):
            if k > 0:
                null_ll += k * math.log(k / n)
    return {
        "n_rows": n,
        "null_log_likelihood": null_ll,
        "log_likelihood": ll,
        "lr_chi_square": 2.0 * (ll - null_ll),
        "df": n_features,
        "mcfadden_r2": (1.0 - ll / null_ll) if null_ll != 0 else None,
        "aic": 2.0 * (n_features + 1) - 2.0 * ll,
        "iterations": iterations,
        "converged": bool(converged),
    }


def store_rows(fit_: LogisticFit, version: str) -> list[tuple]:
    """``(model_version, term, coefficient)`` rows for a model store."""
    return [(version, term, coef) for term, coef, *_ in fit_.coefficient_rows]
