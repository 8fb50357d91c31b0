"""The card forecast: fitted optimum, stored results and tables without openings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.plans import campaigns, catalog
from propensity.plans import features as feat
from propensity.sources import raw, store


def test_forecast_is_the_likelihood_optimum(spark, sf001):
    got = {r.cust_id: r.Probability for r in catalog.forecast_card_openings(spark, sf001).collect()}
    tables = [read(spark, sf001) for read in (raw.customers, raw.accounts, raw.transactions)]
    day = dt.date(2021, 12, 31)
    assert got.keys() == {r.cust_id for r in campaigns.card_openings(*tables, first=day, last=day).collect()}
    coefs = {r.term: r.coefficient for r in store.read_versions(spark, catalog._stored(spark, "card_opening_models"),
                                                                version="card_openings").collect()}
    rows = campaigns.with_demographics(campaigns.card_openings(*tables), feat.transform_customers(tables[0])).toPandas()
    terms = [t for t in coefs if t != ms.INTERCEPT]
    x = rows[terms].to_numpy(dtype=float)
    p = 1 / (1 + np.exp(-(coefs[ms.INTERCEPT] + x @ np.array([coefs[t] for t in terms]))))
    # at the optimum, residuals are orthogonal to the intercept and to every feature
    miss = rows["opens_card"].to_numpy() - p
    assert abs(miss.sum()) < 1e-3 and np.abs(miss @ (x / np.abs(x).max(axis=0))).max() < 1e-3
    quality = store.read_json_document(spark, catalog._stored(spark, "card_opening_metrics/card_openings"))
    assert 0 <= quality["AUC"] <= 1 and set(quality) == {"Accuracy", "Recall", "Precision", "f1-score", "AUC"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_small_tables_give_probabilities(spark, request, folder):
    rows = catalog.forecast_card_openings(spark, request.getfixturevalue(folder)).collect()
    assert all(0 <= r.Probability <= 1 for r in rows)


def test_without_openings_the_share_is_forecast(spark):
    empty = spark.createDataFrame([], "opens_card int, " + ", ".join(f"{c} double" for c in campaigns.OPENING_FEATURES))
    assert campaigns.fit_openings(empty) == {ms.INTERCEPT: 0.0}
    none = spark.range(9).select(F.lit(0).alias("opens_card"), *[F.lit(1.0).alias(c) for c in campaigns.OPENING_FEATURES])
    assert list(campaigns.fit_openings(none)) == [ms.INTERCEPT] and campaigns.fit_openings(none)[ms.INTERCEPT] < 0
