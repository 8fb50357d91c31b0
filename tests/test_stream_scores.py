"""Batches scored as a stream: restarts, copies, unusable rows and rewritten files."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import logistic
from propensity.plans import catalog
from propensity.sources import raw, store


def test_each_customer_is_scored_once(spark, sf0001, tmp_path):
    data = str(tmp_path)
    raw.logit_models(spark, sf0001).write.parquet(raw.table_path(data, "logit_models"))
    feed = raw.table_path(data, "scoring_batches")
    batches = spark.read.schema(raw.SCORING_BATCHES).parquet(raw.table_path(sf0001, "scoring_batches"))
    early = F.col("cust_id") % 2 == 0
    batches.where(early).write.parquet(feed)
    first = {r.cust_id: r for r in catalog.stream_batch_scores(spark, data).collect()}
    # the rest arrives with copies of earlier rows, an infinite value (made up) and without one column
    (batches.where(~early).unionByName(batches.where(early)).write.mode("append").parquet(feed))
    odd = batches.limit(2).withColumn("cust_id", F.col("cust_id") + 10**12)
    odd.withColumn("ck_avg_bal", F.lit(math.inf)).write.mode("append").parquet(feed)
    odd.withColumn("cust_id", F.col("cust_id") + 10**12).drop("income_bins").write.mode("append").parquet(feed)
    catalog.training_profile(spark, sf0001)
    got = {r.cust_id: r for r in catalog.stream_batch_scores(spark, data).collect()}
    profiled = store.read_table(spark, catalog._stored(spark, "batch_profiles"))
    assert profiled.select("batch_date").distinct().count() == len({r.batch_date for r in got.values()})
    assert all(got[k] == r for k, r in first.items())

    version = catalog.default_logit_version(spark, data)
    coefs = logistic.coefficients_of(raw.logit_models(spark, data), version)
    expected = {}
    for r in batches.collect():
        values = [r[t] for t in coefs if t != ms.INTERCEPT]
        if all(v is not None and math.isfinite(v) for v in values):
            z = coefs.get(ms.INTERCEPT, 0.0) + sum(b * r[t] for t, b in coefs.items() if t != ms.INTERCEPT)
            expected[r.cust_id] = (r.batch_date, 1 / (1 + math.exp(-z)))
    assert got.keys() == expected.keys() and 0 < len(first) < len(got)
    for k, (day, p) in expected.items():
        assert got[k].batch_date == day and abs(got[k].Probability - p) < 1e-9 and got[k].cc_acct_ind == int(got[k].Probability > 0.5)


def test_a_rewritten_file_is_read_again(spark, sf0001, tmp_path):
    data = str(tmp_path)
    target = raw.table_path(data, "bank_transactions")
    rows = raw.transactions(spark, sf0001)

    def rewrite(part):
        table = part.toPandas()
        table.to_parquet(target, coerce_timestamps="us")
        return len(table)

    for part in (rows.limit(10), rows):
        expected = rewrite(part)
        assert os.path.isfile(target)
        assert sum(r.transactions for r in catalog.stream_account_activity(spark, data).collect()) == expected
