"""The running profile of batches against profiles of all their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity import session
from propensity.operators import profile
from propensity.plans import running_profile
from propensity.sources import raw


def test_summaries_add_up_to_a_profile_of_all_rows(spark, sf0001):
    batches = raw.scoring_batches(spark, sf0001).drop("q4_trans_cnt").persist()
    learn = raw.scoring_batches(spark, sf0001).where("cust_id % 3 = 0")
    entries = profile.profile(learn, ms.FEATURES, [], ms.CATEGORICAL_FEATURES)
    document, folder = profile.profile_document(entries, learn.count()), session.new_run_dir(spark, "summaries")
    dates = sorted(r[0] for r in batches.select("batch_date").distinct().collect())
    running_profile.take_batches(batches.where(F.col("batch_date") > dates[3]), document, folder)
    running_profile.take_batches(batches.where(F.col("batch_date") == dates[2]).limit(2), document, folder)  # cut short
    running_profile.take_batches(batches.where(F.col("batch_date") <= dates[3]), document, folder)
    got = {(r["batch_date"], r["column_name"]): r.asDict() for r in running_profile.running_profile(spark, folder, document).collect()}
    assert got.keys() == {(d, c) for d in dates for c in ms.FEATURES}
    edges = {e["column_name"]: e.get("edges") for e in entries}
    for date in (dates[0], dates[3], dates[-1]):
        rows = batches.where(F.col("batch_date") <= date).withColumn("q4_trans_cnt", F.lit(None).cast("long"))
        for c in ("ck_avg_bal", "sv_avg_bal"):  # here missing values may also be NaN or infinite
            rows = rows.withColumn(c, F.when(F.abs(c) < float("inf"), F.col(c)))
        for entry in profile.profile(rows, ms.FEATURES, [], ms.CATEGORICAL_FEATURES, edges):
            row = got[date, entry["column_name"]]
            for field, value in entry.items():
                if field != "group_name":
                    assert row[field] == (pytest.approx(value, rel=1e-6, abs=1e-6) if isinstance(value, float) else value), (date, entry["column_name"], field)
