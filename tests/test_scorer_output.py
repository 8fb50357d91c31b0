"""Parsing external scorer results.  The documents are made up for the test,
including the malformed ones."""

from __future__ import annotations

import datetime as dt

from propensity.operators import scorer

T0 = dt.datetime(2022, 1, 1)

DOCS = [
    (1, '{"predicted_cc_acct_ind": 1, "probability_1": 0.9}', "kept", 1),
    (2, '{"predicted_cc_acct_ind": "0"}', "kept", 0),
    (3, '{ "probability_1" : 0.2 ,\n "predicted_cc_acct_ind" : 1.0 }', "kept", 1),
    (4, '{"predicted_cc_acct_ind": 0.7}', "not_0_or_1", None),
    (5, '{"predicted_cc_acct_ind": 2}', "not_0_or_1", None),
    (6, '{"Predicted_CC_Acct_Ind": 1}', "missing_key", None),
    (7, '{"probability_1": 0.4}', "missing_key", None),
    (8, '{"predicted_cc_acct_ind": 0, "probability_1": ', "malformed", None),
    (9, None, "null", None),
    (10, '[1, 0]', "malformed", None),
    (11, '{"predicted_cc_acct_ind": true}', "not_0_or_1", None),
    (12, '{"predicted_cc_acct_ind": null}', "not_0_or_1", None),
]


def _rows(spark, docs):
    return spark.createDataFrame([("v1", k, d, T0) for k, d, *_ in docs],
                                 "model_version string, cust_id long, score_result string, scored_at timestamp")


def test_reasons_and_classes(spark):
    df = _rows(spark, DOCS)
    got = {r["cust_id"]: (r["reason"], r["cls"]) for r in df.select(
        "cust_id", scorer.reason(df["score_result"]).alias("reason"),
        scorer.predicted_class(df["score_result"]).alias("cls")).collect()}
    assert got == {k: (reason, cls) for k, _, reason, cls in DOCS}


def test_reason_counts_zero_filled(spark):
    counts = {r["reason"]: r["row_count"] for r in scorer.reason_counts(_rows(spark, DOCS)).collect()}
    assert counts == {"kept": 3, "not_0_or_1": 4, "missing_key": 2, "malformed": 2, "null": 1}


def test_latest_valid_prediction_wins_in_any_order(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [("v1", 1, '{"predicted_cc_acct_ind": 0}', T0),
            ("v1", 1, '{"predicted_cc_acct_ind": 1}', later),
            ("v1", 1, '{"predicted_cc_acct_ind": 7}', later + dt.timedelta(days=1)),
            ("v1", 2, '{"predicted_cc_acct_ind": 0}', T0),
            ("v1", 2, '{"predicted_cc_acct_ind": 1}', T0)]
    schema = "model_version string, cust_id long, score_result string, scored_at timestamp"
    for ordered in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordered, schema).repartition(3)
        got = {r["cust_id"]: (r["scored_at"], r["y_pred"])
               for r in scorer.latest_per_customer(scorer.valid_predictions(df)).collect()}
        assert got == {1: (later, 1), 2: (T0, 1)}
