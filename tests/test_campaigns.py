"""Campaign, drift and model-cycle jobs against plain recomputation."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity.operators import logistic
from propensity.plans import campaigns, catalog, monitoring
from propensity.sources import raw, store


def _shift(year: int, month: int, by: int) -> dt.date:
    """The last day of the month ``by`` months later."""
    year, month = divmod(year * 12 + month - 1 + by, 12)
    return dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_card_openings(spark, request, folder):
    data = request.getfixturevalue(folder)
    people = {r.cust_id for r in raw.customers(spark, data).select("cust_id").collect()}
    owned, posted = defaultdict(list), defaultdict(list)
    for a in raw.accounts(spark, data).collect():
        if a.cust_id in people:
            owned[a.cust_id].append((a.acct_nbr, (a.acct_type or "").strip(" ").upper(), a.acct_start_date))
    for t in raw.transactions(spark, data).where("tran_date is not null").collect():
        posted[t.acct_nbr].append((t.tran_date, t.tran_amt))
    expected = {}
    for step in range(13):
        day, year_ago, year_on = (_shift(2019, 12, step + by) for by in (0, -12, 12))
        for person, accounts in owned.items():
            now = [a for a in accounts if a[2] <= day]
            if not now or any(kind == "CC" for _, kind, _ in now):
                continue
            rows = [(kind, amount) for nbr, kind, _ in now for when, amount in posted[nbr] if year_ago < when <= day]
            checking = [amount for kind, amount in rows if kind == "CK"]
            expected[day, person] = (
                int(any(kind == "SV" for _, kind, _ in now)), len(rows),
                sum(checking) / len(checking) if checking else None,
                int(any(kind == "CC" and day < start <= year_on for _, kind, start in accounts)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in catalog.card_opening_panel(spark, data).collect()}
    assert got.keys() == expected.keys() and expected
    for key, (savings, n, mean, opens) in expected.items():
        assert got[key][:2] == (savings, n) and got[key][3] == opens
        assert got[key][2] == (None if mean is None else pytest.approx(mean, abs=1e-6))


def test_contact_list_positions(spark, tmp_path):
    # probabilities, names and account types made up for the test, with ties
    scored = spark.createDataFrame([(i, (i % 7) / 10) for i in range(40)], "cust_id long, Probability double")
    people = spark.createDataFrame([(i, None if i == 3 else f"n{i}", "x") for i in range(40)],
                                   "cust_id long, first_name string, last_name string")
    accounts = spark.createDataFrame([(1, " cc"), (2, "CC "), (3, "CCX"), (4, None), (None, "CC")], "cust_id long, acct_type string")
    rows = campaigns.contact_list(scored, people, accounts, str(tmp_path / "list")).collect()
    assert {r.cust_id for r in rows} == set(range(40)) - {1, 2}
    for r in rows:
        assert r.position == 1 + sum(other.Probability > r.Probability for other in rows)
    assert next(r for r in rows if r.cust_id == 3).first_name is None


def test_contributions_sum_to_the_log_odds(spark):
    rows = spark.createDataFrame([(1, 1.0, 2), (2, 3.0, 2), (3, None, 1), (4, 2.0, 5)], "cust_id long, b double, a int")
    coefs = {ms.INTERCEPT: 0.5, "a": -1.0, "b": 2.0}
    got = campaigns.explanations(rows, rows.where("cust_id < 4"), coefs).orderBy("cust_id", "reason_rank").collect()
    assert [(r.cust_id, r.term, r.feature_value, r.contribution, r.reason_rank) for r in got] == [
        (1, "a", 2.0, 0.0, 1), (1, "b", 1.0, -2.0, 2), (2, "b", 3.0, 2.0, 1), (2, "a", 2.0, 0.0, 2),
        (4, "b", 2.0, 0.0, 1), (4, "a", 5.0, -3.0, 2)]


def test_batch_drift(spark):
    document = {"features": {
        "x": {"type": "continuous", "statistics": {"histogram": {"edges": [0.0, 1.0, 2.0], "values": [3, 1]}}},
        "f": {"type": "categorical", "statistics": {"frequency": {"0": 2, "1": 2}}},
        "gone": {"type": "categorical", "statistics": {"frequency": {"1": 4}}},
        "never": {"type": "categorical", "statistics": {"frequency": {}}}}}
    values = [("a", 0.5, 0), ("a", 2.0, 1), ("a", 7.0, 2), ("a", math.nan, 2), ("a", -1.0, None), ("b", None, 0), ("b", None, 1)]
    batches = spark.createDataFrame(values, "batch_date string, x double, f int")
    got = {(r[0], r[1]): r[2] for r in monitoring.batch_drift(batches, document, threshold=0.0).collect()}

    def index(base, seen):
        p, q = ({k: c.get(k, 0) / sum(c.values()) or 1e-4 for k in base | seen} for c in (seen, base))
        return sum((p[k] - q[k]) * math.log(p[k] / q[k]) for k in p)

    assert got == {
        ("a", "x"): pytest.approx(index(Counter({0: 3, 1: 1}), Counter([0, 1, -2, -1]))),
        ("a", "f"): pytest.approx(index(Counter({0: 2, 1: 2}), Counter([0, 1, 2, 2]))),
        ("a", "gone"): None, ("b", "gone"): None, ("b", "x"): None}


def test_constant_feature_is_left_out(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("x"), F.lit(3).alias("same"), (F.hash("id") % 2 == 0).cast("int").alias("y"))
    fitted = logistic.fit(rows, ["x", "same"], "y")
    assert fitted.left_out == ["same"] and fitted.report["df"] == 1
    assert all(r[2] > 0 for r in fitted.coefficient_rows)


def test_collinear_features_have_no_standard_errors(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("x"), (F.col("id") % 7 * 2).alias("twice"),
                                   (F.hash("id") % 2 == 0).cast("int").alias("y"))
    assert len(logistic.fit(rows, ["x", "twice"], "y").coefficient_rows) == 3


def test_model_cycle_on_catalog_names(spark, sf0001):
    names = dict(features="cycle_features", split_table="cycle_split", predictions="cycle_predictions", store_dir="cycle")
    first = sorted(map(tuple, catalog.run_model_cycle(spark, sf0001, **names).collect()))
    again = sorted(map(tuple, catalog.run_model_cycle(spark, sf0001, **names).collect()))
    complete = store.read_table(spark, "cycle_features").dropna(subset=ms.FEATURES)
    assert [r[0] for r in first] == sorted(r.cust_id for r in complete.select("cust_id").collect())
    assert [r[0] for r in first] == [r[0] for r in again]
    later = spark.newSession()
    sizes = later.table("bank_features_train_v").count(), later.table("bank_features_test_v").count()
    assert {r.term for r in store.read_versions(later, "cycle_models", version="cycle").collect()} >= {ms.INTERCEPT}
    assert store.read_versions(later, "cycle_models_rpt").count() == 1
    assert sum(sizes) == later.table("cycle_split").count() and min(sizes) > 0
