"""Using the model: whom to contact, why a customer scored as they did, and
the training set of a model that looks ahead.

* :func:`contact_list` ranks the customers who own no card by their modelled
  probability of opening one.
* :func:`explanations` splits each customer's score into one contribution per
  feature.
* :func:`card_openings` describes customers without a card at each month-end
  by what was known then, and tells whether they opened one in the next year.
* :func:`fit_openings` learns from those rows who will open a card, and
  :func:`opening_quality` measures such a model on a later snapshot.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.model_spec import FEATURES, INTERCEPT, TARGET
from propensity.operators import logistic, metrics
from propensity.plans import champion
from propensity.sources import store

#: Model inputs that describe the person rather than their accounts.
DEMOGRAPHICS = FEATURES[:FEATURES.index("oh_resident_ind") + 1]
OPENING_FEATURES = ["sv_acct_ind", "trans_cnt", "ck_avg_tran_amt", *DEMOGRAPHICS]


def has_type(acct_type: Column, code: str) -> Column:
    """Whether an account type is ``code``, outer spaces and letter case aside."""
    return F.coalesce(acct_type.rlike(rf"\A *(?i:{code}) *\z"), F.lit(False))


# ------------------------------------------------------------ contact list

def contact_list(scored: DataFrame, customers: DataFrame, accounts: DataFrame, work_dir: str) -> DataFrame:
    """``position, cust_id, first_name, last_name, Probability`` of the scored
    customers who own no card account, active or not.

    Positions count from 1 by falling probability; equal ones share one.  The
    rows are dealt to tasks by ranges of the probability and written to
    ``work_dir``; a position is then the row's rank in its range plus the rows
    of all higher ranges, so that no task sorts the whole list.
    """
    holders = accounts.where(has_type(F.col("acct_type"), "CC")).select("cust_id")
    listed = (scored.select("cust_id", "Probability").join(holders, "cust_id", "left_anti")
                    .join(customers.select("cust_id", "first_name", "last_name"), "cust_id"))
    ranges = store.materialize(listed.repartitionByRange(F.desc("Probability"))
                                     .withColumn("_range", F.spark_partition_id()), work_dir)
    # One row per range, so an unpartitioned window is cheap here.
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    sizes = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
                   .select("_range", before.alias("_before")))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.desc("Probability")))
    return (ranges.withColumn("_rank", within).join(sizes, "_range")
                  .select((F.col("_before") + F.col("_rank")).alias("position"), "cust_id",
                          "first_name", "last_name", "Probability"))


# ------------------------------------------------------------ explanations

def explanations(rows: DataFrame, train: DataFrame, coefs: Mapping[str, float]) -> DataFrame:
    """``cust_id, term, feature_value, contribution, reason_rank`` for every
    row that the model scores and every term but the intercept.

    A contribution is the coefficient times the value's distance from its mean
    over the training rows that the model can score, in log-odds.  Reasons are
    ranked inside each row's own array, so no customer row is shuffled.
    """
    terms = sorted(t for t in coefs if t != INTERCEPT)
    usable = logistic.terms_not_null(coefs)
    means = train.where(usable).agg(*[F.avg(F.col(t).cast("double")).alias(t) for t in terms]).first()
    reasons = []
    for t in terms:
        value = F.col(t).cast("double")
        contribution = F.lit(float(coefs[t])) * (value - F.lit(means[t]).cast("double"))
        # sorting by the negated contribution, then by the term, gives the ranks
        reasons.append(F.struct((-contribution).alias("down"), F.lit(t).alias("term"), value.alias("feature_value")))
    ranked = F.posexplode(F.array_sort(F.array(*reasons))).alias("place", "reason")
    return (rows.where(usable).select("cust_id", ranked)
                .select("cust_id", "reason.term", "reason.feature_value", (-F.col("reason.down")).alias("contribution"),
                        (F.col("place") + 1).cast("int").alias("reason_rank")))


# --------------------------------------------------------- training panel

def _month(date: Column) -> Column:
    """Months since year 0, so that calendar months can be subtracted."""
    return F.year(date) * 12 + F.month(date) - 1


def card_openings(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                  first: dt.date = dt.date(2019, 12, 31), last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """One row per month-end from ``first`` to ``last`` and customer who then
    had an account but no card: ``snapshot_date, cust_id, sv_acct_ind,
    trans_cnt, ck_avg_tran_amt, opens_card``.

    Only ``opens_card`` (a card account starts within the next 12 calendar
    months) depends on later rows.  Transactions are totalled per account and
    month before any join, so an account with very many postings reaches the
    join as a few rows, and each monthly total is then added to the 12
    snapshots whose year it lies in.
    """
    low, high = (F.lit(d.year * 12 + d.month - 1) for d in (first, last))
    start = _month(F.col("acct_start_date"))
    owned = (accounts.where(F.col("cust_id").isNotNull()).join(customers.select("cust_id"), "cust_id", "left_semi")
                     .select("acct_nbr", "cust_id", start.alias("start"),
                             *[has_type(F.col("acct_type"), code).alias(code) for code in ("CC", "SV", "CK")]))
    people = owned.groupBy("cust_id").agg(
        F.min("start").alias("start"), F.min(F.when(F.col("CC"), F.col("start"))).alias("card"),
        F.min(F.when(F.col("SV"), F.col("start"))).alias("savings"))
    people = (people.withColumns({"from": F.greatest("start", low), "to": F.least(high, F.col("card") - 1)})
                    .where(F.col("from") <= F.col("to"))
                    .select("cust_id", "card", "savings", F.explode(F.sequence("from", "to")).alias("month")))

    monthly = (transactions.where(F.col("tran_date").isNotNull())
                           .groupBy("acct_nbr", _month(F.col("tran_date")).alias("posted"))
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("tran_amt").alias("amount"), F.count("tran_amt").alias("amounts")))
    activity = (monthly.join(owned.select("acct_nbr", "cust_id", "start", "CK"), "acct_nbr")
                       .withColumns({"from": F.greatest("posted", "start", low), "to": F.least(F.col("posted") + 11, high)})
                       .where(F.col("from") <= F.col("to"))
                       .withColumn("month", F.explode(F.sequence("from", "to")))
                       .groupBy("cust_id", "month")
                       .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("CK"), F.col("amount"))).alias("amount"),
                            F.sum(F.when(F.col("CK"), F.col("amounts"))).alias("amounts")))
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    return people.join(activity, ["cust_id", "month"], "left").select(
        month_end.alias("snapshot_date"), "cust_id", flag(F.col("savings") <= F.col("month")).alias("sv_acct_ind"),
        F.coalesce("n", F.lit(0)).cast("long").alias("trans_cnt"),
        F.try_divide(F.col("amount"), F.col("amounts")).alias("ck_avg_tran_amt"),
        flag(F.col("card") <= F.col("month") + 12).alias("opens_card"))


# ---------------------------------------------------------------- forecast

def with_demographics(panel: DataFrame, people: DataFrame) -> DataFrame:
    """Snapshot rows with their customer's demographic features; a customer
    without checking transactions has an average amount of 0."""
    return (panel.join(people.select("cust_id", *DEMOGRAPHICS), "cust_id")
                 .withColumn("ck_avg_tran_amt", F.coalesce("ck_avg_tran_amt", F.lit(0.0))))


def fit_openings(rows: DataFrame) -> dict[str, float]:
    """Coefficients of the probability that a customer opens a card within a
    year.  Without a card opened, or without anything else, in ``rows`` there is
    nothing to weigh the features by: the model is then the smoothed share of
    openings alone."""
    n, opened = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("opens_card"), F.lit(0))).first()
    if 0 < opened < n:
        coefs = logistic.fit(rows, OPENING_FEATURES, "opens_card").coefficients
        if all(math.isfinite(b) for b in coefs.values()):
            return coefs
    return {INTERCEPT: math.log((opened + 0.5) / (n - opened + 0.5))}


def opening_quality(rows: DataFrame, coefs: Mapping[str, float], work_dir: str) -> dict:
    """Metrics of a forecast on a snapshot whose outcome is known.  Few people
    open a card in a year, so the area under the ROC curve (``AUC``, null with
    one outcome only) says more than the classes at a cutoff of one half."""
    scored = logistic.score(rows, coefs, ["opens_card"])
    odds = rows.select(F.lit("logistic").alias("model_kind"), F.lit("").alias("model_version"),
                       F.col("opens_card").alias(TARGET), logistic.linear_predictor(coefs).alias("s"))
    ranked = champion.ranking_quality(odds, work_dir).first()
    classes = metrics.classification_metrics(scored, "opens_card", "pred").first()
    return store.metrics_document(metrics.as_dict(classes)) | {"AUC": ranked["auc"] if ranked else None}
