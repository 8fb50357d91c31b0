"""Entry points over a folder of raw bank tables.

Every function takes a ``SparkSession`` and the folder holding the raw
Parquet tables (``bank_customer``, ``bank_accounts``, ``bank_transactions``,
``scorer_output``, ``logit_models``, ``model_registry``) and returns a
DataFrame.  Jobs that store tables write them below the session's shared
folder (see :mod:`propensity.session`), each run into a fresh sub-folder.

Parameters that a run would normally receive (model version, split, seed,
threshold) are keyword arguments with documented defaults: the stored
logistic version defaults to the smallest ``model_version`` in byte order,
the imported model to the latest deployed one.

Functions that need the feature table take the name or folder of a stored one
as ``features``; without it they build their own copy and leave the stored
table, which :func:`build_bank_features` and :func:`run_model_cycle` replace,
as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity import model_spec as ms
from propensity import session
from propensity.operators import diagnostics, logistic, metrics, profile, quantiles
from propensity.operators import scorer, split, transforms
from propensity.operators.transforms import EqualWidthBins, Fill, OneHot
from propensity.plans import features as feat
from propensity.plans import acceptance, bucketed, campaigns, champion, imported, jobs, modeling, monitoring, quality, running_profile
from propensity.operators import pmml, trees
from propensity.sources import raw, store
from propensity.streaming import batch_scores, incremental

# ------------------------------------------------------------------ helpers


def _stored(spark: SparkSession, name: str) -> str:
    """Where the stored table, model store or document ``name`` lives."""
    return os.path.join(session.warehouse_dir(spark), name)


def _features(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """The stored feature table ``features``, or one built from the raw
    extracts into a folder of this run."""
    if features is not None:
        return store.read_table(spark, features)
    return feat.build_and_store(spark, data_dir, session.new_run_dir(spark, "features"))


def _split(spark: SparkSession, data_dir: str, features: str | None = None, seed: int = 42) -> modeling.Split:
    """The feature table with its repeatable split (computed on the fly)."""
    return modeling.lazy_split(_features(spark, data_dir, features), seed)


def default_logit_version(spark: SparkSession, data_dir: str) -> str:
    """The smallest stored logistic model version in byte order."""
    return raw.logit_models(spark, data_dir).agg(F.min("model_version")).first()[0]


def _coefs(spark: SparkSession, data_dir: str, version: str | None) -> tuple[str, dict]:
    version = version or default_logit_version(spark, data_dir)
    return version, logistic.coefficients_of(raw.logit_models(spark, data_dir), version)


# ------------------------------------------------------- customer transforms

def transform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, binned, one-hot encoded and recoded demographics per customer."""
    return feat.transform_customers(raw.customers(spark, data_dir))


def median_impute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure and child counts with nulls replaced by their truncated medians."""
    specs = [Fill("years_with_bank", "tot_cust_years", "median", dtype="int"),
             Fill("nbr_children", "tot_children", "median", dtype="int")]
    return transforms.fit_apply(raw.customers(spark, data_dir), specs, keep=["cust_id"])


def categorical_lower_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values (lower medians) of gender, marital status and state code."""
    return feat.categorical_fills(raw.customers(spark, data_dir))


def income_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled income in 100 and age in 10 equal-width bins."""
    specs = [EqualWidthBins("income", "income_bins", ms.INCOME_BINS),
             EqualWidthBins("age", "age_bins", ms.AGE_BINS)]
    return transforms.fit_apply(raw.customers(spark, data_dir), specs, keep=["cust_id"])


def one_hot_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, marital status and state flags after lower-median filling."""
    specs = [OneHot("gender", ms.GENDER_FLAGS), OneHot("marital_status", ms.MARITAL_FLAGS),
             OneHot("state_code", ms.STATE_FLAGS)]
    return transforms.fit_apply(raw.customers(spark, data_dir), specs, keep=["cust_id"])


def recode_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes recoded to six kept values or OTHER."""
    specs = [transforms.Recode("state_code", "state_code", ms.KEPT_STATES, ms.OTHER_STATE)]
    return transforms.fit_apply(raw.customers(spark, data_dir), specs, keep=["cust_id"])


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate imputation medians (rank error at most 0.01% of n)."""
    cust = quantiles.approx_medians(raw.customers(spark, data_dir),
                                    ["income", "age", "years_with_bank", "nbr_children"])
    acct = quantiles.approx_medians(raw.accounts(spark, data_dir),
                                    ["starting_balance", "ending_balance"])
    return spark.createDataFrame(list({**cust, **acct}.items()),
                                 "column_name string, fill_value double")


# ---------------------------------------------------- accounts, transactions

def transform_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account type flags and median-filled balances per account."""
    return feat.transform_accounts(raw.accounts(spark, data_dir))


def account_balances_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's balance spread into checking, savings and card columns."""
    a = feat.with_type_balances(feat.transform_accounts(raw.accounts(spark, data_dir)))
    return a.select("acct_nbr", "ck_bal", "sv_bal", "cc_bal")


def transaction_quarter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-quarter flags and total amount per transaction."""
    return feat.transaction_flags(raw.transactions(spark, data_dir))


# --------------------------------------------------------------- roll-ups

def _account_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_account_columns(raw.customers(spark, data_dir),
                                         raw.accounts(spark, data_dir),
                                         raw.transactions(spark, data_dir))


def customer_account_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-account-transaction key rows of the feature join."""
    return feat.joined_rows(raw.customers(spark, data_dir), raw.accounts(spark, data_dir),
                            raw.transactions(spark, data_dir))


def customer_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-type flags rolled up per customer (maximum)."""
    return _account_columns(spark, data_dir).select("cust_id", "ck_acct_ind", "sv_acct_ind",
                                                    "cc_acct_ind")


def customer_average_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-specific average balances and amounts per customer."""
    return _account_columns(spark, data_dir).select(
        "cust_id", "ck_avg_bal", "sv_avg_bal", "cc_avg_bal",
        "ck_avg_tran_amt", "sv_avg_tran_amt", "cc_avg_tran_amt")


def quarter_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per customer and calendar quarter, years pooled."""
    return _account_columns(spark, data_dir).select(
        "cust_id", "q1_trans_cnt", "q2_trans_cnt", "q3_trans_cnt", "q4_trans_cnt")


def build_bank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29-column feature table and replace the stored one."""
    return feat.build_and_store(spark, data_dir, _stored(spark, "bank_features"))


def features_from_bucketed_tables(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The feature table from extracts that are first stored as tables bucketed
    by account and customer, under ``name`` (default: a new one)."""
    name = name or f"bank_{uuid.uuid4().hex[:12]}"
    bucketed.store_extracts(raw.customers(spark, data_dir, feat.CUSTOMER_INPUTS), raw.accounts(spark, data_dir, feat.ACCOUNT_INPUTS),
                            raw.read_table(spark, data_dir, "bank_transactions"), name, session.new_run_dir(spark, "bucketed"))
    return bucketed.feature_table(spark, name)


def labelled_features(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Feature rows that carry a label."""
    return feat.labelled(_features(spark, data_dir, features))


def customers_without_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers owning no account."""
    return feat.customers_without_accounts(raw.customers(spark, data_dir),
                                           raw.accounts(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Feature rows per label value (0, 1, null) with their share."""
    return feat.label_balance(_features(spark, data_dir, features))


def min_max_scale_features(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Model features scaled to [0, 1] by training-split bounds, all rows."""
    sp = _split(spark, data_dir, features)
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in ms.FEATURES))
    bounds = transforms.fit_min_max(sp.train.where(complete), ms.FEATURES)
    return transforms.apply_min_max(sp.features.where(complete), bounds, keep=["cust_id"])


# ------------------------------------------------------------------ splits

def split_bank_features(spark: SparkSession, data_dir: str, seed: int = 42, features: str | None = None) -> DataFrame:
    """Store the repeatable 80/20 split, publish the two views and report
    their row counts."""
    result, counts = modeling.publish_split(_features(spark, data_dir, features),
                                            _stored(spark, "bank_features_split"), seed)
    counts.collect()
    return result.splits


def exact_size_split(spark: SparkSession, data_dir: str, seed: int = 42, features: str | None = None) -> DataFrame:
    """Split labelled rows into exactly 80% and 20%, repeatably."""
    labelled = feat.labelled(_features(spark, data_dir, features))
    return split.assign_exact(labelled, "cust_id", seed)


def split_views(spark: SparkSession, data_dir: str, split_id: int = 1, features: str | None = None) -> DataFrame:
    """The training (1) or test (2) view of the feature table."""
    return _split(spark, data_dir, features).view(split_id)


def split_view_counts(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Row counts of the training and test views."""
    _, counts = modeling.publish_split(_features(spark, data_dir, features),
                                       _stored(spark, "bank_features_split"))
    return counts


# ------------------------------------------------------ logistic regression

def train_logistic_propensity(spark: SparkSession, data_dir: str, version: str = "trained",
                              cond_ind_threshold: float = ms.COND_INDEX_THRESHOLD,
                              variance_prop_threshold: float = ms.VARIANCE_PROP_THRESHOLD,
                              features: str | None = None) -> DataFrame:
    """Fit on the training split of the feature table and store the
    model, its report, diagnostics and training profile under ``version``."""
    if features is None:
        features = session.new_run_dir(spark, "features")
        feat.build_and_store(spark, data_dir, features)
    data_conf = {"features": features}
    model_conf = {"hyperParameters": {"cond_ind_threshold": cond_ind_threshold,
                                      "variance_prop_threshold": variance_prop_threshold}}
    return jobs.train(spark, data_conf, model_conf, version,
                      _stored(spark, "model_store"))


def logistic_fit_report(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Goodness of fit of the training-split logistic regression."""
    sp = _split(spark, data_dir, features)
    report = logistic.fit(sp.train, ms.FEATURES, ms.TARGET).report_table(spark)
    return store.replace_table(report, _stored(spark, "logistic_rpt"))


def near_dependency_report(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Collinearity diagnostics of the model's design on the training split."""
    sp = _split(spark, data_dir, features)
    train = sp.train.where(F.col(ms.TARGET).isNotNull())
    return diagnostics.near_dependency_report(train, ms.FEATURES)


def logit_predict(spark: SparkSession, data_dir: str, version: str | None = None,
                  threshold: float = 0.5, features: str | None = None) -> DataFrame:
    """Every scorable feature row scored by a stored version, with its label."""
    _, coefs = _coefs(spark, data_dir, version)
    return modeling.predictions(_features(spark, data_dir, features), coefs, threshold)


def evaluate_logistic_propensity(spark: SparkSession, data_dir: str,
                                 version: str | None = None, features: str | None = None) -> DataFrame:
    """Test-split metrics of a stored version (writes metrics and profile)."""
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    return modeling.evaluate_logistic(spark, sp.test, coefs, session.new_run_dir(spark, "evaluation"),
                                      modeling.training_edges(sp.train))


def confusion_matrix(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Actual against predicted class counts of a stored version on the test split."""
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    return metrics.confusion_matrix(modeling.predictions(sp.test, coefs), ms.TARGET,
                                    "pred_cc_acct_ind")


def threshold_success_table(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Confusion counts at cutoffs 0.00 .. 0.95 on the training split."""
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    return diagnostics.threshold_table(modeling.predictions(sp.train, coefs), ms.TARGET,
                                       "Probability")


def score_bank_customers(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Score every feature row and replace the predictions table."""
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    return modeling.score_customers(spark, sp.features, coefs, _stored(spark, "bank_predictions"),
                                    modeling.training_edges(sp.train),
                                    _stored(spark, "scoring_profile.json"))


def features_with_predictions(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Feature rows that received a prediction from a stored version."""
    _, coefs = _coefs(spark, data_dir, version)
    # A row receives a prediction exactly when none of the version's terms is
    # null, so a filter replaces the join back to the predictions.
    return modeling.model_rows(_features(spark, data_dir, features), coefs)


def score_all_model_versions(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Every feature row scored by every stored version."""
    versions = logistic.versions_of(raw.logit_models(spark, data_dir))
    return modeling.score_all_versions(_features(spark, data_dir, features), versions)


def compare_model_versions(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Stored versions ranked by test-split f1, then accuracy, then version."""
    versions = logistic.versions_of(raw.logit_models(spark, data_dir))
    sp = _split(spark, data_dir, features)
    scored = modeling.score_all_versions(sp.test, versions, keep=[ms.TARGET])
    by_version = metrics.classification_metrics(scored, ms.TARGET, "pred", by=["model_version"])
    names = spark.createDataFrame([(v,) for v in versions], "model_version string")
    full = names.join(by_version, "model_version", "left").fillna(
        0, subset=["n", "tp", "fp", "fn", "tn", "accuracy", "recall", "precision", "f1"])
    # One row per version, so an unpartitioned window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc("f1"), F.desc("accuracy"),
                                              F.asc("model_version")))
    return full.select("model_version", rank.cast("int").alias("version_rank"),
                       *metrics.METRIC_COLUMNS)


def store_logistic_model(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Write one version into a store holding the others, twice, and read the
    store back: only that version is replaced, never duplicated."""
    models = raw.logit_models(spark, data_dir)
    version = version or default_logit_version(spark, data_dir)
    path = os.path.join(session.new_run_dir(spark, "logit_store"), "models")
    store.write_versions(models.where(F.col("model_version") != F.lit(version)), path)
    for _ in range(2):
        store.write_versions(models.where(F.col("model_version") == F.lit(version)), path)
    return store.read_versions(spark, path).select("model_version", "term", "coefficient")


def train_and_evaluate_logistic(spark: SparkSession, data_dir: str, version: str = "fresh", features: str | None = None) -> DataFrame:
    """Fit on the training split, store it as a new version, evaluate it on the test split."""
    sp = _split(spark, data_dir, features)
    store_dir = session.new_run_dir(spark, "model_store")
    modeling.train_logistic(spark, sp.train, store_dir, version)
    coefs = modeling.load_model(spark, store_dir, version)
    return modeling.evaluate_logistic(spark, sp.test, coefs,
                                      session.new_run_dir(spark, "evaluation"))


def run_model_cycle(spark: SparkSession, data_dir: str, version: str = "cycle", seed: int = 42,
                    features: str | None = None, split_table: str | None = None,
                    predictions: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Features, split, training, evaluation and scoring in turn, each stage
    reading what the one before it stored; returns the stored predictions.

    Tables are folders or catalog names and default to those of the single
    jobs; a rerun replaces them.  With a catalog name as ``store_dir``, the model
    and its fit report are the tables of that name ending in ``_models`` and
    ``_models_rpt``."""
    data_conf = {"features": features or _stored(spark, "bank_features"),
                 "split": split_table or _stored(spark, "bank_features_split"),
                 "predictions": predictions or _stored(spark, "bank_predictions")}
    store_dir = store_dir or _stored(spark, "model_store")
    feat.build_and_store(spark, data_dir, data_conf["features"])
    modeling.publish_split(store.read_table(spark, data_conf["features"]), data_conf["split"], seed)
    modeling.create_lasting_views(spark, data_conf["features"], data_conf["split"])
    jobs.train(spark, data_conf, {}, version, store_dir)
    jobs.evaluate(spark, data_conf, {}, version, store_dir)
    jobs.score(spark, data_conf, {}, version, store_dir)
    return store.read_table(spark, data_conf["predictions"])


# ----------------------------------------------------------------- profiles

def training_profile(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Profile of the training split's model features and target."""
    sp = _split(spark, data_dir, features)
    entries = modeling.training_profile_entries(sp.train)
    store.write_json_document(
        spark, profile.profile_document(entries, sp.train.count(), {ms.TARGET: ms.TARGET_LABELS}),
        _stored(spark, "training_profile.json"))
    return profile.profile_table(spark, entries)


def _scored_profile(spark: SparkSession, data_dir: str, version: str | None, rows_of, name: str, features: str | None) -> DataFrame:
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    training = modeling.training_edges(sp.train)
    rows = modeling.with_predicted_class(rows_of(sp), coefs)
    entries = modeling.drift_profile(rows, training)
    store.write_json_document(spark, profile.profile_document(entries, rows.count(), {ms.TARGET: ms.TARGET_LABELS}),
                              _stored(spark, f"{name}.json"))
    return profile.profile_table(spark, entries, drift=True)


def evaluation_profile(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Profile of scored test rows and predictions on the training bins."""
    return _scored_profile(spark, data_dir, version, lambda sp: sp.test, "evaluation_profile", features)


def scoring_profile(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Profile of a scoring batch (all feature rows) on the training bins."""
    return _scored_profile(spark, data_dir, version, lambda sp: sp.features, "scoring_profile", features)


def univariate_statistics(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Descriptive statistics of the continuous features on the training split."""
    return profile.univariate_table(_split(spark, data_dir, features).train, ms.CONTINUOUS_FEATURES)


def equal_width_histogram(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Equal-width histograms of the continuous features on the training split."""
    return profile.histogram_table(_split(spark, data_dir, features).train, ms.CONTINUOUS_FEATURES)


def category_frequencies(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Value counts of the categorical features and the target on the training split."""
    return profile.frequency_table(_split(spark, data_dir, features).train,
                                   [ms.TARGET] + ms.CATEGORICAL_FEATURES,
                                   {ms.TARGET: ms.TARGET_LABELS})


def raw_customer_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of raw numeric customer columns before imputation."""
    return quality.raw_statistics(raw.customers(spark, data_dir),
                                  ["income", "age", "years_with_bank", "nbr_children"])


def raw_transaction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of raw transaction amounts over the whole table."""
    return quality.raw_statistics(raw.transactions(spark, data_dir),
                                  ["principal_amt", "interest_amt", "tran_amt", "new_balance"])


# ------------------------------------------------------------ data quality

def validate_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer values the encoders cannot match (written to quarantine)."""
    out = quality.customer_value_failures(raw.customers(spark, data_dir))
    return store.replace_table(out, os.path.join(session.new_run_dir(spark, "quarantine"),
                                                 "bank_customer_failures"))


def validate_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with unknown owners, unencoded types or null balances."""
    out = quality.account_issues(raw.accounts(spark, data_dir), raw.customers(spark, data_dir))
    return store.replace_table(out, os.path.join(session.new_run_dir(spark, "quarantine"),
                                                 "bank_accounts_issues"))


def validate_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with unknown accounts, no date or no amount."""
    out = quality.transaction_issues(raw.transactions(spark, data_dir), raw.accounts(spark, data_dir))
    return store.replace_table(out, os.path.join(session.new_run_dir(spark, "quarantine"),
                                                 "bank_transactions_issues"))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of accounts that do not exist (written to quarantine)."""
    out = quality.orphan_transactions(raw.transactions(spark, data_dir),
                                      raw.read_table(spark, data_dir, "bank_accounts"))
    return store.replace_table(out, os.path.join(session.new_run_dir(spark, "quarantine"),
                                                 "orphan_transactions"))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    names = ["bank_customer", "bank_accounts", "bank_transactions", "scorer_output"]
    return quality.duplicate_counts({n: raw.read_table(spark, data_dir, n) for n in names})


# ------------------------------------------------------------ scorer output

def parse_scorer_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 0/1 class predictions extracted from the scorer's JSON."""
    return scorer.valid_predictions(raw.scorer_output(spark, data_dir))


def latest_scorer_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid prediction per model version and customer."""
    return scorer.latest_per_customer(scorer.valid_predictions(raw.scorer_output(spark, data_dir)))


def rejected_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorer rows kept and dropped by reason, per model version."""
    return scorer.reason_counts(raw.scorer_output(spark, data_dir))


def evaluate_scorer_output(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Each scorer version's latest predictions against actual card ownership."""
    latest = scorer.latest_per_customer(scorer.valid_predictions(raw.scorer_output(spark, data_dir)))
    labels = feat.labelled(_features(spark, data_dir, features)).select("cust_id", ms.TARGET)
    joined = latest.join(labels, "cust_id")
    return metrics.classification_metrics(joined, ms.TARGET, "y_pred", by=["model_version"])


# ------------------------------------------------ boosted trees, imported models

def _latest_deployed(spark: SparkSession, data_dir: str):
    row = imported.latest_deployed(raw.model_registry(spark, data_dir)).first()
    if row is None:
        raise ValueError("no deployed model in the registry")
    return row


def _imported_version(spark: SparkSession, data_dir: str, version: str | None,
                      model_id: str | None) -> tuple[str, str]:
    if version is None:
        row = _latest_deployed(spark, data_dir)
        return row["model_version"], model_id or row["model_id"]
    if model_id is None:
        found = (raw.model_registry(spark, data_dir)
                 .where(F.col("model_version") == F.lit(version)).select("model_id").first())
        model_id = found["model_id"] if found else None
    return version, model_id


def _trained_trees(spark: SparkSession, sp: modeling.Split, n_trees: int) -> tuple[str, trees.BoostedTrees]:
    """An ensemble trained on the training split, and the folder it is saved in."""
    model_dir = session.new_run_dir(spark, "boosted_trees")
    return model_dir, imported.train_boosted(sp.train, model_dir, n_trees=n_trees)


def train_boosted_trees(spark: SparkSession, data_dir: str, n_trees: int = 20, features: str | None = None) -> DataFrame:
    """Fit the scaled boosted trees on the training split (saving scaler and
    trees for export) and score the test split."""
    sp = _split(spark, data_dir, features)
    _, fitted = _trained_trees(spark, sp, n_trees)
    return imported.boosted_predictions(fitted, sp.test)


def evaluate_boosted_trees(spark: SparkSession, data_dir: str, n_trees: int = 20, features: str | None = None) -> DataFrame:
    """Test-split metrics of the boosted trees (writes metrics.json)."""
    preds = train_boosted_trees(spark, data_dir, n_trees, features)
    result = metrics.classification_metrics(preds, ms.TARGET, "pred")
    row = result.first()
    store.write_json_document(spark, store.metrics_document(metrics.as_dict(row)),
                              os.path.join(session.new_run_dir(spark, "evaluation"), "metrics.json"))
    return spark.createDataFrame([tuple(row)], result.schema)


def tune_boosted_trees(spark: SparkSession, data_dir: str, learning_rates: Sequence[float] = (0.1, 0.2, 0.3),
                       max_depths: Sequence[int] = (3, 5, 7), n_trees: int = 20, folds: int = 3,
                       model_dir: str | None = None, features: str | None = None) -> DataFrame:
    """Choose learning rate and depth of the boosted trees by cross-validation
    on the training split.

    One row per candidate; the chosen one has the highest accuracy (ties: the
    smaller depth, then the smaller rate).  It is fitted again on all training
    rows and saved in ``model_dir`` (a new folder by default), from where
    :func:`export_boosted_trees` exports it."""
    train = _split(spark, data_dir, features).train
    pairs = [(float(rate), int(depth)) for rate in learning_rates for depth in max_depths]
    found = trees.cross_validate(train, ms.FEATURES, ms.TARGET, "cust_id", pairs, folds, n_trees)
    best = min(found, key=lambda c: (-(c[3] / c[2] if c[2] else 0.0), c[1], c[0]))
    if best[2]:
        imported.train_boosted(train, model_dir or session.new_run_dir(spark, "boosted_trees"), step_size=best[0],
                               max_depth=best[1], n_trees=n_trees)
    return spark.createDataFrame([(rate, depth, n, right / n if n else None, (rate, depth) == best[:2]) for rate, depth, n, right in found],
                                 "learning_rate double, max_depth int, n bigint, accuracy double, chosen boolean")


def export_boosted_trees(spark: SparkSession, data_dir: str, n_trees: int = 20,
                         version: str = "boosted-trees", model_id: str = "boosted-trees", features: str | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Export the ensemble saved in ``model_dir``, or a newly trained one: its
    node table is stored beside the saved model, and the registry row holding
    its PMML document is returned."""
    if model_dir is None:
        model_dir, _ = _trained_trees(spark, _split(spark, data_dir, features), n_trees)
    store.replace_table(trees.node_table(spark, model_dir), os.path.join(model_dir, "nodes"))
    return imported.export_document(spark, model_dir, version, model_id)


def boosted_trees_roundtrip(spark: SparkSession, data_dir: str, n_trees: int = 20, features: str | None = None) -> DataFrame:
    """Trained against re-imported probabilities on the test split."""
    sp = _split(spark, data_dir, features)
    model_dir, fitted = _trained_trees(spark, sp, n_trees)
    test = sp.test
    spec = pmml.decode(trees.export_pmml(spark, model_dir, ms.FEATURES, ms.TARGET))
    trained = imported.boosted_predictions(fitted, test).select(
        "cust_id", F.col("probability").alias("trained_probability"))
    again = pmml.score(test, spec, ["cust_id"]).select(
        "cust_id", F.col("probability_1").alias("imported_probability"))
    return trained.join(again, "cust_id")


def stage_imported_model(spark: SparkSession, data_dir: str, version: str | None = None,
                         model_id: str | None = None) -> DataFrame:
    """Stage one registry document for this session only (default: the latest deployed)."""
    version, model_id = _imported_version(spark, data_dir, version, model_id)
    return imported.stage(raw.model_registry(spark, data_dir), version, model_id)


def latest_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently deployed imported model."""
    return imported.latest_deployed(raw.model_registry(spark, data_dir))


def score_imported_model(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Feature rows scored by an imported PMML ensemble, with a JSON score."""
    version, _ = _imported_version(spark, data_dir, version, None)
    spec = pmml.load_spec(raw.model_registry(spark, data_dir), version)
    return imported.score_document(_features(spark, data_dir, features), spec)


def evaluate_imported_model(spark: SparkSession, data_dir: str, version: str | None = None,
                            model_id: str | None = None, features: str | None = None) -> DataFrame:
    """Test-split metrics of a staged imported model (not deployed)."""
    version, model_id = _imported_version(spark, data_dir, version, model_id)
    staged = imported.stage(raw.model_registry(spark, data_dir), version, model_id)
    spec = pmml.load_spec(staged, version, model_id)
    sp = _split(spark, data_dir, features)
    return acceptance.measure(spark, sp, spec, session.new_run_dir(spark, "evaluation"),
                              modeling.training_edges(sp.train))


def evaluate_model_files(spark: SparkSession, data_dir: str, folder: str, features: str | None = None) -> DataFrame:
    """Test-split metrics of every model file in ``folder``, none of which is registered."""
    return acceptance.evaluate_files(spark, folder, _split(spark, data_dir, features),
                                     session.new_run_dir(spark, "model_file_evaluations"))


def score_latest_deployed_model(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Test rows scored by the latest deployed model, valid classes only."""
    version, _ = _imported_version(spark, data_dir, None, None)
    spec = pmml.load_spec(raw.model_registry(spark, data_dir), version)
    scored = imported.score_document(_split(spark, data_dir, features).test, spec)
    kept, _ = imported.kept_predictions(scored)
    return kept.select("cust_id", F.col(ms.TARGET).alias("y_test"), "y_pred")


def compare_imported_models(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Every PMML registry model evaluated on the test split; unreadable ones listed."""
    models = imported.decoded_models(raw.model_registry(spark, data_dir))
    scored = imported.score_models(_split(spark, data_dir, features).test, models, ["cust_id", ms.TARGET])
    y, p = F.col(ms.TARGET), F.col("predicted_cc_acct_ind")
    counts = scored.groupBy("model_version").agg(
        F.count_if(p.isNotNull()).alias("n"), *metrics.count_columns(y, p)[1:], F.count_if(p.isNull()).alias("rejected"))
    per_model = counts.select("model_version", *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")],
                              *metrics.metric_columns(), F.col("rejected").cast("long"))
    ids = models.select("model_version", "model_id", "readable")
    filled = ids.join(per_model, "model_version", "left")
    zero_if_readable = {c: F.when(F.col("readable"), F.coalesce(F.col(c), F.lit(0)))
                        for c in ("n", "tp", "fp", "fn", "tn", "rejected")}
    zero_if_readable.update({c: F.when(F.col("readable"), F.coalesce(F.col(c), F.lit(0.0)))
                             for c in ("accuracy", "recall", "precision", "f1")})
    return filled.withColumns(zero_if_readable).select(
        "model_version", "model_id", "readable", *metrics.METRIC_COLUMNS, "rejected")


def choose_champion_model(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Every stored logistic version and readable imported model ranked over all
    cutoffs on the test split, with the one to score with."""
    versions = logistic.versions_of(raw.logit_models(spark, data_dir))
    readable = imported.decoded_models(raw.model_registry(spark, data_dir)).where("readable")
    scored = champion.log_odds(_split(spark, data_dir, features).test, versions, readable)
    models = (spark.createDataFrame([("logistic", v) for v in versions], "model_kind string, model_version string")
              .unionByName(readable.select(F.lit("imported").alias("model_kind"), "model_version").distinct()))
    return champion.champion(champion.ranking_quality(scored, session.new_run_dir(spark, "model_ranking")), models)


def scorer_agreement(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """External scorer classes against our scoring of the same PMML versions."""
    latest = scorer.latest_per_customer(scorer.valid_predictions(raw.scorer_output(spark, data_dir)))
    models = (imported.decoded_models(raw.model_registry(spark, data_dir))
              .join(latest.select("model_version").distinct(), "model_version", "left_semi"))
    ours = imported.score_models(_features(spark, data_dir, features), models, ["cust_id"])
    joined = latest.join(ours.where(F.col("predicted_cc_acct_ind").isNotNull()),
                         ["model_version", "cust_id"])
    out = joined.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("y_pred") == F.col("predicted_cc_acct_ind")).alias("agreed"))
    return out.select("model_version", F.col("compared").cast("long"), F.col("agreed").cast("long"),
                      (F.col("agreed") / F.col("compared")).alias("agreement"))


# ------------------------------------------------------------------ streams

def _feed(data_dir: str, table: str) -> str:
    """Pattern of a table's files, be it a single file or a folder of parts."""
    return f"{raw.table_path(data_dir, table)}*"


def _stream_dir(spark: SparkSession, name: str, data_dir: str, table: str, variant: str = "") -> str:
    """The feed's own folder, so that a stopped stream resumes from its checkpoint."""
    digest = hashlib.md5((data_dir + variant).encode()).hexdigest()[:12]
    return incremental.job_dir(spark, _stored(spark, f"{name}-{digest}"), _feed(data_dir, table))


def _stream_output(spark: SparkSession, out: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    if not store.store_exists(spark, out):
        return spark.createDataFrame([], schema)
    return incremental.current(spark, out, keys, values)


def stream_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running activity totals per account from the transaction feed."""
    out, ckpt = incremental.paths(_stream_dir(spark, "stream_account_activity", data_dir, "bank_transactions"))
    feed = incremental.read_feed(spark, _feed(data_dir, "bank_transactions"), raw.BANK_TRANSACTIONS)
    incremental.run(incremental.account_activity(feed), out, ckpt)
    return _stream_output(spark, out, ["acct_nbr"], incremental.ACCOUNT_ACTIVITY_VALUES,
                          "acct_nbr bigint, transactions bigint, amount_sum double, "
                          "last_loaded_at timestamp")


def owned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(acct_nbr, cust_id)`` of accounts whose owner is a known customer."""
    customers = raw.customers(spark, data_dir).select("cust_id")
    return (raw.accounts(spark, data_dir).select("acct_nbr", "cust_id")
               .where(F.col("cust_id").isNotNull())
               .join(customers, "cust_id", "left_semi"))


def stream_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer quarter counts maintained from the transaction feed."""
    out, ckpt = incremental.paths(_stream_dir(spark, "stream_quarter_counts", data_dir, "bank_transactions"))
    feed = incremental.read_feed(spark, _feed(data_dir, "bank_transactions"), raw.BANK_TRANSACTIONS)
    incremental.run(incremental.quarter_counts_per_account(feed), out, ckpt)
    per_account = _stream_output(spark, out, ["acct_nbr"], incremental.QUARTER_VALUES,
                                 "acct_nbr bigint, q1_trans_cnt bigint, q2_trans_cnt bigint, "
                                 "q3_trans_cnt bigint, q4_trans_cnt bigint")
    return incremental.quarter_counts(per_account, owned_accounts(spark, data_dir))


def stream_scorer_output_confusion(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Per-version confusion counts of the latest external predictions."""
    out, ckpt = incremental.paths(_stream_dir(spark, "stream_scorer_output", data_dir, "scorer_output"))
    feed = incremental.read_feed(spark, _feed(data_dir, "scorer_output"), raw.SCORER_OUTPUT)
    incremental.run(incremental.latest_predictions(feed), out, ckpt)
    latest = _stream_output(spark, out, ["model_version", "cust_id"], incremental.LATEST_VALUES,
                            "model_version string, cust_id bigint, scored_at timestamp, y_pred int")
    labels = _features(spark, data_dir, features).select("cust_id", ms.TARGET)
    return incremental.confusion_by_version(latest, labels)


def stream_batch_scores(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Customers of the monthly batches, each scored once as the batches arrive.

    Customers that can't be scored go to a quarantine table.  Where a training
    profile is stored, each batch's drift from it is recorded too."""
    _, coefs = _coefs(spark, data_dir, version)
    base = _stream_dir(spark, "stream_batch_scores", data_dir, "scoring_batches", json.dumps(coefs, sort_keys=True))
    out, ckpt = incremental.paths(base)
    feed = incremental.read_feed(spark, _feed(data_dir, "scoring_batches"), raw.SCORING_BATCHES)
    batch_scores.run(feed, coefs, out, os.path.join(base, "quarantine"), ckpt)
    types = {f.name: f.dataType.simpleString() for f in raw.SCORING_BATCHES} | {"Probability": "double", ms.TARGET: "int"}
    scored = _stream_output(spark, out, ["cust_id"], batch_scores.SCORED_VALUES,
                            ", ".join(f"{c} {types[c]}" for c in ["cust_id", *batch_scores.SCORED_VALUES]))
    profile_path = _stored(spark, "training_profile.json")
    if store.store_exists(spark, profile_path):
        drift = monitoring.batch_drift(scored, store.read_json_document(spark, profile_path), threshold=float("-inf"))
        store.replace_table(drift, _stored(spark, "batch_profiles"))
    return scored.select("cust_id", "batch_date", "Probability", ms.TARGET)


# --------------------------------------------------------------- monitoring

def feature_drift_report(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Population stability of each continuous model feature: training split
    against the full scoring batch (feature rows with no null model input)."""
    sp = _split(spark, data_dir, features)
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in ms.FEATURES))
    return monitoring.feature_drift(sp.train, sp.features.where(complete))


def score_decile_lift(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Probability deciles of a stored version on the test split, with
    observed uptake and lift."""
    _, coefs = _coefs(spark, data_dir, version)
    return monitoring.decile_lift(modeling.predictions(_split(spark, data_dir, features).test, coefs))


def scoring_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each scoring batch that drifted from the stored training profile."""
    training_profile(spark, data_dir)
    document = store.read_json_document(spark, _stored(spark, "training_profile.json"))
    return monitoring.batch_drift(raw.scoring_batches(spark, data_dir), document)


def running_batch_profile(spark: SparkSession, data_dir: str, summaries: str | None = None, features: str | None = None) -> DataFrame:
    """Profile of all scoring batches up to each one, from summaries that are
    stored batch by batch (in ``summaries``, a new folder by default)."""
    training_profile(spark, data_dir, features)
    document = store.read_json_document(spark, _stored(spark, "training_profile.json"))
    summaries = summaries or session.new_run_dir(spark, "batch_summaries")
    running_profile.take_batches(raw.scoring_batches(spark, data_dir), document, summaries)
    return running_profile.running_profile(spark, summaries, document)


# ---------------------------------------------------------------- campaigns

def card_campaign_list(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Customers without a card, ranked by their probability of opening one."""
    _, coefs = _coefs(spark, data_dir, version)
    return campaigns.contact_list(modeling.scores(_features(spark, data_dir, features), coefs), raw.customers(spark, data_dir),
                                  raw.accounts(spark, data_dir), _stored(spark, "card_campaign"))


def explain_customer_scores(spark: SparkSession, data_dir: str, version: str | None = None, features: str | None = None) -> DataFrame:
    """Each feature's part in every customer's score, against the average training customer."""
    _, coefs = _coefs(spark, data_dir, version)
    sp = _split(spark, data_dir, features)
    return campaigns.explanations(sp.features, sp.train, coefs)


def card_opening_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without a card at each month-end, and whether they opened one within a year."""
    return campaigns.card_openings(raw.customers(spark, data_dir), raw.accounts(spark, data_dir),
                                   raw.transactions(spark, data_dir))


def forecast_card_openings(spark: SparkSession, data_dir: str, version: str = "card_openings",
                           snapshot: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Probability that each customer without a card at ``snapshot`` opens one
    within a year, by a model that learned from earlier snapshots only.

    The model is stored under ``version``, its test metrics (learned from the
    first snapshot, measured on the last) beside it, and the predictions table
    is replaced."""
    tables = [read(spark, data_dir) for read in (raw.customers, raw.accounts, raw.transactions)]
    people = feat.transform_customers(tables[0])
    known = store.materialize(campaigns.with_demographics(campaigns.card_openings(*tables), people),
                              session.new_run_dir(spark, "card_openings"))
    coefs = campaigns.fit_openings(known)
    store.write_versions(spark.createDataFrame([(version, t, b) for t, b in coefs.items()],
                                               "model_version string, term string, coefficient double"),
                         _stored(spark, "card_opening_models"))
    ends = known.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if ends[0] is not None:
        first, last = (known.where(F.col("snapshot_date") == F.lit(day)) for day in ends)
        quality = campaigns.opening_quality(last, campaigns.fit_openings(first), session.new_run_dir(spark, "opening_ranks"))
        store.write_json_document(spark, quality, _stored(spark, f"card_opening_metrics/{version}"))
    now = campaigns.with_demographics(campaigns.card_openings(*tables, first=snapshot, last=snapshot), people)
    scored = now.select("cust_id", logistic.probability(coefs).alias("Probability"))
    return store.replace_table(scored, _stored(spark, "card_opening_forecast"))
