"""DuckDB statements of what many jobs return, for cross-checking.

Each ``.sql`` file in this folder computes one result over the raw tables
(registered as views under their own names).  ``bank_features`` and
``split_assignment`` are shared building blocks; templates with ``{col}``,
``{src}``, ``{actual}`` and ``{pred}`` placeholders are filled in here.
"""

from __future__ import annotations

from pathlib import Path

from propensity import model_spec as ms

HERE = Path(__file__).parent

CUSTOMER_FLAGS = ["male_ind", "female_ind", "single_ind", "married_ind", "separated_ind",
                  "widower_ind", "ca_resident_ind", "ny_resident_ind", "tx_resident_ind",
                  "il_resident_ind", "az_resident_ind", "oh_resident_ind"]


def text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _ctes(*pairs: tuple[str, str]) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in pairs)


def _attach(ctes: str, body: str) -> str:
    """Prefix ``body`` with ``ctes``, merging a ``WITH`` the body starts with."""
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    plain = "\n".join(lines).lstrip()
    if plain[:5].upper() == "WITH ":
        return ctes + ",\n" + plain[5:]
    return ctes + "\n" + plain


def with_features(body: str) -> str:
    """``body`` with the feature table available as ``features``."""
    return _attach(_ctes(("features", text("bank_features"))), body)


def with_splits(body: str, seed: int = 42, *extra: tuple[str, str]) -> str:
    """``body`` with ``features``, ``splits``, ``train`` and ``test`` available."""
    splits = text("split_assignment").replace(":seed", str(seed))
    ctes = _ctes(("features", text("bank_features")), ("splits", splits),
                 ("train", "SELECT f.* FROM features f JOIN splits s ON f.cust_id = s.cust_id "
                           "WHERE s.split_id = 1"),
                 ("test", "SELECT f.* FROM features f JOIN splits s ON f.cust_id = s.cust_id "
                          "WHERE s.split_id = 2"), *extra)
    return _attach(ctes, body)


def statistics(columns: list[str], src: str) -> str:
    return "\nUNION ALL\n".join(text("column_statistics").replace("{col}", c).replace("{src}", src)
                                for c in columns)


def classification(src: str, actual: str, pred: str) -> str:
    return (text("classification_metrics").replace("{src}", src)
            .replace("{actual}", actual).replace("{pred}", pred))


def min_max_scaled() -> str:
    """Features scaled by bounds over complete training rows (constant -> 0)."""
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ms.FEATURES)
    bounds = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in ms.FEATURES)
    scaled = ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
        for c in ms.FEATURES)
    return with_splits(f"SELECT cust_id, {scaled} FROM features, "
                       f"(SELECT {bounds} FROM train WHERE {complete}) b WHERE {complete}")


def statements() -> dict[str, str]:
    customers = text("transformed_customers")
    scored = text("logit_scores")
    out = {
        "build_bank_features": text("bank_features"),
        "features_from_bucketed_tables": text("bank_features"),
        "transform_customers": customers,
        "income_age_bins": f"WITH t AS ({customers}) SELECT cust_id, income_bins, age_bins FROM t",
        "median_impute_counts": f"WITH t AS ({customers}) SELECT cust_id, tot_cust_years, tot_children FROM t",
        "one_hot_demographics": (f"WITH t AS ({customers}) SELECT cust_id, "
                                 + ", ".join(CUSTOMER_FLAGS) + " FROM t"),
        "labelled_features": with_features("SELECT * FROM features WHERE cc_acct_ind IS NOT NULL"),
        "customer_flag_rollup": with_features(
            "SELECT cust_id, ck_acct_ind, sv_acct_ind, cc_acct_ind FROM features"),
        "customer_average_rollup": with_features(
            "SELECT cust_id, ck_avg_bal, sv_avg_bal, cc_avg_bal, ck_avg_tran_amt, sv_avg_tran_amt, "
            "cc_avg_tran_amt FROM features"),
        "quarter_transaction_counts": with_features(
            "SELECT cust_id, q1_trans_cnt, q2_trans_cnt, q3_trans_cnt, q4_trans_cnt FROM features"),
        "label_balance": with_features(
            "SELECT v.cc_acct_ind, count(f.cust_id)::BIGINT AS row_count, "
            "count(f.cust_id) / (SELECT count(*) FROM features)::DOUBLE AS share "
            "FROM (VALUES (0), (1), (NULL)) v(cc_acct_ind) "
            "LEFT JOIN features f ON f.cc_acct_ind IS NOT DISTINCT FROM v.cc_acct_ind "
            "GROUP BY v.cc_acct_ind"),
        "split_bank_features": with_splits("SELECT * FROM splits"),
        "split_views": with_splits("SELECT * FROM train"),
        "split_view_counts": with_splits(
            "SELECT s.split_id::INT AS split_id, count(x.cust_id)::BIGINT AS row_count "
            "FROM (VALUES (1), (2)) s(split_id) LEFT JOIN splits x ON x.split_id = s.split_id "
            "GROUP BY s.split_id"),
        "exact_size_split": with_features(text("exact_size_split")),
        "logit_predict": with_features(scored),
        "score_bank_customers": with_features(
            f"SELECT cust_id, Probability, pred_cc_acct_ind AS cc_acct_ind FROM ({scored})"),
        "features_with_predictions": with_features(
            f"SELECT * FROM features WHERE cust_id IN (SELECT cust_id FROM ({scored}))"),
        "score_all_model_versions": with_features(text("all_version_scores")),
        "confusion_matrix": with_splits(
            "SELECT a.actual::INT AS actual, p.predicted::INT AS predicted, "
            "count(s.cust_id)::BIGINT AS row_count "
            "FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted) "
            "LEFT JOIN scored s ON s.cc_acct_ind = a.actual AND s.pred_cc_acct_ind = p.predicted "
            "GROUP BY a.actual, p.predicted", 42,
            ("scored", scored.replace("FROM features f, b", "FROM test f, b"))),
        "evaluate_logistic_propensity": with_splits(
            classification("scored", "cc_acct_ind", "pred_cc_acct_ind"), 42,
            ("scored", scored.replace("FROM features f, b", "FROM test f, b"))),
        "threshold_success_table": with_splits(
            "SELECT c.cutoff, "
            "count(*) FILTER (WHERE s.cc_acct_ind = 1 AND s.Probability > c.cutoff)::BIGINT AS tp, "
            "count(*) FILTER (WHERE s.cc_acct_ind = 0 AND s.Probability > c.cutoff)::BIGINT AS fp, "
            "count(*) FILTER (WHERE s.cc_acct_ind = 1 AND NOT s.Probability > c.cutoff)::BIGINT AS fn, "
            "count(*) FILTER (WHERE s.cc_acct_ind = 0 AND NOT s.Probability > c.cutoff)::BIGINT AS tn "
            "FROM (SELECT round(0.05 * i, 2)::DOUBLE AS cutoff FROM range(20) t(i)) c, scored s "
            "GROUP BY c.cutoff", 42,
            ("scored", scored.replace("FROM features f, b", "FROM train f, b"))),
        "univariate_statistics": with_splits(statistics(ms.CONTINUOUS_FEATURES, "train")),
        "category_frequencies": with_splits(text("category_frequencies")),
        "raw_customer_statistics": _ctes(("c", "SELECT DISTINCT * FROM bank_customer")) + "\n"
            + statistics(["income", "age", "years_with_bank", "nbr_children"], "c"),
        "raw_transaction_statistics": _ctes(("t", "SELECT DISTINCT * FROM bank_transactions")) + "\n"
            + statistics(["principal_amt", "interest_amt", "tran_amt", "new_balance"], "t"),
        "evaluate_scorer_output": with_features(
            "SELECT l.model_version, m.* FROM (SELECT DISTINCT model_version FROM latest) l, "
            "LATERAL (" + classification(
                "(SELECT x.y_pred, f.cc_acct_ind FROM latest x JOIN features f ON f.cust_id = x.cust_id "
                "WHERE f.cc_acct_ind IS NOT NULL AND x.model_version = l.model_version)",
                "cc_acct_ind", "y_pred") + ") m WHERE m.n > 0"
        ).replace("WITH features AS", "WITH latest AS (" + text("latest_scorer_output") + "),\nfeatures AS", 1),
        "latest_deployed_model": text("latest_deployed_model"),
        "min_max_scale_features": min_max_scaled(),
        "stream_account_activity": text("account_activity"),
        "stream_quarter_counts": with_features(
            "SELECT cust_id, q1_trans_cnt, q2_trans_cnt, q3_trans_cnt, q4_trans_cnt FROM features "
            "WHERE q1_trans_cnt IS NOT NULL"),
        "stream_scorer_output_confusion": _attach(
            _ctes(("features", text("bank_features")), ("latest", text("latest_scorer_output"))),
            "SELECT l.model_version, f.cc_acct_ind::INT AS actual, l.y_pred::INT AS predicted, "
            "count(*)::BIGINT AS row_count FROM latest l JOIN features f ON f.cust_id = l.cust_id "
            "WHERE f.cc_acct_ind IS NOT NULL GROUP BY ALL"),
    }
    for name in ("customers_without_accounts", "orphan_transactions", "transaction_quarter_flags",
                 "account_balances_by_type", "validate_raw_customers", "validate_raw_accounts",
                 "validate_raw_transactions", "duplicate_raw_rows", "parse_scorer_output",
                 "latest_scorer_output", "rejected_score_counts", "customer_account_transaction_rows",
                 "categorical_lower_median", "recode_state_code", "transform_accounts"):
        out[name] = text(name)
    return out
