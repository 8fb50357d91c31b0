"""Parse an external batch scorer's JSON results.

The scorer emits ``score_result`` JSON text such as
``{"predicted_cc_acct_ind": 1, "probability_1": 0.83}``.  Results arrive
dirty: the class may be quoted or written as ``1.0``, keys may change case,
documents may be truncated.  Each row gets exactly one reason:

* ``null``         -- no document
* ``malformed``    -- not a JSON object
* ``missing_key``  -- no exact (case-sensitive) ``predicted_cc_acct_ind`` key
* ``not_0_or_1``   -- the value does not read as the number 0 or 1
* ``kept``         -- a valid class prediction

Parsing is a native ``from_json`` into a string map, so every top-level value
keeps its JSON text and nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.exprs import class_from_text

CLASS_KEY = "predicted_cc_acct_ind"
PROBABILITY_KEY = "probability_1"
END_MARK = "_end"
REASONS = ["null", "malformed", "missing_key", "not_0_or_1", "kept"]


def parsed(score_result: Column) -> Column:
    """Top-level members as ``map<string,string>``; null unless the whole text
    is one JSON object (read as the first of two elements of an array, the
    second being a known mark, so that nothing else may follow it)."""
    found = F.from_json(F.concat(F.lit("["), score_result, F.lit(f', {{"{END_MARK}": "1"}}]')), "array<map<string,string>>",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    ends = F.map_contains_key(F.get(found, F.lit(1)), F.lit(END_MARK))
    return F.when((F.size(found) == 2) & ends, F.get(found, F.lit(0)))


def predicted_class(score_result: Column, key: str = CLASS_KEY) -> Column:
    """The 0/1 class at ``key``, or null when it does not read as 0 or 1."""
    return class_from_text(F.try_element_at(parsed(score_result), F.lit(key)))


def reason(score_result: Column, key: str = CLASS_KEY) -> Column:
    doc = parsed(score_result)
    value = F.try_element_at(doc, F.lit(key))
    return (F.when(score_result.isNull(), F.lit("null"))
             .when(doc.isNull(), F.lit("malformed"))
             .when(~F.map_contains_key(doc, F.lit(key)), F.lit("missing_key"))
             .when(class_from_text(value).isNull(), F.lit("not_0_or_1"))
             .otherwise(F.lit("kept")))


def valid_predictions(rows: DataFrame) -> DataFrame:
    """``(model_version, cust_id, scored_at, y_pred)`` for rows whose class is 0 or 1."""
    return (rows.select("model_version", "cust_id", "scored_at",
                        predicted_class(F.col("score_result")).alias("y_pred"))
                .where(F.col("y_pred").isNotNull()))


def latest_per_customer(valid: DataFrame) -> DataFrame:
    """Each (model_version, cust_id)'s latest valid prediction; ties on
    ``scored_at`` keep the larger class.  An order-independent max, computed
    with partial aggregation."""
    latest = F.max(F.struct("scored_at", "y_pred")).alias("l")
    return (valid.groupBy("model_version", "cust_id").agg(latest)
                 .select("model_version", "cust_id", "l.scored_at", "l.y_pred"))


def reason_counts(rows: DataFrame) -> DataFrame:
    """Rows per (model_version, reason), all five reasons per version, zero-filled."""
    counts = (rows.select("model_version", reason(F.col("score_result")).alias("reason"))
                  .groupBy("model_version", "reason").agg(F.count(F.lit(1)).alias("row_count")))
    grid = (rows.select("model_version").distinct()
                .select("model_version", F.explode(F.array(*[F.lit(r) for r in REASONS])).alias("reason")))
    return (grid.join(counts, ["model_version", "reason"], "left")
                .select("model_version", "reason",
                        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
