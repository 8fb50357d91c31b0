"""Imported tree-ensemble models in PMML 4.x: decode and score.

Supported subset (what scaled tree ensembles use): a ``MiningModel`` whose
``Segmentation`` sums the scores of ``TreeModel`` segments, optional
``DerivedField``/``NormContinuous`` min-max transforms, and ``True``,
``False`` or ``SimplePredicate`` node predicates.  Anything else is rejected
with an error naming the model version.

Bulk decoding runs on the executors (``mapInPandas`` over the registry
rows), so many documents parse in parallel, each into a compact JSON spec;
a single selected document is decoded on the driver.  Scoring turns a spec
into one native column expression -- a sum of ``CASE`` trees (rendered as
SQL text, one JVM call per tree) followed by the logistic link -- so feature
rows are scored inside whole-stage code generation without Python.  Ensembles larger
than ``MAX_EXPRESSION_NODES`` (and several models scored together beyond
that budget) go through :func:`score_batches`, a vectorised NumPy traversal
inside ``mapInPandas`` over Arrow batches.  More models than an executor
should hold at once are scored group by group (:func:`score_groups`).
"""

from __future__ import annotations

import hashlib
import json
import math
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.exprs import sigmoid

# Largest ensemble (in tree nodes) scored as one generated expression; larger
# ones, or several models at once, keep generated methods under the JVM's
# 64 KB limit by using the vectorised path instead.
MAX_EXPRESSION_NODES = 800

# Decoded models of up to this size together are sent to every executor.
MAX_BROADCAST_BYTES = 4 << 20

OPERATORS = {
    "lessThan": lambda x, v: x < v,
    "lessOrEqual": lambda x, v: x <= v,
    "greaterThan": lambda x, v: x > v,
    "greaterOrEqual": lambda x, v: x >= v,
    "equal": lambda x, v: x == v,
    "notEqual": lambda x, v: x != v,
}


class ModelFormatError(ValueError):
    """A model document that is not a readable tree-ensemble PMML."""


# ------------------------------------------------------------------ decode

def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name: str) -> list:
    return [c for c in el if _local(c.tag) == name]


def _child(el, name: str):
    found = _children(el, name)
    return found[0] if found else None


def _number(text: str | None) -> float:
    """A finite number of the document."""
    try:
        value = float(text)
    except (TypeError, ValueError):
        value = math.nan
    if not math.isfinite(value):
        raise ModelFormatError(f"{text!r} is no number")
    return value


def _predicate(node) -> dict:
    for c in node:
        tag = _local(c.tag)
        if tag == "True":
            return {"op": "true"}
        if tag == "False":
            return {"op": "false"}
        if tag == "SimplePredicate":
            op = c.get("operator")
            if op not in OPERATORS:
                raise ModelFormatError(f"unsupported predicate operator {op!r}")
            return {"op": op, "field": c.get("field"), "value": _number(c.get("value"))}
        if tag in ("CompoundPredicate", "SimpleSetPredicate"):
            raise ModelFormatError(f"unsupported predicate {tag}")
    raise ModelFormatError("node without predicate")


def _node(node) -> dict:
    kids = _children(node, "Node")
    out = {"pred": _predicate(node)}
    if kids:
        out["children"] = [_node(k) for k in kids]
        if node.get("score") is not None:
            out["score"] = _number(node.get("score"))
    else:
        if node.get("score") is None:
            raise ModelFormatError("leaf node without score")
        out["score"] = _number(node.get("score"))
    return out


def decode(document: bytes) -> dict:
    """Decode PMML bytes into a JSON-ready ensemble spec.

    Spec: ``inputs`` (MiningSchema fields other than the target),
    ``target``, ``derived`` (name -> source field and LinearNorm points),
    ``trees`` (one nested node dict per segment).
    """
    try:
        root = ET.fromstring(document)
    except (ET.ParseError, TypeError, ValueError) as exc:
        raise ModelFormatError(f"not well-formed XML: {exc}") from exc
    if _local(root.tag) != "PMML":
        raise ModelFormatError("not a PMML document")
    mining = _child(root, "MiningModel")
    if mining is None:
        raise ModelFormatError("no MiningModel")
    schema = _child(mining, "MiningSchema")
    fields = _children(schema, "MiningField") if schema is not None else []
    inputs = [f.get("name") for f in fields if f.get("usageType", "active") not in ("target", "predicted")]
    target = next((f.get("name") for f in fields if f.get("usageType") in ("target", "predicted")), None)
    derived = {}
    for holder in (_child(root, "TransformationDictionary"), _child(mining, "LocalTransformations")):
        if holder is None:
            continue
        for d in _children(holder, "DerivedField"):
            norm = _child(d, "NormContinuous")
            if norm is None:
                raise ModelFormatError(f"derived field {d.get('name')!r} is not NormContinuous")
            points = [(_number(p.get("orig")), _number(p.get("norm"))) for p in _children(norm, "LinearNorm")]
            if len(points) < 2:
                raise ModelFormatError(f"derived field {d.get('name')!r} needs two LinearNorm points")
            if len({orig for orig, _ in points}) < len(points):
                raise ModelFormatError(f"derived field {d.get('name')!r} has two LinearNorm points at one place")
            derived[d.get("name")] = {"field": norm.get("field"), "points": sorted(points)}
    seg = _child(mining, "Segmentation")
    if seg is None or seg.get("multipleModelMethod") != "sum":
        raise ModelFormatError("expected a Segmentation summing its segments")
    trees = []
    for segment in _children(seg, "Segment"):
        tree = _child(segment, "TreeModel")
        if tree is None:
            raise ModelFormatError("segment without TreeModel")
        root_node = _child(tree, "Node")
        if root_node is None:
            raise ModelFormatError("TreeModel without Node")
        try:
            trees.append(_node(root_node))
        except RecursionError as exc:
            raise ModelFormatError("a tree is nested too deeply") from exc
    if not trees:
        raise ModelFormatError("no segments")
    return {"inputs": inputs, "target": target, "derived": derived, "trees": trees}


def fields_read(spec: Mapping) -> set[str]:
    """Every column that scoring with the ensemble reads."""
    found, nodes = set(spec["inputs"]), list(spec["trees"])
    while nodes:
        node = nodes.pop()
        found.add(node["pred"].get("field"))
        nodes += node.get("children", [])
    found |= {d["field"] for d in spec["derived"].values()}
    return found - set(spec["derived"]) - {None}


DECODED_SCHEMA = "model_version string, model_id string, readable boolean, error string, spec string"


def decoded(registry: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decode every registry document on the executors: ``model_version,
    model_id, readable, error, spec``.

    With ``columns``, a document that reads any other column counts as
    unreadable too.
    """
    known = None if columns is None else set(columns)

    def read(document: bytes | None) -> str:
        spec = decode(bytes(document) if document is not None else b"")
        missing = set() if known is None else fields_read(spec) - known
        if missing:
            raise ModelFormatError(f"unknown input columns: {', '.join(sorted(missing))}")
        return json.dumps(spec)

    def decode_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for version, model_id, doc in zip(pdf["model_version"], pdf["model_id"], pdf["model"]):
                try:
                    out.append((version, model_id, True, None, read(doc)))
                except RecursionError:
                    out.append((version, model_id, False, "trees are nested too deeply", None))
                except (ModelFormatError, ValueError, TypeError) as exc:  # also numbers that do not parse
                    out.append((version, model_id, False, str(exc), None))
            yield pd.DataFrame(out, columns=["model_version", "model_id", "readable", "error", "spec"])

    return registry.select("model_version", "model_id", "model").mapInPandas(decode_partitions, DECODED_SCHEMA)


def load_spec(registry: DataFrame, version: str, model_id: str | None = None) -> dict:
    """The decoded spec of one version.

    The one selected document is decoded on the driver.  Raises :class:`ModelFormatError`
    naming the version when the document is missing, unreadable or not PMML.
    """
    rows = registry.where(F.col("model_version") == F.lit(version))
    if model_id is not None:
        rows = rows.where(F.col("model_id") == F.lit(model_id))
    row = rows.select("model").first()
    if row is None:
        raise ModelFormatError(f"model version {version!r}: no such model")
    document = row["model"]
    try:
        return decode(bytes(document) if document is not None else b"")
    except ModelFormatError as exc:
        raise ModelFormatError(f"model version {version!r}: {exc}") from exc


# ------------------------------------------------------------------- score

def _column_name(name: str, spec: Mapping) -> str:
    """Column of a projected derived field, keyed by its whole definition, so
    models reusing a field name with other bounds never share a column."""
    d = spec["derived"][name]
    digest = hashlib.md5(json.dumps([d["field"], d["points"]]).encode()).hexdigest()[:16]
    return f"__pmml_{digest}"


def _field(name: str, spec: Mapping) -> Column:
    """A predicate's field: a derived field projected by :func:`with_derived`,
    else the input column."""
    if name in spec["derived"]:
        return F.col(_column_name(name, spec))
    return F.col(name).cast("double")


def derived_expr(name: str, spec: Mapping) -> Column:
    """``NormContinuous``: piecewise linear through the LinearNorm points,
    extrapolating beyond the outer two."""
    d = spec["derived"][name]
    x = F.col(d["field"]).cast("double")
    pts = d["points"]

    def segment(a, b) -> Column:
        (o1, n1), (o2, n2) = a, b
        return (x - F.lit(o1)) / F.lit(o2 - o1) * F.lit(n2 - n1) + F.lit(n1)

    expr = segment(pts[-2], pts[-1])
    for i in range(len(pts) - 2, 0, -1):
        expr = F.when(x < F.lit(pts[i][0]), segment(pts[i - 1], pts[i])).otherwise(expr)
    return expr


SQL_OPERATORS = {"lessThan": "<", "lessOrEqual": "<=", "greaterThan": ">",
                 "greaterOrEqual": ">=", "equal": "=", "notEqual": "!="}


def _sql_number(x: float) -> str:
    """A double literal in Spark SQL that parses back to exactly ``x``."""
    x = float(x)
    if x != x:
        return "double('NaN')"
    if x in (float("inf"), float("-inf")):
        return f"double('{'-' if x < 0 else ''}Infinity')"
    return f"{x!r}D"


def _sql_field(name: str, spec: Mapping) -> str:
    if name in spec["derived"]:
        return f"`{_column_name(name, spec)}`"
    return f"CAST(`{name}` AS DOUBLE)"


def _sql_holds(pred: Mapping, spec: Mapping) -> str:
    op = pred["op"]
    if op == "true":
        return "TRUE"
    if op == "false":
        return "FALSE"
    return f"{_sql_field(pred['field'], spec)} {SQL_OPERATORS[op]} {_sql_number(pred['value'])}"


def _sql_tree(node: Mapping, spec: Mapping) -> str:
    """One tree as a SQL ``CASE``: the first child whose predicate holds."""
    if "children" not in node:
        return _sql_number(node["score"])
    branches = " ".join(f"WHEN {_sql_holds(c['pred'], spec)} THEN {_sql_tree(c, spec)}"
                        for c in node["children"])
    return f"CASE {branches} ELSE CAST(NULL AS DOUBLE) END"


def _tree_expr(node: Mapping, spec: Mapping) -> Column:
    """A tree as a native expression, parsed from SQL text in one call."""
    return F.expr(_sql_tree(node, spec))


def count_nodes(spec: Mapping) -> int:
    """Nodes of all trees; a level beyond the fiftieth counts as a whole
    expression's worth, since nested CASEs that deep do not parse."""
    total, level, depth = 0, list(spec["trees"]), 0
    while level:
        depth += 1
        total += len(level) if depth <= 50 else MAX_EXPRESSION_NODES
        level = [child for node in level for child in node.get("children", [])]
    return total


def margin(spec: Mapping) -> Column:
    """Sum of all segments' scores as one native expression."""
    total = None
    for tree in spec["trees"]:
        e = _tree_expr(tree, spec)
        total = e if total is None else total + e
    return total


def with_derived(rows: DataFrame, specs: Sequence[Mapping]) -> DataFrame:
    """Project every derived field once, so tree predicates compare plain
    columns (keeps generated code small)."""
    cols = {}
    for spec in specs:
        for name in spec["derived"]:
            cols[_column_name(name, spec)] = derived_expr(name, spec)
    return rows.withColumns(cols) if cols else rows


def inputs_not_null(spec: Mapping) -> Column:
    """Whether a row has a value, neither null nor NaN, for every input."""
    cond = F.lit(True)
    for name in spec["inputs"]:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    return cond


def score(rows: DataFrame, spec: Mapping, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability_1`` and ``predicted_cc_acct_ind``
    for rows with no null input field."""
    if count_nodes(spec) > MAX_EXPRESSION_NODES:
        return score_batches(rows, {"model": spec}, keep).drop("model_version")
    usable = with_derived(rows.where(inputs_not_null(spec)), [spec])
    p = sigmoid(margin(spec))
    return (usable.select(*[F.col(k) for k in keep], p.alias("probability_1"))
                  .withColumn("predicted_cc_acct_ind",
                              (F.col("probability_1") > F.lit(0.5)).cast("int")))


def score_json(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the JSON ``score_result``."""
    doc = F.to_json(F.struct("predicted_cc_acct_ind", "probability_1"))
    return scored.select(*[F.col(k) for k in keep], doc.alias("score_result"))


# ------------------------------------------------------ vectorised fallback

def _np_field(name: str, spec: Mapping, pdf: pd.DataFrame) -> np.ndarray:
    d = spec["derived"].get(name)
    if d is None:
        return pdf[name].to_numpy(dtype="float64")
    x = pdf[d["field"]].to_numpy(dtype="float64")
    pts = d["points"]
    out = np.empty_like(x)
    idx = np.clip(np.searchsorted([p[0] for p in pts], x, side="right") - 1, 0, len(pts) - 2)
    for i in range(len(pts) - 1):
        m = idx == i
        (o1, n1), (o2, n2) = pts[i], pts[i + 1]
        out[m] = (x[m] - o1) / (o2 - o1) * (n2 - n1) + n1
    return out


def _np_tree(node: Mapping, spec: Mapping, pdf: pd.DataFrame, rows: np.ndarray, out: np.ndarray,
             cache: dict) -> None:
    if "children" not in node:
        out[rows] = node["score"]
        return
    remaining = rows
    for child in node["children"]:
        pred = child["pred"]
        if pred["op"] == "true":
            hold = np.ones(len(remaining), dtype=bool)
        elif pred["op"] == "false":
            hold = np.zeros(len(remaining), dtype=bool)
        else:
            if pred["field"] not in cache:
                cache[pred["field"]] = _np_field(pred["field"], spec, pdf)
            hold = OPERATORS[pred["op"]](cache[pred["field"]][remaining], pred["value"])
        _np_tree(child, spec, pdf, remaining[hold], out, cache)
        remaining = remaining[~hold]
    out[remaining] = np.nan


def _batch_scores(pdf: pd.DataFrame, models: Mapping[str, Mapping], keep: Sequence[str], with_margin: bool) -> pd.DataFrame:
    """The rows scored by each model that has all its inputs."""
    parts = []
    for version, model in sorted(models.items()):
        usable = pdf[model["inputs"]].notna().all(axis=1).to_numpy()
        sub = pdf[usable].reset_index(drop=True)
        total = np.zeros(len(sub))
        cache: dict = {}
        for tree in model["trees"]:
            part = np.empty(len(sub))
            _np_tree(tree, model, sub, np.arange(len(sub)), part, cache)
            total += part
        p = 1.0 / (1.0 + np.exp(-total))
        res = sub[list(keep)].copy()
        res.insert(0, "model_version", version)
        res["probability_1"] = p
        res["predicted_cc_acct_ind"] = pd.array(np.where(np.isnan(p), None, p > 0.5), dtype="Int32")
        if with_margin:
            res["margin"] = total
        parts.append(res)
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
        columns=["model_version", *keep, "probability_1", "predicted_cc_acct_ind", *["margin"] * with_margin])


def _score_schema(rows: DataFrame, keep: Sequence[str], with_margin: bool) -> str:
    kept = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in keep)
    return f"model_version string, {kept}probability_1 double, predicted_cc_acct_ind int" + ", margin double" * with_margin


def score_batches(rows: DataFrame, specs: Mapping[str, Mapping], keep: Sequence[str],
                  with_margin: bool = False) -> DataFrame:
    """Score several ensembles in one pass with a NumPy traversal per Arrow
    batch: ``model_version``, ``keep``, ``probability_1``,
    ``predicted_cc_acct_ind``, and the log-odds as ``margin`` if asked for.  A
    row with a null input of a model is skipped for that model.

    All models go to every executor; :func:`score_groups` takes any number."""
    models_b = rows.sparkSession.sparkContext.broadcast(json.dumps(dict(specs)))
    needed = sorted({*keep, *(name for spec in specs.values() for name in fields_read(spec))})

    def run(batches):
        models = json.loads(models_b.value)
        for pdf in batches:
            yield _batch_scores(pdf, models, keep, with_margin)

    return rows.select(*needed).mapInPandas(run, _score_schema(rows, keep, with_margin))


def small_specs(models: DataFrame) -> dict[str, dict] | None:
    """The specs by model version, if all of them are small enough to send to
    every executor.  ``models``: readable rows of :func:`decoded`."""
    size = models.agg(F.sum(F.length("spec"))).first()[0] or 0
    if size > MAX_BROADCAST_BYTES:
        return None
    return {r["model_version"]: json.loads(r["spec"]) for r in models.select("model_version", "spec").collect()}


def score_groups(rows: DataFrame, models: DataFrame, keep: Sequence[str], with_margin: bool = False,
                 group_bytes: int = MAX_BROADCAST_BYTES, group_models: int = 50, block_rows: int = 20_000) -> DataFrame:
    """As :func:`score_batches`, for any number of models.

    ``models`` holds readable rows of :func:`decoded`, which never pass through
    Spark's driver.  They are dealt to groups and the rows to blocks, and a task
    scores one block with one group, so its memory depends on neither number.
    """
    size, number = models.agg(F.sum(F.length("spec")), F.count(F.lit(1))).first()
    groups = max(1, -(-(size or 0) // group_bytes), -(-number // group_models))
    blocks = max(1, -(-rows.count() // block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, *cols: F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")
    dealt = (models.groupBy("model_version").agg(F.first("spec").alias("spec"))
             .select("model_version", "spec", deal(groups, "model_version").alias("_group"), every(blocks).alias("_block")))
    spread = rows.withColumn("_block", deal(blocks, *rows.columns)).withColumn("_group", every(groups))

    def run(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        specs = {version: json.loads(spec) for version, spec in zip(group["model_version"], group["spec"])}
        return _batch_scores(block, specs if len(block) else {}, keep, with_margin)

    return (spread.groupBy("_group", "_block").cogroup(dealt.groupBy("_group", "_block"))
            .applyInPandas(run, _score_schema(rows, keep, with_margin)))
