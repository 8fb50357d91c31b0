"""Data profiles: univariate statistics, equal-width histograms and category
frequencies, combined into training, evaluation and scoring profiles.

Each profile costs a fixed number of passes over the data, whatever the
number of columns: columns are unpivoted into ``(column, value)`` cells and
one grouped aggregate computes every column's statistics, one grouped count
every column's histogram bins (edges fixed on the driver), one grouped count
all category frequencies.  Partial aggregation leaves one row per column (or
bin) per partition before the shuffle, and only per-column summaries reach
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.functions import stats

STATS_SCHEMA = ("column_name string, nulls bigint, cnt bigint, min double, max double, "
                "sum double, mean double, uss double, css double, var double, std double, "
                "ste double, cv double, skew double, kurt double")

PROFILE_FIELDS = [
    ("column_name", "string"), ("group_name", "string"), ("kind", "string"),
    ("nulls", "bigint"), ("cnt", "bigint"), ("min", "double"), ("max", "double"),
    ("mean", "double"), ("std", "double"), ("skew", "double"), ("kurt", "double"),
    ("ste", "double"), ("cv", "double"), ("var", "double"), ("sum", "double"),
    ("uss", "double"), ("css", "double"), ("edges", "array<double>"),
    ("counts", "array<bigint>"), ("frequency", "map<string,bigint>"),
]
DRIFT_FIELDS = [("under", "bigint"), ("over", "bigint")]


def _schema(fields) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


def _cells(df: DataFrame, columns: Sequence[str], value=None) -> DataFrame:
    """Unpivot ``columns`` into ``(k, x)`` cells: ``k`` is the column's
    position, ``x`` its value as double (``value`` may build another
    per-column expression).  Aggregating cells grouped by ``k`` keeps one
    small aggregate however many columns are profiled; partial aggregation
    reduces each partition to one row per column before the shuffle."""
    build = value or (lambda c: F.col(c).cast("double"))
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), build(c).alias("x"))
                                for i, c in enumerate(columns)]))
    return df.select(cells.alias("cell")).select("cell.k", "cell.x")


def univariate(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Statistics of every column in one grouped aggregate: ``{column: {stat: value}}``."""
    columns = list(columns)
    if not columns:
        return {}
    agg = _cells(df, columns).groupBy("k").agg(*stats.moment_aggregates(F.col("x"), "s"))
    rows = agg.select("k", stats.statistics_struct("s").alias("st")).collect()
    out = {c: dict.fromkeys(stats.STAT_COLUMNS) for c in columns}
    for r in rows:
        out[columns[r["k"]]] = r["st"].asDict()
    return out


def univariate_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    summary = univariate(df, columns)
    rows = [(c, *[summary[c][s] for s in stats.STAT_COLUMNS]) for c in columns]
    return df.sparkSession.createDataFrame(rows, STATS_SCHEMA)


def _round(x: float, mode) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=mode))


def histogram_edges(lo, hi, integral: bool, bins: int = 10) -> list[float] | None:
    """Edges for one column: one bin for a constant column, unit bins for an
    integer column spanning less than ``bins``, else ``bins`` equal-width
    bins with edges rounded to 2 decimals (first down, last up)."""
    if lo is None or hi is None:
        return None
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return [lo, lo]
    if integral and hi - lo < bins:
        return [lo + i for i in range(int(hi - lo) + 1)]
    width = (hi - lo) / bins
    edges = [round(lo + i * width, 2) for i in range(bins + 1)]
    edges[0] = _round(lo, ROUND_FLOOR)
    edges[-1] = _round(hi, ROUND_CEILING)
    return edges


def bin_index(x, edges: list[float]):
    """Bin of ``x``: 0..k-1 (left-closed, last closed), -1 below, -2 above,
    null for a null value."""
    k = len(edges) - 1
    idx = (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(x < F.lit(edges[0]), F.lit(-1)).when(x > F.lit(edges[-1]), F.lit(-2)))
    for b in range(1, k):
        idx = idx.when(x < F.lit(edges[b]), F.lit(b - 1))
    return idx.otherwise(F.lit(k - 1))


def histogram_counts(df: DataFrame, edges: Mapping[str, list[float]]) -> dict[str, dict]:
    """Counts per bin (left-closed, last bin closed) plus values below the
    first edge (``under``) and above the last (``over``), all columns in one
    grouped count over ``(column, bin)`` cells."""
    out = {c: {"counts": None, "under": None, "over": None} for c in edges}
    binned = [c for c, e in edges.items() if e is not None]
    if not binned:
        return out

    def bin_of(c):
        return bin_index(F.col(c).cast("double"), edges[c]).cast("double")

    rows = (_cells(df, binned, bin_of).where(F.col("x").isNotNull())
            .groupBy("k", "x").agg(F.count(F.lit(1)).alias("n")).collect())
    for c in binned:
        out[c] = {"counts": [0] * (len(edges[c]) - 1), "under": 0, "over": 0}
    for r in rows:
        c, b, n = binned[r["k"]], int(r["x"]), int(r["n"])
        if b == -1:
            out[c]["under"] = n
        elif b == -2:
            out[c]["over"] = n
        else:
            out[c]["counts"][b] = n
    return out


def histogram_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, edges, counts)`` for each column."""
    summary = univariate(df, columns)
    edges = {c: histogram_edges(summary[c]["min"], summary[c]["max"], _integral(df, c))
             for c in columns}
    counts = histogram_counts(df, edges)
    rows = [(c, edges[c], counts[c]["counts"]) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, edges array<double>, "
                                                 "counts array<bigint>")


def _integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.IntegralType)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, row_count)`` of non-null values (as text), all
    columns in one grouped count."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    return (df.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


def frequencies(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """Value counts of categorical columns as a profile document holds them."""
    out: dict[str, dict[str, int]] = {c: {} for c in columns}
    for r in value_counts(df, columns).collect() if columns else []:
        out[r["column_name"]][r["value"]] = r["row_count"]
    return out


def frequency_table(df: DataFrame, columns: Sequence[str],
                    labels: Mapping[str, Mapping] | None = None) -> DataFrame:
    """``(column_name, value, row_count, label)`` per column and non-null value."""
    label = F.lit(None).cast("string")
    for c, names in (labels or {}).items():
        for v, name in names.items():
            label = F.when((F.col("column_name") == c) & (F.col("value") == str(v)), name).otherwise(label)
    return value_counts(df, columns).withColumn("label", label)


def profile(df: DataFrame, features: Sequence[str], predictors: Sequence[str],
            categorical: Sequence[str], training_edges: Mapping[str, list] | None = None) -> list[dict]:
    """One entry per profiled column.

    Continuous columns get statistics and histograms -- on their own edges,
    or on ``training_edges`` (then with ``under``/``over`` counts) --
    categorical columns get null and non-null counts and value frequencies.
    """
    columns = list(features) + list(predictors)
    continuous = [c for c in columns if c not in categorical]
    cats = [c for c in columns if c in categorical]

    def category_counts() -> dict:
        if not cats:
            return {}
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cats)],
                     *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cats)]).first()
        return {c: (int(row[f"n{i}"]), int(row[f"c{i}"])) for i, c in enumerate(cats)}

    # The passes are independent (histograms need the statistics' range only
    # without training edges), so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        summary_f = pool.submit(univariate, df, continuous)
        freq_f = pool.submit(frequencies, df, cats)
        cat_counts_f = pool.submit(category_counts)
        if training_edges is None:
            summary = summary_f.result()
            edges = {c: histogram_edges(summary[c]["min"], summary[c]["max"], _integral(df, c))
                     for c in continuous}
            counts = histogram_counts(df, edges) if continuous else {}
        else:
            edges = {c: training_edges.get(c) for c in continuous}
            counts_f = pool.submit(histogram_counts, df, edges)
            summary = summary_f.result()
            counts = counts_f.result() if continuous else {}
        freq, cat_counts = freq_f.result(), cat_counts_f.result()
    entries = []
    for c in columns:
        group = "features" if c in features else "predictors"
        if c in categorical:
            nulls, cnt = cat_counts[c]
            entries.append({"column_name": c, "group_name": group, "kind": "categorical",
                            "nulls": nulls, "cnt": cnt, "frequency": freq[c]})
        else:
            s = dict(summary[c])
            s.update({"column_name": c, "group_name": group, "kind": "continuous",
                      "edges": edges[c], **counts[c]})
            entries.append(s)
    return entries


def profile_table(spark, entries: list[dict], drift: bool = False) -> DataFrame:
    fields = PROFILE_FIELDS + (DRIFT_FIELDS if drift else [])
    rows = [tuple(e.get(name) for name, _ in fields) for e in entries]
    return spark.createDataFrame(rows, _schema(fields))


def profile_document(entries: list[dict], num_rows: int,
                     labels: Mapping[str, Mapping] | None = None) -> dict:
    """The profile as a JSON-ready document: ``num_rows``, then ``features``
    and ``predictors`` keyed by column name.  Null counts are written only
    when non-zero."""
    labels = labels or {}
    doc: dict = {"num_rows": num_rows, "features": {}, "predictors": {}}
    for e in entries:
        if e["kind"] == "categorical":
            values = sorted(e["frequency"])
            given = {str(k): v for k, v in labels.get(e["column_name"], {}).items()}
            body = {"type": "categorical", "group": "default",
                    "category_dictionary": {v: v for v in values},
                    "category_labels": {v: given.get(v, v) for v in values},
                    "ordinal": False,
                    "statistics": {"frequency": e["frequency"]}}
        else:
            st = {k: e[k] for k in ("cnt", "min", "max", "mean", "std", "skew", "kurt", "ste",
                                    "cv", "var", "sum", "uss", "css")}
            if e.get("nulls"):
                st["nulls"] = e["nulls"]
            st["histogram"] = {"edges": e["edges"], "values": e["counts"]}
            if "under" in e and e.get("under") is not None:
                st["histogram"].update({"under": e["under"], "over": e["over"]})
            body = {"type": "continuous", "group": "default", "statistics": st}
        doc[e["group_name"]][e["column_name"]] = body
    return doc
