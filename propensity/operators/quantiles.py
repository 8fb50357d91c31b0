"""Exact and approximate order statistics that scale with the data.

``F.median`` keeps every distinct value of a column in one task, which does
not hold for billions of rows.  ``select_ranks`` finds exact order statistics
by distributed selection instead:

1. While the candidate band of values is large, ``percentile_approx`` (a
   mergeable sketch, computed partially on every executor) brackets the
   wanted ranks in a narrower value band, and one count tells how many values
   fall below it.  Each round shrinks the band by about ``accuracy / 4``.
2. Once the band holds few values (or few distinct values), its
   ``(value, count)`` pairs -- at most ``max_band`` of them -- are collected and
   walked in order.

Only band-sized summaries reach the driver, never the column itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BAND = 100_000
ACCURACY = 10_000


def _walk(pairs: list[tuple], ranks: Sequence[int], below: int) -> list:
    """Values at 1-based ``ranks`` given sorted (value, count) pairs above ``below``."""
    out = []
    for r in ranks:
        need = r - below
        seen = 0
        for value, count in pairs:
            seen += count
            if seen >= need:
                out.append(value)
                break
        else:
            raise ValueError(f"rank {r} lies outside the collected band")
    return out


def select_ranks(df: DataFrame, column: str, ranks: Sequence[int],
                 max_band: int = MAX_BAND, accuracy: int = ACCURACY) -> list:
    """Exact values at 1-based ascending ``ranks`` among non-null ``column`` values.

    Text compares in byte order.  A band of over about ``max_band`` values is
    narrowed, numbers with ``percentile_approx`` and text by its beginnings.
    """
    ranks = list(ranks)
    if len(ranks) > 1 and max(ranks) - min(ranks) > 1:
        # Distant ranks narrow to different bands: select each on its own.
        return [v for r in ranks for v in select_ranks(df, column, [r], max_band, accuracy)]
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    numeric = isinstance(values.schema["v"].dataType, T.NumericType)
    band = values
    below = 0
    margin = 2.0 / accuracy
    while True:
        stats = band.agg(F.count(F.lit(1)).alias("n"),
                         F.approx_count_distinct("v", 0.05).alias("d")).first()
        n, distinct = int(stats["n"]), int(stats["d"])
        if n <= max_band or distinct <= max_band // 2:
            return _walk(_band_counts(band), ranks, below)
        if not numeric:
            return [_text_at(values, r, max_band) for r in ranks]
        rel = [(r - below) / n for r in ranks]
        p_lo, p_hi = max(0.0, min(rel) - margin), min(1.0, max(rel) + margin)
        lo, hi = band.agg(F.percentile_approx("v", [p_lo, p_hi], accuracy)).first()[0]
        counts = band.agg(
            F.count_if(F.col("v") < F.lit(lo)).alias("below"),
            F.count_if(F.col("v").between(F.lit(lo), F.lit(hi))).alias("inside"),
        ).first()
        new_below, inside = below + int(counts["below"]), int(counts["inside"])
        if not all(new_below < r <= new_below + inside for r in ranks):
            # The sketch missed the ranks: retry this band with a wider margin.
            margin *= 4
            if margin > 1.0:
                raise ValueError(f"{column}: could not bracket ranks {list(ranks)}")
            continue
        if inside >= n:
            # No narrowing possible (the band is one run of ties or fully spanned).
            return _walk(_band_counts(band), ranks, below)
        below = new_below
        band = band.where(F.col("v").between(F.lit(lo), F.lit(hi)))
        margin = 2.0 / accuracy


def _band_counts(band: DataFrame) -> list[tuple]:
    """Sorted (value, count) pairs of a band that was found to be small."""
    return sorted((r["v"], int(r["c"])) for r in band.groupBy("v").agg(F.count(F.lit(1)).alias("c")).collect())


def _text_at(values: DataFrame, rank: int, max_band: int) -> str:
    """The text at a 1-based rank among many: its beginning grows by one
    character per pass, each counting the texts by their next character."""
    start = ""
    while True:
        n, distinct = values.agg(F.count(F.lit(1)), F.approx_count_distinct("v", 0.05)).first()
        if n <= max_band or distinct <= max_band // 2:
            return _walk(_band_counts(values), [rank], 0)[0]
        following = F.substring("v", len(start) + 1, 1)
        for character, count in _band_counts(values.select(following.alias("v"))):
            if rank <= count:
                break
            rank -= count
        if not character:  # the text ends here
            return start
        start += character
        values = values.where(following == F.lit(character))


def _value_counts(df: DataFrame, columns: Sequence[str], cast: str | None) -> dict[str, list]:
    """Sorted (value, count) pairs of several columns in one distributed job."""
    if not columns:
        return {}
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), (F.col(c).cast(cast) if cast else F.col(c)).alias("v"))
        for i, c in enumerate(columns)]))
    rows = (df.select(cells.alias("cell")).select("cell.k", "cell.v")
              .where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")).collect())
    out: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        out[columns[r["k"]]].append((r["v"], int(r["c"])))
    return {c: sorted(v) for c, v in out.items()}


def fit_fill_values(df: DataFrame, requests: dict[str, str],
                    max_band: int = MAX_BAND) -> dict[str, object]:
    """Fill values for many columns with few passes.

    ``requests`` maps column -> ``median`` or ``lower_median``.  One aggregate
    counts every column; columns with a small band of values are then
    resolved together from one grouped count, the rest by distributed
    selection (:func:`select_ranks`).
    """
    cols = list(requests)
    if not cols:
        return {}
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.approx_count_distinct(F.col(c), 0.05).alias(f"d{i}")
                   for i, c in enumerate(cols)]).first()
    ranks: dict[str, list[int]] = {}
    small_num, small_text, large = [], [], []
    for i, c in enumerate(cols):
        n = int(row[f"n{i}"])
        if n == 0:
            continue
        if requests[c] == "median":
            ranks[c] = [(n + 1) // 2] if n % 2 else [n // 2, n // 2 + 1]
        else:
            ranks[c] = [math.ceil(n / 2)]
        if n <= max_band or int(row[f"d{i}"]) <= max_band // 2:
            numeric = isinstance(df.schema[c].dataType, T.NumericType)
            (small_num if numeric else small_text).append(c)
        else:
            large.append(c)
    pairs = {**_value_counts(df, small_num, "double"), **_value_counts(df, small_text, None)}
    values = {c: _walk(pairs[c], ranks[c], 0) for c in small_num + small_text}
    values.update({c: select_ranks(df, c, ranks[c], max_band) for c in large})
    out: dict[str, object] = {}
    for c in cols:
        if c not in values:
            out[c] = None
        elif requests[c] == "median":
            v = values[c]
            out[c] = float(v[0]) if len(v) == 1 else (float(v[0]) + float(v[1])) / 2.0
        else:
            v = values[c][0]
            dtype = df.schema[c].dataType
            out[c] = int(v) if isinstance(dtype, T.IntegralType) else v
    return out


def non_null_count(df: DataFrame, column: str) -> int:
    return int(df.agg(F.count(F.col(column))).first()[0])


def exact_median(df: DataFrame, column: str):
    """Median of non-null values; the mean of the two middle values when even.

    ``None`` when the column has no non-null value.
    """
    n = non_null_count(df, column)
    if n == 0:
        return None
    if n % 2:
        (mid,) = select_ranks(df, column, [(n + 1) // 2])
        return float(mid)
    a, b = select_ranks(df, column, [n // 2, n // 2 + 1])
    return (float(a) + float(b)) / 2.0


def lower_median(df: DataFrame, column: str):
    """Smallest non-null value whose running count reaches half the non-null count.

    Works for text (byte order) and numbers; ``None`` for an all-null column.
    """
    n = non_null_count(df, column)
    if n == 0:
        return None
    (value,) = select_ranks(df, column, [math.ceil(n / 2)])
    return value


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY) -> dict:
    """Approximate medians of numeric columns in one distributed pass.

    The rank error is at most ``n / accuracy`` (0.01% of n by default).
    """
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}
