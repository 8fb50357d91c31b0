"""Declarative feature transforms: fill, bin, one-hot encode, recode, scale.

Transforms are frozen specs.  ``fit`` computes the few values they need
(medians, lower medians, ranges) with distributed aggregates and returns them
as a small dict; ``apply`` turns specs plus fitted values into native column
expressions evaluated in a single ``select``.  Every spec reads its *original*
input column, so one column may feed several specs side by side (a state code
can be one-hot encoded after filling and recoded without filling).  Applying
never changes the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.operators import quantiles


@dataclass(frozen=True)
class Fill:
    """Replace nulls of ``column`` into ``out``.

    ``how`` is ``median`` (numbers; mean of the middle two when even),
    ``lower_median`` (any ordered type) or ``literal`` (``value``).
    ``dtype="int"`` truncates the result toward zero.
    """
    column: str
    out: str | None = None
    how: str = "median"
    value: object = None
    dtype: str | None = None


@dataclass(frozen=True)
class EqualWidthBins:
    """Number ``column`` into ``k`` equal-width bins 1..k over its fitted range.

    Nulls are filled first (``fill`` as in :class:`Fill`).  A constant column
    gives bin 1; values outside the fitted range are clamped to 1..k.
    """
    column: str
    out: str
    k: int
    fill: str = "median"


@dataclass(frozen=True)
class OneHot:
    """0/1 flags for listed values: ``flags`` maps input value -> flag column.

    Matching is exact (case- and space-sensitive); any other value sets no
    flag.  Nulls are filled first by ``fill`` (``lower_median``, ``literal``
    with ``value``, or ``None`` to leave them unmatched).
    """
    column: str
    flags: dict
    fill: str | None = "lower_median"
    value: object = None


@dataclass(frozen=True)
class Recode:
    """Keep listed values of ``column`` as they are; everything else, null
    included, becomes ``default``."""
    column: str
    out: str
    kept: Sequence = field(default_factory=list)
    default: str = "OTHER"


def _fill_key(column: str, how: str) -> tuple:
    return (how, column)


def fit(df: DataFrame, specs: Iterable) -> dict:
    """Fitted values for ``specs`` over ``df`` (medians, ranges)."""
    specs = list(specs)
    fitted: dict = {}
    requests: dict[str, str] = {}
    for spec in specs:
        how = spec.how if isinstance(spec, Fill) else getattr(spec, "fill", None)
        if how in ("median", "lower_median"):
            if requests.setdefault(spec.column, how) != how:
                raise ValueError(f"{spec.column}: conflicting fills {how} and {requests[spec.column]}")
    for column, value in quantiles.fit_fill_values(df, requests).items():
        fitted[_fill_key(column, requests[column])] = value
    bins = [s for s in specs if isinstance(s, EqualWidthBins)]
    if bins:
        aggs = []
        for s in bins:
            filled = _filled(s.column, s.fill, None, fitted)
            aggs += [F.min(filled).alias(f"lo_{s.out}"), F.max(filled).alias(f"hi_{s.out}")]
        row = df.agg(*aggs).first()
        for s in bins:
            fitted[("range", s.out)] = (row[f"lo_{s.out}"], row[f"hi_{s.out}"])
    return fitted


def _filled(column: str, how: str | None, value, fitted: dict) -> Column:
    c = F.col(column)
    if how in ("median", "lower_median"):
        fill = fitted[_fill_key(column, how)]
        return c if fill is None else F.coalesce(c, F.lit(fill))
    if how == "literal":
        return F.coalesce(c, F.lit(value))
    return c


def bin_expr(x: Column, lo, hi, k: int) -> Column:
    """``min(k, floor(k * (x - lo) / (hi - lo)) + 1)``, clamped to 1..k.

    A constant range gives 1; a null input stays null.
    """
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(k)) * (x.cast("double") - F.lit(float(lo)))
                  / F.lit(float(hi) - float(lo))) + F.lit(1)
    return F.when(x.isNotNull(), F.least(F.lit(k), F.greatest(F.lit(1), raw)).cast("int"))


def expressions(specs: Iterable, fitted: dict) -> list[Column]:
    """Output columns of ``specs`` as native expressions."""
    cols: list[Column] = []
    for s in specs:
        if isinstance(s, Fill):
            e = _filled(s.column, s.how, s.value, fitted)
            if s.dtype == "int":
                e = e.cast("double").cast("int")  # double -> int truncates toward zero
            cols.append(e.alias(s.out or s.column))
        elif isinstance(s, EqualWidthBins):
            lo, hi = fitted[("range", s.out)]
            cols.append(bin_expr(_filled(s.column, s.fill, None, fitted), lo, hi, s.k).alias(s.out))
        elif isinstance(s, OneHot):
            x = _filled(s.column, s.fill, s.value, fitted)
            for value, out in s.flags.items():
                cols.append(F.when(x == F.lit(value), F.lit(1)).otherwise(F.lit(0)).alias(out))
        elif isinstance(s, Recode):
            x = F.col(s.column)
            cols.append(F.when(x.isin(list(s.kept)), x).otherwise(F.lit(s.default)).alias(s.out))
        else:
            raise TypeError(f"unknown transform {s!r}")
    return cols


def apply(df: DataFrame, specs: Iterable, fitted: dict, keep: Sequence[str] = ()) -> DataFrame:
    """One ``select``: the ``keep`` columns unchanged, then every spec's output."""
    specs = list(specs)
    return df.select(*[F.col(k) for k in keep], *expressions(specs, fitted))


def fit_apply(df: DataFrame, specs: Iterable, keep: Sequence[str] = ()) -> DataFrame:
    specs = list(specs)
    return apply(df, specs, fit(df, specs), keep)


# ---------------------------------------------------------------- scaling

def fit_min_max(df: DataFrame, columns: Sequence[str]) -> dict:
    """Per-column (min, max) over ``df`` in one aggregate."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def min_max_expr(column: str, lo, hi) -> Column:
    """``(x - lo) / (hi - lo)`` as double; a constant column (lo = hi) gives 0.

    Values outside the fitted range are not clipped.
    """
    x = F.col(column).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def apply_min_max(df: DataFrame, bounds: dict, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(k) for k in keep],
                     *[min_max_expr(c, lo, hi).alias(c) for c, (lo, hi) in bounds.items()])
