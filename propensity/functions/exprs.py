"""Reusable native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_hash(seed: int | str, key: Column) -> Column:
    """First 8 hex digits of ``md5(seed || ':' || key)`` as a non-negative long.

    Depends only on the seed and the key, so it is independent of
    partitioning and stable as a table grows.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_uniform(seed: int | str, key: Column) -> Column:
    """A repeatable uniform number in [0, 1) per key: ``split_hash / 2**32``."""
    return split_hash(seed, key).cast("double") / F.lit(TWO_POW_32)


def sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_from_text(value: Column) -> Column:
    """A 0/1 class from JSON scalar text; null unless it reads as 0 or 1.

    Numbers and strings holding numbers are accepted (``1``, ``"0"``,
    ``1.0``); anything else (``0.7``, ``2``, ``true``, text) is null.
    """
    number = F.when(value.rlike(r"^\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*$"), value.try_cast("double"))
    return F.when(number.isin(0.0, 1.0), number.cast("int"))
