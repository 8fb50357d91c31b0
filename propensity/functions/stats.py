"""Descriptive statistics as aggregate expressions.

With ``n`` the non-null count and ``m_k = sum((x - mean)^k) / n``:
``var = css / n`` (population), ``std = sqrt(var)``, ``ste = std / sqrt(n)``,
``cv = 100 * std / mean``,
``skew = m3 / m2^1.5 * n^2 / ((n-1)(n-2))`` and
``kurt = m4 / m2^2 * n^2 (n+1) / ((n-1)(n-2)(n-3)) - 3 (n-1)^2 / ((n-2)(n-3))``.
A zero denominator gives null.  Spark's ``skewness`` is ``m3 / m2^1.5`` and
its ``kurtosis`` is ``m4 / m2^2 - 3``; both come from numerically stable
central-moment aggregates, so one pass computes everything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_COLUMNS = ["nulls", "cnt", "min", "max", "sum", "mean", "uss", "css", "var", "std",
                "ste", "cv", "skew", "kurt"]


def moment_aggregates(x: Column, prefix: str) -> list[Column]:
    """Raw aggregates of one column, named ``<prefix>_<what>``."""
    d = x.cast("double")
    return [
        F.count_if(x.isNull()).alias(f"{prefix}_nulls"),
        F.count(d).alias(f"{prefix}_cnt"),
        F.min(d).alias(f"{prefix}_min"),
        F.max(d).alias(f"{prefix}_max"),
        F.sum(d).alias(f"{prefix}_sum"),
        F.avg(d).alias(f"{prefix}_mean"),
        F.sum(d * d).alias(f"{prefix}_uss"),
        F.var_pop(d).alias(f"{prefix}_var"),
        F.skewness(d).alias(f"{prefix}_g1"),
        F.kurtosis(d).alias(f"{prefix}_g2"),
    ]


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def statistics_struct(prefix: str) -> Column:
    """Finished statistics of one column from :func:`moment_aggregates` outputs."""
    def c(what: str) -> Column:
        return F.col(f"{prefix}_{what}")

    n = c("cnt").cast("double")
    var = c("var")
    std = F.sqrt(var)
    skew = c("g1") * _div(n * n, (n - 1) * (n - 2))
    kurt = ((c("g2") + F.lit(3.0)) * _div(n * n * (n + 1), (n - 1) * (n - 2) * (n - 3))
            - _div(F.lit(3.0) * (n - 1) * (n - 1), (n - 2) * (n - 3)))
    return F.struct(
        c("nulls").cast("long").alias("nulls"),
        c("cnt").cast("long").alias("cnt"),
        c("min").alias("min"), c("max").alias("max"),
        c("sum").alias("sum"), c("mean").alias("mean"),
        c("uss").alias("uss"),
        (var * n).alias("css"),
        var.alias("var"),
        std.alias("std"),
        _div(std, F.sqrt(n)).alias("ste"),
        _div(F.lit(100.0) * std, c("mean")).alias("cv"),
        skew.alias("skew"),
        kurt.alias("kurt"),
    )
