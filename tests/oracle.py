"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["bank_customer", "bank_accounts", "bank_transactions", "scorer_output",
          "logit_models", "model_registry"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _plain(x):
    """Timezone-aware datetimes as naive UTC, for comparison with Spark's."""
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return x


def _close(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(_plain(x)) if not isinstance(x, float) else round(x, 6))
                 for x in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9):
    """Multiset equality with a relative tolerance on floats."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    left = sorted(spark_rows, key=_key)
    right = sorted(duck_rows, key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
