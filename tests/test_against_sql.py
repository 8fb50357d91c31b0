"""Queries against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from oracle import assert_same_rows, duck
from propensity.plans import catalog
from propensity.plans import sql as statements

NAMES = sorted(statements.statements())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(catalog, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    expected = con.execute(statements.statements()[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert_same_rows(got, expected)
