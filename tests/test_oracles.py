"""Every job that has reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import oracle_compare as O
import pytest

from logscope import jobs, oracles


@pytest.fixture(scope="module")
def con(sf001):
    return O.duck(sf001)


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    columns, got = O.spark_rows(getattr(jobs, name)(spark, sf001))
    expected = con.execute(oracles.ORACLE_SQL[name]).df()
    assert list(expected.columns) == columns
    assert O.rows(expected, columns) == got
