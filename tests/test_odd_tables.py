"""Jobs with SQL on the odd tables (nulls, repeated rows, repeated keys) against DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows
from tests.conftest import data_root
from tickwise.plans import headlines, load_sql, market, sql_names

JOBS = {name: getattr(market, name, None) or getattr(headlines, name) for name in sql_names()}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, odd_duck, name):
    df = JOBS[name](spark, odd_dir)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(odd_duck, load_sql(name), cols), 0, rel=1e-8, abs_=1e-8)
