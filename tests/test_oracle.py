"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from adyield import jobs
from adyield.sql import oracle_queries
from conftest import data_root
from oracle import diff, duck, rows_of_spark, rows_of_sql

QUERIES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def con():
    return {name: duck(os.path.join(data_root(), name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, con, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(con[folder], oracle_queries()[name])
    assert got == want, diff(got, want)
