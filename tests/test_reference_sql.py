"""Every query with reference SQL returns the same rows as DuckDB does."""

import os

import pytest

from macroframe.plans import jobs
from macroframe.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark

REFERENCE = all_reference_sql()
SCALE = os.environ.get("MACROFRAME_TEST_SCALE", "sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_tables(f"{data_dir}/{SCALE}")


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference(spark, data_dir, con, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/{SCALE}")
    got = rows_of_spark(df)
    want = rows_of_duckdb(con, REFERENCE[name], df.columns)
    assert_same_rows(got, want, df.columns)
