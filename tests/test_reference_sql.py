"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from jobmart import jobs
from jobmart.oracle import load_oracle_sql
from tests.conftest import duckdb_rows, normalized, spark_rows

QUERIES = sorted(load_oracle_sql())


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, load_oracle_sql()[name])
    assert [c.lower() for c in cols] == df.columns
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
