"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from staylake import jobs
from staylake.reference_sql import all_reference_sql
from tests.compare import assert_same_rows

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf001), sf001, SQL[name], rel=1e-7)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd), odd, SQL[name], rel=1e-7)
