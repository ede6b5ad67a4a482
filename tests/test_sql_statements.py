"""Every job that has a SQL statement gives the same rows as DuckDB on that statement."""

import pytest

from ratingflow.plans import jobs, sql_statements
from tests.compare import assert_same_rows

NAMES = sql_statements.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, small, name):
    assert_same_rows(getattr(jobs, name)(spark, small), small, sql_statements.statement(name))
