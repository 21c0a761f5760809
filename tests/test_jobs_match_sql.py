"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_rows_equal
from wordwash.plans.catalog import JOBS, STATEMENTS


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_typical_data(spark, small, name):
    assert_rows_equal(JOBS[name](spark, small.path), small.sql(STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, odd, name):
    expected = odd.sql(STATEMENTS[name])
    assert len(expected) > 0
    assert_rows_equal(JOBS[name](spark, odd.path), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    expected = empty.sql(STATEMENTS[name]) if name in STATEMENTS else []
    assert_rows_equal(JOBS[name](spark, empty.path), expected)
