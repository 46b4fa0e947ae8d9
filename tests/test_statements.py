"""Tests that each job with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from spokehouse.plans.catalog import get_all_jobs
from spokehouse.plans.statements import list_statement_names
from tests.comparing import assert_matches_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_names()]
JOBS_WITHOUT_REFERENCE_SQL = [
    name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("feeds", ["supplied_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, feeds, name):
    data_dir = request.getfixturevalue(feeds)
    assert_matches_reference_sql(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_feeds(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
