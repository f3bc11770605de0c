"""Empty-input tests for jobs that have no reference SQL."""

import pytest

from seasongap.registry import get_all_jobs
from seasongap.statements import list_jobs_with_sql

JOBS = get_all_jobs()
EXPECTED_ROWS_FOR_EMPTY_INPUT = {"sampled_incomplete_share": [(0, 0, None)]}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - list_jobs_with_sql()))
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(
        name, []
    )
