"""Compare every job that has an exact result with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from seasongap.registry import get_all_jobs
from seasongap.statements import list_jobs_with_sql, load_statement
from tests.support import bag, plain, run_sql

JOBS = get_all_jobs()
ORDERED_JOBS = {
    "incomplete_report",
    "library_season_summary",
    "held_episode_listing",
    "order_by_title",
    "order_episodes",
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected jobs concurrently, since a single job leaves cores idle on small tables."""

    def run_case(name: str, data_dir: str):
        result = JOBS[name](spark, data_dir)
        return result.schema, result.collect(), run_sql(data_dir, load_statement(name))

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["name"], case["tables"]) for case in selected]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_case, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_reference_sql(runs, name, tables):
    schema, rows, expected = runs[name, tables].result()

    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert schema.simpleString() == expected_schema.simpleString()
    normalize = plain if name in ORDERED_JOBS else bag
    assert normalize(rows) == normalize(expected)
