"""Tests that each job returns the same rows as its SQL spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from socialmart.catalog import JOBS
from socialmart.sql_specs import has_spec
from tests.support import assert_same_rows, collect_records, run_sql_spec

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs' rows, keyed by (job, input_dir).

    Scheduling overhead dominates these small jobs, so several run concurrently.
    """
    cases = [
        (
            item.callspec.params["job"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, input_dir: str) -> list[dict]:
        return collect_records(JOBS[job](spark, input_dir))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_matches_sql_spec(request, results, tables, job):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql_spec(input_dir, job)
    assert expected, "the tables should give this job something to return"
    assert_same_rows(results[job, input_dir].result(), expected)
