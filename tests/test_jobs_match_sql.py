"""Compare the output of each deterministic job with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemap.catalog import JOBS
from tests.statements import SQL_BY_JOB
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(JOBS[job](spark, data_dir), SQL_BY_JOB[job], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["folder"], case["job"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, folder, job):
    comparisons[folder, job].result()
