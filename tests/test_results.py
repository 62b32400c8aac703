"""Compare each job that has an exact result with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import EXACT_JOBS, compute_expected_rows
from tests.support import assert_same_rows, collect_rows

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected case to a future of its rows. Small jobs mostly wait, so run them concurrently."""

    def run_job(job, tables):
        return collect_rows(job(spark, tables.folder))

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(request, results, job, data):
    expected = compute_expected_rows(job, request.getfixturevalue(data))
    assert expected or data == "empty", "the tables give this job nothing to do"
    assert_same_rows(results[job, data].result(), expected)
