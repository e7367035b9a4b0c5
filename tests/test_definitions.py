"""Check that every job with a SQL definition matches it on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earlybell.catalog import all_jobs
from earlybell.definitions import statements
from earlybell.operators.skew import SLICE_ROWS_SETTING
from tests.support import SMALL_SLICE_ROWS, assert_same_rows, run_reference_query

JOBS = all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since small jobs are dominated by single-threaded query planning."""
    small_slice_session = spark.newSession()
    small_slice_session.conf.set(SLICE_ROWS_SETTING, SMALL_SLICE_ROWS)

    def submit_comparison(name, folder):
        session = small_slice_session if folder == "odd_dir" else spark
        data_dir = request.getfixturevalue(folder)
        return pool.submit(
            lambda: assert_same_rows(
                JOBS[name](session, data_dir), run_reference_query(name, data_dir)
            )
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["folder"]): submit_comparison(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in statements()])
def test_job_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()
