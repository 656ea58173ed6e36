"""Every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfold.cli import get_all_jobs
from tallyfold.definitions import load_sql_definitions
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, collect_dicts, query

JOBS = get_all_jobs()
DEFINITIONS = load_sql_definitions()
# Maps each dataset fixture to the Spark settings it runs with.
CASES = {"sample_dir": {}, "awkward_dir": LARGE_INPUT_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=CASES)
def started(request, spark):
    """Submit the selected jobs in one shared session; yield the data directory and futures."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CASES[request.param].items():
        session.conf.set(key, value)
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)

    def run_job(name):
        return collect_dicts(JOBS[name](session, data_dir))

    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_sql_definition(started, name):
    data_dir, futures = started
    assert_same_rows(futures[name].result(), query(data_dir, DEFINITIONS[name]))
