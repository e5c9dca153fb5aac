"""Compare every exact job with an independent reference implementation on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force import estimates, files, pages
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql
from wagelens.catalog import get_equivalent_sql, discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
BRUTE_FORCE = {
    name: func
    for name, func in (vars(pages) | vars(files) | vars(estimates)).items()
    if name in JOBS
}

pytestmark = pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently because stage scheduling dominates on small tables."""

    def run_job(name, inputs):
        session = spark.newSession()
        for key, value in CLUSTER_LIKE_CONF.items() if inputs == "awkward" else ():
            session.conf.set(key, value)
        return JOBS[name](session, folders[inputs]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(runs, folders, name, inputs):
    result = runs[name, inputs].result()
    expected = run_sql(folders[inputs], get_equivalent_sql(JOBS[name]))
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(runs, folders, name, inputs):
    assert_same_rows(runs[name, inputs].result(), BRUTE_FORCE[name](folders[inputs]))
