"""Tests that every job with an exact result returns the same rows as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from eventlake.plans.registry import all_jobs
from eventlake.storage.scratch import tidy_run
from tests.comparing import assert_matches_sql
from tests.settings import LARGE_DATA_CONF, overridden

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}
JOBS_WITH_SQL = [name for name, sql in SQL_STATEMENTS.items() if sql]
JOBS_WITHOUT_SQL = [name for name, sql in SQL_STATEMENTS.items() if not sql]

# Spark config overrides for each test dataset.
DATASET_CONFS = {"sample": {}, "awkward": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="module", params=DATASET_CONFS)
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, since a single small job leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare_with_sql(name):
        session = spark.newSession()
        with overridden(session, DATASET_CONFS[request.param]), tidy_run():
            assert_matches_sql(
                JOBS[name](session, data_dir), data_dir, SQL_STATEMENTS[name]
            )

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
