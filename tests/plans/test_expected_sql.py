"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lakewright.operators.ordered import MIN_SLICE_ROWS_SETTING
from lakewright.plans.catalog import Job, discover_all_jobs
from lakewright.session import session_settings
from tests.support import assert_same_rows, query


def expected_sql(job: Job) -> str | None:
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.expected_sql"),
        f"{job.__name__.upper()}_SQL",
        None,
    )


JOBS = {name: job for name, job in discover_all_jobs().items() if expected_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected jobs concurrently, with slices small enough to trigger hot-key handling on the test data."""
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "20"}), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), query(data_dir, expected_sql(JOBS[name])))
