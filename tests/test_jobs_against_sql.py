"""Tests that every job with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from inspect import signature

import pytest

from strongroom.plans.catalog import discover_jobs
from strongroom.session import ROWS_PER_TASK, settings
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

EXACT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
}
WRITING_JOBS = [
    n for n, job in EXACT_JOBS.items() if "output_dir" in signature(job).parameters
]
# Force large-scale query plans on small tables: split skewed keys and use shuffle joins.
LARGE_SCALE_CONF = {ROWS_PER_TASK: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, awkward_dir, empty_dir, tmp_path_factory):
    """Yield the input directory and a future per selected job, running eight jobs at a time.

    Jobs that write output run twice against the same warehouse and return both results.
    """
    input_dir, conf = {
        "sample": (data_dir("sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    job_names = {params["name"] for params in cases if params["runs"] == request.param}
    output_root = tmp_path_factory.mktemp("outputs")

    def run(name):
        job = EXACT_JOBS[name]
        if name not in WRITING_JOBS:
            return [job(spark, input_dir).toArrow()]
        return [
            job(spark, input_dir, str(output_root / name)).toArrow() for _ in range(2)
        ]

    with settings(spark, conf), ThreadPoolExecutor(8) as pool:
        yield input_dir, {
            name: pool.submit(run, name) for name in EXACT_JOBS if name in job_names
        }


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(runs, name):
    input_dir, futures = runs
    sql = getattr(import_module(f"{EXACT_JOBS[name].__module__}_sql"), name.upper())
    assert_same_rows(futures[name].result()[0], run_duckdb_sql(input_dir, sql))


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_is_idempotent(runs, name):
    first, rerun = runs[1][name].result()
    if name == "mart_refresh_periods":
        assert not any(rerun["refreshed"].to_pylist())
        first = first.drop_columns("refreshed")
        rerun = rerun.drop_columns("refreshed")
    assert_same_rows(rerun, first)
