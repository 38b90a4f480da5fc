"""Check that every job with a reference SQL statement matches DuckDB's result for it."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_jobs_concurrently,
    run_sql,
    settings,
)
from tillworks.jobs import JOBS, PACKAGES


def _collect_sql_statements() -> dict[str, str]:
    module_names = (f"{package.__name__}.sql" for package in PACKAGES)
    modules = [vars(import_module(name)) for name in module_names if find_spec(name)]
    return {
        job: module[job.upper()]
        for job in JOBS
        for module in modules
        if job.upper() in module
    }


STATEMENTS = _collect_sql_statements()


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_jobs_concurrently(request, lambda job: JOBS[job](spark, sample))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with settings(spark, LARGE_SCALE_CONF):
        return run_jobs_concurrently(request, lambda job: JOBS[job](spark, awkward))


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return run_jobs_concurrently(request, lambda job: JOBS[job](spark, empty))


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample, sample, job):
    expected = run_sql(sample, STATEMENTS[job])
    assert expected.num_rows > 0
    assert_same_rows(on_sample[job].result(), expected)


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_edge_cases_without_broadcast_joins(on_awkward, awkward, job):
    expected = run_sql(awkward, STATEMENTS[job])
    assert expected.num_rows > 0
    assert_same_rows(on_awkward[job].result(), expected)


@pytest.mark.parametrize("job", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty, empty, job):
    assert_same_rows(on_empty[job].result(), run_sql(empty, STATEMENTS[job]))


@pytest.mark.parametrize("job", [job for job in JOBS if job not in STATEMENTS])
def test_jobs_without_reference_sql_on_empty_tables(on_empty, job):
    expected_row_counts = {
        "approx_feed_cardinality": 1,
        "csv_profile": 8,
        "report_suite_timed_run": 7,
        "warehouse_build_from_csv": 1,
        "warehouse_load_from_csv": 1,
    }
    assert len(on_empty[job].result()) == expected_row_counts.get(job, 0)
