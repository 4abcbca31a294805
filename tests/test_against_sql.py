"""Compare every job that has a reference SQL query with that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewtone.plans.catalog import JOBS
from tests.support import assert_same_rows, run_sql, load_reference_sql


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward, empty):
    """Yield result futures for the selected cases. Small jobs mostly wait on Spark, so they run concurrently."""
    data_dirs = {"sample": sample, "awkward": awkward, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, tables: str):
        return JOBS[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if load_reference_sql(name)])
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), load_reference_sql(name))
    actual = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
