"""Test that every job with a reference SQL query returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plain_sql import get_job_sql
from tests.awkward import generate_edge_case_inputs
from tests.support import assert_same_rows, run_sql, write_inputs

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"integer": "int", "varchar": "string"}


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs(seed=1)
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently since one job leaves most cores idle."""

    def run_job(name: str, inputs: str):
        result_df = JOBS[name](spark, folders[inputs])
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, inputs):
    actual_dtypes, actual_rows = results[name, inputs].result()
    expected = run_sql(folders[inputs], get_job_sql(JOBS[name]))
    duckdb_dtypes = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert actual_dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in duckdb_dtypes
    ]
    assert_same_rows(actual_rows, expected.fetchall())
