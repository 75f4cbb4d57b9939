"""Tests that each built-in job with a SQL equivalent matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spendmap.plans import all_jobs
from spendmap.plans.sql import list_jobs_with_sql, build_job_sql
from spendmap.session import as_struct
from tests.support import to_multiset, connect_duckdb

MAX_CONCURRENT_JOBS = 4

_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()[1:]
)
RESULT_COLUMNS = dict(line.split(": ", 1) for line in _RESULT_COLUMN_LINES)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Map each selected test case to a future that resolves to its columns and rows.

    A single job leaves most cores idle on tables this small, so jobs run concurrently, each in
    its own Spark session.
    """

    def run_job(job, data_dir):
        result_df = all_jobs()[job](spark.newSession(), data_dir)
        if job in RESULT_COLUMNS:
            assert (
                result_df.schema.simpleString()
                == as_struct(RESULT_COLUMNS[job]).simpleString()
            )
        return result_df.columns, result_df.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_jobs_with_sql())
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(request, outcomes, tables, job):
    expected = connect_duckdb(request.getfixturevalue(tables)).execute(
        build_job_sql(job)
    )
    columns, rows = outcomes.pop((job, tables)).result()
    assert columns == [column[0] for column in expected.description]
    assert to_multiset(rows) == to_multiset(expected.fetchall())
