"""Check that each job with a reference `.sql` file returns the same rows and types as that query in DuckDB."""

import pytest

from raceline.catalog import jobs, sql_files
from tests.support import assert_matches_sql, side_by_side

CASES = [
    (job_name, dataset)
    for dataset in ("odd", "small", "empty")
    for job_name in jobs()
    if job_name in sql_files()
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, small_dir, empty_dir):
    data_dirs = {"odd": odd_dir, "small": small_dir, "empty": empty_dir}

    def run_and_compare(case):
        job_name, dataset = case
        assert_matches_sql(
            jobs()[job_name](spark, data_dirs[dataset]), job_name, data_dirs[dataset]
        )

    with side_by_side(request, run_and_compare) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
