"""Every job with a SQL definition returns the same result as that query."""

import pytest

from factorloom.registry import get_all_jobs, get_sql_definition
from tests.support import assert_same_table, get_query_plan, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_sql_definition(job)
}


def assert_job_matches_sql(spark, job_name, data_dir):
    result_df = JOBS_WITH_SQL[job_name](spark, data_dir)
    plan = get_query_plan(result_df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    expected = run_sql(data_dir, get_sql_definition(JOBS_WITH_SQL[job_name]))
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, small_dir, name):
    assert assert_job_matches_sql(spark, name, small_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
