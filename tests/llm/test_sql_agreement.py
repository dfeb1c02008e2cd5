"""Compare text jobs that can be fully expressed in SQL against DuckDB reference queries."""

import pytest

from cardsift.llm import jobs, jobs_sql
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.judge_quality: jobs_sql.QUALITY_VERDICTS,
    jobs.report_contamination: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql_on_sample_tables(spark, medium_tables, job):
    expected = run_sql(JOBS[job], medium_tables)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, medium_tables), expected)
