"""Test that every job with a SQL definition returns the same rows as that query."""

import pytest

from regulars import Rules
from regulars.catalog import JOBS
from regulars.definitions import build_job_sql
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [
    pytest.param(job, id=name) for name, job in JOBS.items() if build_job_sql(job)
]


def make_sql_checker(spark, folder):
    return lambda job: assert_matches_sql(
        job(spark, folder), folder, build_job_sql(job)
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, concurrently, job):
    assert concurrently(make_sql_checker(spark, sample_dir)) > 0


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(
    large_spark, awkward_dir, concurrently, job
):
    assert concurrently(make_sql_checker(large_spark, awkward_dir)) > 0


def test_comparison_detects_threshold_off_by_one_day(spark, sample_dir):
    job = JOBS["brand_lapse"]
    off_by_one_df = job(spark, sample_dir, rules=Rules(active_days=29))
    with pytest.raises(AssertionError):
        assert_matches_sql(off_by_one_df, sample_dir, build_job_sql(job))
