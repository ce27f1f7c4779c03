"""Tests that every job handles empty tables and every model handles a single order."""

import math

import pytest

from regulars.catalog import JOBS, discover_jobs
from regulars.plans import estimates, forecasts
from tests.samples import booking, write_tables

MODEL_AND_ESTIMATE_JOBS = [
    *discover_jobs(forecasts),
    *discover_jobs(estimates),
    "brand_flow_rank",
]


@pytest.mark.parametrize("job", JOBS.values())
def test_empty_tables_return_no_rows(spark, empty_dir, concurrently, job):
    assert concurrently(lambda job: job(spark, empty_dir).collect()) == []


@pytest.mark.parametrize("name", MODEL_AND_ESTIMATE_JOBS)
def test_single_order_returns_finite_results(spark, tmp_path, name):
    order = booking("only", 1, 1, "05-28", promo=1.0)
    input_dir = write_tables(
        tmp_path, bookings=[order], merchants=[(1, "Alpha", "Thai")]
    )
    rows = JOBS[name](spark, input_dir).collect()
    # The only customer has already ordered from the only brand, so there is nothing to recommend.
    assert bool(rows) == (name != "brand_recommendations")
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
