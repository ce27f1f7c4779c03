"""Tests that aggregation task counts scale with rows, regardless of default shuffle partitions."""

import uuid

import pytest
from pyspark.sql import functions as F

from regulars.definitions import build_job_sql
from regulars.operators import activity
from regulars.operators.spreading import spread, profile_key_skew
from regulars.plans import market, reports
from tests.compare import assert_same_rows, run_query
from tests.samples import booking, change, write_tables

NUM_ORDERS = 120
# An order contributes to its own week and to the eight weeks whose lookback window includes it.
NUM_INPUT_WEEKS = 9


@pytest.fixture
def folder(tmp_path):
    """Write synthetic orders from distinct customers at one outlet with two cuisine tags."""
    bookings = [booking(f"b{n}", n, 1, "03-05") for n in range(NUM_ORDERS)]
    return write_tables(
        tmp_path,
        bookings=bookings,
        merchants=[(1, "Alpha", "Thai,Soup")],
        booking_changes=[change(1, "07-02", bookings[0])],
    )


@pytest.fixture
def stages_of(spark, folder, configure):
    """Return a helper that runs a job, validates its output and returns its Spark stages."""

    def run_job(job, rows_per_task: int, **options) -> list:
        configure({"spark.regulars.rowsPerTask": str(rows_per_task)})
        spark_context = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            rows = job(spark, folder, **options).collect()
        finally:
            spark_context.setLocalProperty("spark.jobGroup.id", None)
        assert rows
        if sql := build_job_sql(job):
            assert_same_rows(rows, run_query(folder, sql))
        tracker = spark_context.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ]
        return [stage for stage in stages if stage]

    return run_job


@pytest.fixture
def most_tasks(stages_of):
    """Return a helper that gets the maximum task count across a job's stages."""
    return lambda job, rows_per_task: max(
        stage.numTasks for stage in stages_of(job, rows_per_task)
    )


def count_stages_with_tasks(num_tasks: int, stages: list) -> int:
    """Count the stages that completed exactly `num_tasks` tasks. Skipped stages complete none."""
    return len(
        {stage.stageId for stage in stages if stage.numCompletedTasks == num_tasks}
    )


def test_tag_lapse_tasks_scale_with_tags_and_weeks(most_tasks):
    assert (
        most_tasks(reports.tag_lapse_backfill, 54)
        == NUM_ORDERS * 2 * NUM_INPUT_WEEKS / 54
    )


def test_brand_lapse_tasks_scale_with_weeks(most_tasks):
    assert (
        most_tasks(reports.brand_lapse_backfill, 27)
        == NUM_ORDERS * NUM_INPUT_WEEKS / 27
    )


def test_halving_rows_per_task_doubles_backfill_tasks(most_tasks):
    job = reports.brand_lapse_backfill
    assert most_tasks(job, 18) == 2 * most_tasks(job, 36)


def test_restatement_tasks_scale_with_weeks(most_tasks):
    assert most_tasks(reports.restate_reports, 27) == NUM_ORDERS * NUM_INPUT_WEEKS / 27


def test_top_brands_by_tag_tasks_scale_with_tags(most_tasks):
    assert most_tasks(market.top_brands_by_tag, 6) == NUM_ORDERS * 2 / 6


def test_city_scorecard_tasks_scale_with_weeks(most_tasks):
    assert (
        most_tasks(reports.city_label_scorecard, 27)
        == NUM_ORDERS * NUM_INPUT_WEEKS / 27
    )


def test_brand_sales_as_booked_tasks_scale_with_orders(most_tasks):
    assert most_tasks(market.brand_sales_as_booked, 3) == NUM_ORDERS / 3


def test_stored_fact_pair_week_aggregation_tasks_scale_with_rows(stages_of, tmp_path):
    job = reports.brand_lapse_backfill
    out_dir = tmp_path / "out"
    stages_of(job, NUM_ORDERS, out_dir=out_dir)
    assert (
        count_stages_with_tasks(
            NUM_ORDERS // 6, stages_of(job, 6, out_dir=out_dir, reuse_fact=True)
        )
        == 1
    )


@pytest.mark.parametrize("heavy", [7, None])
def test_skewed_customer_rows_are_preaggregated_before_shuffle(
    spark, configure, monkeypatch, heavy
):
    configure({"spark.regulars.rowsPerTask": "200"})
    orders_df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, heavy).otherwise(F.col("id")).alias("customer_id"),
        F.expr("DATE '2024-03-04'").alias("week"),
        F.expr("DATE '2024-03-04' + int(id % 7)").alias("booked_on"),
        (F.col("id") / 4).alias("gmv_usd"),
        F.when(F.col("id") % 2 == 0, F.expr("0.25BD")).alias("promo_usd"),
    )
    fact_df = activity.orders_to_fact_rows(orders_df)
    keys = ["customer_id", "week"]
    partition_sizes = []

    def spy_spread(*args):
        repartitioned_df = spread(*args)
        partition_sizes.extend(
            size
            for _, size in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned_df

    monkeypatch.setattr(activity, "spread", spy_spread)
    aggregated_df = activity.reaggregate_balanced(
        fact_df, keys, profile_key_skew(fact_df, "customer_id")
    )
    assert_same_rows(aggregated_df, activity.reaggregate(fact_df, keys))
    assert len(partition_sizes) == 30 and max(partition_sizes) <= 200


def test_backfill_fact_rollup_tasks_scale_with_orders(stages_of):
    # One stage rolls orders up into the fact table, and another aggregates it by pair and week.
    assert (
        count_stages_with_tasks(
            NUM_ORDERS // 6, stages_of(reports.brand_lapse_backfill, 6)
        )
        == 2
    )


def test_restatement_labeling_tasks_scale_with_tags(stages_of):
    # One stage aggregates and flags the pair-week rows for both tags; another runs the lookback.
    assert (
        count_stages_with_tasks(
            NUM_ORDERS * 2 // 10, stages_of(reports.restate_reports, 10)
        )
        == 2
    )


def test_city_pair_week_aggregation_tasks_scale_with_rows(stages_of):
    assert (
        count_stages_with_tasks(
            NUM_ORDERS // 6, stages_of(reports.city_label_scorecard, 6)
        )
        == 1
    )
