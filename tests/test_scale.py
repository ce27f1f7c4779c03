"""Test the query plan properties that determine performance on large and skewed tables."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regulars import Weeks
from regulars.operators.joins import join_totals, lookup
from regulars.operators.ordering import with_previous, with_prefix_sum
from regulars.operators.scorecards import build_lapse_scorecard
from regulars.plans import details, market, reports, retention, upkeep
from tests.compare import assert_same_rows
from tests.samples import WEEK


@pytest.fixture
def plan(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 48,000 rows where a third share one hot key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(0, 48_000, numPartitions=32).select(key.alias("key"))


def test_bookings_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan
):
    plan_text = plan(details.current_week(spark, sample_dir))
    [scan] = re.findall(r"FileScan.*bookings.parquet.*", plan_text)
    for predicate in (
        "EqualTo(city_id,10)",
        "EqualTo(state,COMPLETED)",
        "(booked_on,2024-03-10)",
    ):
        assert predicate in scan
    assert "booking_code" not in scan and "loaded_at" not in scan


def test_salting_preserves_pushdown_and_column_pruning(
    spark, sample_dir, plan, as_if_large
):
    plan_text = plan(retention.winback_targets(spark, sample_dir))
    [scan] = re.findall(r"FileScan.*bookings.parquet.*", plan_text)
    assert "salt" in plan_text and "Broadcast" not in plan_text
    assert "(booked_on,2024-01-08)" in scan and "promo_value" not in scan


@pytest.mark.parametrize(
    "weeks, shuffles", [(Weeks.only(WEEK), 2), (reports.REPORT_WEEKS, 3)]
)
def test_report_scans_pruned_partitions_once(
    spark, sample_dir, tmp_path, plan, weeks, shuffles
):
    reports.weekly_activity(spark, sample_dir, tmp_path)
    plan_text = plan(
        build_lapse_scorecard(spark.read.parquet(f"{tmp_path}/weekly_activity"), weeks)
    )
    [partition_filters] = re.findall(r"PartitionFilters: \[(.*?)\]", plan_text)
    assert str(weeks.extended(before=8).first) in partition_filters
    assert plan_text.count("Exchange") == shuffles and "Join" not in plan_text


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(retention.winback_targets(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_spreads_hot_keys_across_partitions(
    spark, skewed, configure, as_if_large, how
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(0, 48_000, 2).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    joined_df = lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 48_000 / 10


@pytest.mark.parametrize(
    "job",
    [
        market.brand_switching,
        retention.acquisition_brand_value,
        details.customer_lifecycle,
        reports.refresh_partitions,
        upkeep.lapse_restatement,
    ],
)
def test_hot_key_detection_does_not_recompute_joins(
    spark, awkward_dir, as_if_large, monkeypatch, job
):
    df_class = type(spark.range(0))
    captured_plans = []
    original_freq_items = df_class.freqItems

    def spy_freq_items(df, *args):
        captured_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_freq_items(df, *args)

    monkeypatch.setattr(df_class, "freqItems", spy_freq_items)
    job(spark, awkward_dir)
    assert captured_plans and not any(
        "Join" in plan_text for plan_text in captured_plans
    )


def test_hot_keys_match_across_integer_types(spark, skewed, as_if_large):
    lookup_df = spark.range(1).select(F.col("id").cast("int").alias("key"))
    assert lookup(skewed, lookup_df, ["key"], "inner").count() == 16_000


def test_join_totals_splits_skewed_partitions(skewed, configure, as_if_large, plan):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = skewed.withColumn("filler", F.rand(1))
    joined_df = join_totals(df, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan(joined_df)


def test_with_previous_matches_lag_across_partitions(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "8"})
    rng = random.Random(1)
    df = spark.createDataFrame(
        [
            (max(0, rng.randrange(-2000, 4000)), rng.randrange(1500))
            for _ in range(12_000)
        ],
        ["key", "moment"],
    )
    previous = F.lag(F.struct("moment")).over(
        Window.partitionBy("key").orderBy("moment")
    )
    result_df = with_previous(df, "key", ["moment"])
    assert_same_rows(result_df, df.distinct().withColumn("previous", previous))
    assert (
        result_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_prefix_sum_carries_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("id % 3 > 0 AS key", "id", "id AS w")
    prefix_sum = F.sum("w").over(Window.partitionBy("key").orderBy("id")) - F.col("w")
    result_df = with_prefix_sum(df, "key", ["id"], "w")
    assert_same_rows(result_df, df.withColumn("before", prefix_sum))
