"""Tests that rows unaffected by a step are excluded from its shuffles. All data is synthetic."""

from datetime import datetime, timedelta

import pytest

from regulars.definitions import build_job_sql
from regulars.models import recommendations
from regulars.operators import acquisition, activity, joins
from regulars.plans import upkeep
from regulars.streaming import jobs as streams
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import WEEK, booking, change, write_tables

NUM_STORED_ROWS = 1000


@pytest.fixture
def folder(tmp_path):
    """Write one week of bookings, plus a few late-arriving rows, an update and a delete."""
    stored_rows = [
        booking(f"b{n}", n or None, 1, "03-05") for n in range(NUM_STORED_ROWS)
    ]
    late_rows = [row | {"loaded_at": datetime(2024, 4, 2)} for row in stored_rows[:10]]
    late_rows.append(
        booking("other", NUM_STORED_ROWS, 2, "03-06", loaded_at=datetime(2024, 4, 2))
    )
    changes = [
        change(1, "04-02", "b1"),
        change(2, "04-02", booking("b2", 2, 1, "03-12")),
    ]
    return write_tables(
        tmp_path,
        bookings=stored_rows + late_rows,
        merchants=[(1, "Alpha", None)],
        booking_changes=changes,
    )


@pytest.fixture
def rows_given_to(monkeypatch, as_if_large):
    """Return a helper that spies on a function and records its first argument's row counts."""

    def spy_on(target, name: str) -> list[int]:
        row_counts, original = [], getattr(target, name)

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy_on


@pytest.mark.parametrize("words, most_passed", [(1, 20_000), (joins.MOST_WORDS, 2_000)])
def test_bloom_filter_split_preserves_rows_and_matches(
    spark, as_if_large, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "MOST_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(1_000).selectExpr("CAST(nullif(id, 0) AS int) AS key")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, lookup_df, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("key IS NULL OR key < 1000").isEmpty()
    assert candidates_df.count() <= most_passed


def test_late_load_reaggregates_only_affected_rows(spark, folder, rows_given_to):
    job = upkeep.weekly_activity_late_merge
    merge_input_counts = rows_given_to(activity, "merge_load")
    assert_matches_sql(job(spark, folder), folder, build_job_sql(job))
    assert 20 <= sum(merge_input_counts) < NUM_STORED_ROWS / 5


def test_cdc_merge_joins_only_candidate_bookings(spark, folder, rows_given_to):
    job = upkeep.bookings_merge_changes
    join_input_counts = rows_given_to(joins, "lookup")
    assert_matches_sql(job(spark, folder), folder, build_job_sql(job))
    assert 0 < sum(join_input_counts) < NUM_STORED_ROWS / 5


def test_cdc_micro_batch_joins_only_candidate_orders(spark, folder, rows_given_to):
    job = streams.stream_corrected_sales
    join_input_counts = rows_given_to(joins, "lookup")
    assert_matches_sql(job(spark, folder, batches=1), folder, build_job_sql(job))
    assert 0 < sum(join_input_counts) < NUM_STORED_ROWS / 5


def test_recommendations_read_only_links_needed_for_top_k(spark, rows_given_to):
    candidate_counts = rows_given_to(recommendations, "_best")
    visits = [
        (n, brand, day_offset)
        for n in range(100)
        for day_offset, brand in enumerate([-1, n])
    ]
    orders = [
        (n, brand, WEEK + timedelta(day_offset)) for n, brand, day_offset in visits
    ]
    orders = spark.createDataFrame(orders, ["customer_id", "brand", "booked_on"])
    expected = [
        (n, rank, brand)
        for n in range(100)
        for rank, brand in enumerate([b for b in range(3) if b != n][:2], start=1)
    ]
    assert_same_rows(recommendations.recommend_brands(orders, 2), expected)
    # Candidates per customer: two links from the hub brand (-1), one from the customer's
    # own brand, and four popular brands.
    assert candidate_counts[0] == 100 * 7
    # Only the two customers who already ordered from a top neighbor of the hub need more links.
    assert 0 < sum(candidate_counts[1:]) <= 2 * 8


def test_first_orders_join_uses_only_candidate_bookings(spark, folder, rows_given_to):
    bookings_df = spark.read.parquet(f"{folder}/bookings.parquet")
    first_orders = [
        (None, "b0"),
        (3, "b3"),
        (3, "b3"),
        (20, "b20"),
        (21, "b22"),
        (23, None),
    ]
    first_orders_df = spark.createDataFrame(
        first_orders, "customer_id long, booking_code string"
    )
    join_input_counts = rows_given_to(joins, "lookup")
    matched_df = acquisition.get_first_order_bookings(bookings_df, first_orders_df)
    assert sorted(row.booking_code for row in matched_df.collect()) == [
        "b20",
        "b3",
        "b3",
    ]
    assert 0 < sum(join_input_counts) < NUM_STORED_ROWS / 5
