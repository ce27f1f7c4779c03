"""Tests for streaming jobs with restarts, different micro-batch boundaries and late data."""

import json
import os
from datetime import datetime

import pytest

from regulars.definitions import build_job_sql
from regulars.sources.stored import StoredTable
from regulars.streaming import feed, jobs, lifecycle, sales
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import files_by_partition, find_rewritten_partitions, stopped_at
from tests.samples import booking, change, parse_day, write_parquet_file

SINKS = [
    (jobs.stream_weekly_activity, sales.WeeklyActivitySink),
    (jobs.stream_trailing_tag_sales, sales.TrailingTagSalesSink),
    (jobs.stream_corrected_sales, sales.CorrectedSalesSink),
    (jobs.stream_brand_lifecycle, lifecycle.BrandLifecycleSink),
    (jobs.stream_first_order_markers, lifecycle.FirstOrderMarkersSink),
    (jobs.stream_churn_alerts, lifecycle.ChurnAlertsSink),
    (jobs.stream_feed_dedup, feed.FeedUpsertSink),
]


@pytest.mark.parametrize("job, sink", SINKS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, job, sink
):
    with stopped_at(sink, "add", call=2, after=True):
        job(spark, awkward_dir, tmp_path, batches=4)
    result_df = job(spark, awkward_dir, tmp_path, batches=4)
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 4
    if sql := build_job_sql(job):
        assert_matches_sql(result_df, awkward_dir, sql)
    else:
        assert_same_rows(result_df, job(spark, awkward_dir, batches=1))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one file to each given table and runs a job incrementally."""
    write_parquet_file(
        tmp_path / "merchants.parquet", "merchants", [(1, "Alpha", "Thai")]
    )

    def append_and_run(job, settings=None, **tables):
        for table_name, rows in tables.items():
            table_dir = tmp_path / f"{table_name}.parquet"
            write_parquet_file(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
                table_name,
                rows,
            )
        return job(spark, tmp_path, tmp_path / "out", **(settings or {})).collect()

    return append_and_run


def test_late_booking_relabels_only_weeks_whose_lookback_includes_it(deliver, tmp_path):
    job = jobs.stream_brand_lifecycle
    counts_dir = tmp_path / "out/stream_brand_lifecycle/counts"
    bookings = [booking("a", 1, 1, "03-05"), booking("b", 2, 1, "03-12")]
    assert all(
        row.unseen_customers for row in deliver(job, bookings=bookings, first_orders=[])
    )
    files_before = files_by_partition(counts_dir)
    rows_by_week = {
        row.week: row for row in deliver(job, bookings=[booking("c", 1, 1, "01-08")])
    }
    assert rows_by_week[parse_day("03-04")].resurrected_customers == 1
    assert find_rewritten_partitions(counts_dir, files_before) == {
        "2024-01-08",
        "2024-03-04",
    }


def test_new_file_with_old_modification_time_is_processed(deliver, tmp_path):
    deliver(jobs.stream_weekly_activity, bookings=[booking("a", 1, 1, "03-05")])
    restored_file = tmp_path / "bookings.parquet" / "restored.parquet"
    write_parquet_file(restored_file, "bookings", [booking("b", 1, 1, "03-06")])
    old_mtime = restored_file.stat().st_mtime - 365 * 86_400
    os.utime(restored_file, (old_mtime, old_mtime))
    assert [row.orders for row in deliver(jobs.stream_weekly_activity)] == [2]


def test_alerts_fire_as_event_time_advances_and_are_retracted_by_late_bookings(deliver):
    def get_alerts(*bookings, run_date="03-01"):
        tables = {"bookings": bookings} if bookings else {}
        rows = deliver(
            jobs.stream_churn_alerts, {"run_date": parse_day(run_date)}, **tables
        )
        return sorted(
            (row.customer_id, row.churned_on, row.returned_on) for row in rows
        )

    assert get_alerts(booking("a", 1, 1, "01-07"), booking("b", 2, 1, "02-04")) == []
    assert get_alerts(booking("c", 2, 1, "02-05")) == [(1, parse_day("02-05"), None)]
    assert get_alerts(booking("d", 1, 1, "02-20")) == [
        (1, parse_day("02-05"), parse_day("02-20"))
    ]
    assert (
        get_alerts(booking("e", 1, 1, "01-23"), booking("misdated", 3, 1, "12-31"))
        == []
    )
    assert get_alerts(run_date="03-05") == [(2, parse_day("03-05"), None)]


def test_marker_is_emitted_once_both_join_sides_arrive(deliver):
    job = jobs.stream_first_order_markers
    assert (
        deliver(job, bookings=[booking("a", 1, 1, "01-02")], first_orders=[(2, "b")])
        == []
    )
    assert len(deliver(job, first_orders=[(1, "a")])) == 1
    markers = deliver(
        job, bookings=[booking("b", 2, 1, "06-04"), booking("a", 1, 1, "01-02")]
    )
    assert_same_rows(
        markers,
        [(1, "Alpha", parse_day("01-01"), 1), (2, "Alpha", parse_day("06-03"), 1)],
    )


def test_marker_batch_appends_one_file_per_week_partition(
    deliver, tmp_path, as_if_large
):
    job = jobs.stream_first_order_markers
    for batch_num in (1, 2):
        customer_ids = range(100 * batch_num, 100 * batch_num + 100)
        assert (
            len(deliver(job, {"batches": 1}, **make_input_batch(customer_ids, "01-02")))
            == 100 * batch_num
        )
        partition_files = files_by_partition(
            tmp_path / "out/stream_first_order_markers/markers"
        )
        assert len(partition_files["2024-01-01"]) == batch_num


def test_markers_handle_duplicates_and_nulls_with_state_row_tracking_disabled(
    deliver, monkeypatch
):
    tracking_values = []
    original_add = lifecycle.FirstOrderMarkersSink.add

    def spy_add(self, batch, batch_id):
        conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
        tracking_values.append(batch.sparkSession.conf.get(conf_key, "true"))
        original_add(self, batch, batch_id)

    monkeypatch.setattr(lifecycle.FirstOrderMarkersSink, "add", spy_add)
    bookings = [
        *[booking("a", 1, 1, "01-02")] * 2,
        booking("a", 1, None, "01-09"),
        booking("guest", None, 1, "01-02"),
        booking(None, 2, 1, "01-02"),
        booking("undated", 3, 1, "01-02", booked_on=None),
    ]
    first_orders = [(1, "a"), (1, "a"), (None, "guest"), (2, None), (3, "undated")]
    for _ in range(2):
        markers = deliver(
            jobs.stream_first_order_markers,
            bookings=bookings,
            first_orders=first_orders,
        )
        assert_same_rows(
            markers,
            [(1, "Alpha", parse_day("01-01"), 1), (1, None, parse_day("01-08"), 1)],
        )
    assert set(tracking_values) == {"false"}


def test_corrections_move_sales_between_weeks_and_drop_empty_weeks(deliver):
    def get_weekly_gmv(*changes, **tables):
        rows = deliver(jobs.stream_corrected_sales, booking_changes=changes, **tables)
        return {row.week: row.gmv_usd for row in rows}

    stored_rows = [
        booking("a", 1, 1, "01-02", float("inf")),
        booking("b", 1, 1, "01-02"),
    ]
    date_change = change(1, "04-02", booking("a", 1, 1, "01-09", 40))
    assert get_weekly_gmv(date_change, bookings=stored_rows) == {
        parse_day("01-01"): 5,
        parse_day("01-08"): 20,
    }
    assert get_weekly_gmv(change(2, "04-01", "a"), change(3, "04-01", "b")) == {
        parse_day("01-08"): 20
    }
    assert get_weekly_gmv(change(4, "04-03", "a"), date_change) == {}


def make_input_batch(customer_ids: range, booked_on: str) -> dict[str, list]:
    """Build a booking dated 'MM-DD' per customer, with its first-order, CDC and feed records."""
    bookings = {n: booking(f"b{n}", n, 1, booked_on) for n in customer_ids}
    received_at = datetime.fromisoformat(f"2024-{booked_on}")
    return {
        "bookings": list(bookings.values()),
        "first_orders": [(n, f"b{n}") for n in bookings],
        "booking_changes": [change(n, booked_on, row) for n, row in bookings.items()],
        "booking_feed": [
            (n, received_at, json.dumps(row, default=str))
            for n, row in bookings.items()
        ],
    }


@pytest.mark.parametrize("job, sink", [SINKS[2], *SINKS[4:]])
def test_small_batch_reads_only_affected_state_and_partitions(
    deliver, monkeypatch, tmp_path, job, sink
):
    deliver(job, {"batches": 1}, **make_input_batch(range(200), "01-02"))
    # Advance event time past the first week so that its alerts are finalized.
    deliver(job, {"batches": 1}, **make_input_batch(range(200, 201), "05-07"))
    opened_dirs = []
    batch_rows = []
    original_open = StoredTable._open
    original_add = sink.add

    def spy_open(table, root, folders):
        opened_dirs.extend(folders)
        return original_open(table, root, folders)

    def spy_add(self, batch, batch_id):
        batch_rows.extend(batch.collect())
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_open", spy_open)
            original_add(
                self,
                batch.sparkSession.createDataFrame(batch_rows, batch.schema),
                batch_id,
            )

    monkeypatch.setattr(sink, "add", spy_add)
    assert deliver(job, {"batches": 1}, **make_input_batch(range(201, 202), "05-14"))
    assert len(batch_rows) == 1 and any(tmp_path.rglob("state/*/*/*.changelog"))
    assert not any(path.endswith("=2024-01-01") for path in opened_dirs)
    assert sum("bucket=" in path for path in opened_dirs) <= 1
