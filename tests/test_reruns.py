"""Test idempotency, recovery and incremental writes when jobs rerun on one output directory."""

from datetime import datetime

import pytest

from regulars import Rules, Scope, Weeks
from regulars.plans import extracts, reports, upkeep
from regulars.plans.warehouse import Warehouse
from regulars.sources.inputs import Inputs
from regulars.sources.schemas import SchemaError
from regulars.sources.stored import StoredTable
from regulars.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.faults import files_by_partition, find_rewritten_partitions, stopped_at
from tests.samples import (
    WEEK,
    booking,
    change,
    parse_day,
    make_worked_example,
    write_parquet_file,
    write_tables,
)

NEXT_WEEK = parse_day("03-11")


@pytest.fixture
def tables():
    return make_worked_example()


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tables, tmp_path, out):
    def run_job(job, out_dir=out, **settings):
        return job(
            spark, write_tables(tmp_path / "in", **tables), out_dir, **settings
        ).collect()

    return run_job


def test_report_overwrites_only_its_week_partition(run, out):
    run(reports.brand_lifecycle, week=NEXT_WEEK)
    before = files_by_partition(out / "brand_lifecycle")
    assert_same_rows(run(reports.brand_lifecycle), run(reports.brand_lifecycle))
    assert find_rewritten_partitions(out / "brand_lifecycle", before) == {str(WEEK)}


def test_report_can_reuse_stored_fact_table(run, tables):
    with pytest.raises(FileNotFoundError):
        run(reports.brand_lapse, reuse_fact=True)
    expected = run(reports.brand_lapse)
    tables["bookings"].clear()
    assert_same_rows(run(reports.brand_lapse, reuse_fact=True), expected)
    assert run(reports.brand_lapse) == []


@pytest.mark.parametrize("job", [reports.brand_lapse, streams.stream_weekly_activity])
def test_rerun_rejects_different_scope(run, job):
    run(job)
    with pytest.raises(ValueError, match="city_id=10.*not for.*city_id=20"):
        run(job, scope=Scope(city_id=20))


def test_scorecard_rerun_rejects_different_rules(run):
    run(reports.brand_lapse)
    with pytest.raises(ValueError, match="active_days=28.*not for.*active_days=21"):
        run(reports.brand_lapse, week=NEXT_WEEK, rules=Rules(active_days=21))


@pytest.mark.parametrize(
    "job, settings",
    [
        (reports.brand_lifecycle, {"reuse_fact": True}),
        (reports.weekly_report_run, {"late_weeks": 0}),
        (extracts.stored_report_input, {}),
    ],
)
def test_missing_and_partial_weeks_are_backfilled_before_read(run, out, job, settings):
    run(reports.weekly_activity, start=parse_day("01-22"), end=parse_day("01-22"))
    run(reports.weekly_activity, start=parse_day("02-26"), end=parse_day("02-26"))
    before = files_by_partition(out / "weekly_activity")
    assert_same_rows(run(job, **settings), run(job, None))
    assert "2024-02-26" not in find_rewritten_partitions(
        out / "weekly_activity", before
    )


@pytest.mark.parametrize("job", [reports.brand_lapse, reports.weekly_activity])
def test_subsequent_job_preserves_corrections(spark, run, tables, out, job):
    tables["booking_changes"] = [change(1, "03-12", "b01")]
    corrected = run(reports.refresh_partitions)
    run(job)
    assert_same_rows(spark.read.parquet(f"{out}/weekly_activity"), corrected)


def test_replay_rejects_modified_file_of_same_length(run, tables):
    run(streams.stream_trailing_tag_sales, batches=1)
    tables["bookings"][0]["gross_value"] += 1
    with pytest.raises(ValueError, match="has changed"):
        run(streams.stream_trailing_tag_sales, batches=1)


def test_complete_week_is_not_overwritten_by_monday_only_data(run, out):
    run(reports.weekly_activity, start=WEEK, end=WEEK)
    before = files_by_partition(out / "weekly_activity")
    run(reports.weekly_activity, start=parse_day("02-26"), end=parse_day("02-26"))
    assert find_rewritten_partitions(out / "weekly_activity", before) == {"2024-02-26"}


def test_resumed_backfill_stores_each_week_once(run):
    with stopped_at(Warehouse, "publish", after=True):
        run(reports.brand_lapse_backfill)
    assert_same_rows(
        run(reports.brand_lapse_backfill), run(reports.brand_lapse_backfill, None)
    )


@pytest.mark.parametrize("after", [False, True])
def test_resumed_weekly_run_writes_only_missing_tables(run, out, after):
    with stopped_at(Warehouse, "publish", call=2, after=after):
        run(reports.weekly_report_run)
    published = {
        name: files_by_partition(out / name) for name in reports.WEEKLY_TABLES[:2]
    }
    assert_same_rows(
        run(reports.weekly_report_run), run(reports.weekly_report_run, None)
    )
    assert all(
        before and not find_rewritten_partitions(out / name, before)
        for name, before in published.items()
    )


def test_rerun_of_completed_weekly_run_includes_late_rows(run, tables):
    first_run = run(reports.weekly_report_run)
    tables["bookings"].append(booking("late", 1, 1, "03-09"))
    for totals, expected_orders in [
        (first_run, 9),
        (run(reports.weekly_report_run), 10),
    ]:
        orders_by_table = {
            row.table_name: row.orders for row in totals if row.week == WEEK
        }
        assert (
            orders_by_table["weekly_activity"]
            == orders_by_table["brand_lifecycle"]
            == expected_orders
        )


def test_weekly_run_can_apply_corrections(run, tables):
    tables["booking_changes"] = [change(1, "03-12", "b01")]
    corrected = run(reports.weekly_report_run, corrected=True)
    del tables["bookings"][0]
    assert_same_rows(corrected, run(reports.weekly_report_run, None))


def test_weekly_run_skips_weeks_outside_late_arrival_window(run, tables, out):
    tables["bookings"] += [
        booking("x", 10, 3, f"{week:%m-%d}") for week in Weeks.before(WEEK, 8)
    ]
    run(reports.weekly_report_run, late_weeks=1)
    before = files_by_partition(out / "weekly_activity")
    totals = run(reports.weekly_report_run, week=NEXT_WEEK, late_weeks=1)
    assert find_rewritten_partitions(out / "weekly_activity", before) == {
        str(WEEK),
        str(NEXT_WEEK),
    }
    assert_same_rows(totals, run(reports.weekly_report_run, None, week=NEXT_WEEK))


@pytest.mark.parametrize("job", [reports.weekly_report_run, reports.tag_lifecycle])
def test_missing_column_fails_before_any_write(spark, tables, tmp_path, out, job):
    input_dir = write_tables(tmp_path, **tables)
    write_parquet_file(tmp_path / "first_orders.parquet", "merchants", [])
    with pytest.raises(SchemaError, match="first_orders: customer_id"):
        job(spark, input_dir, out)
    assert not out.exists()


def test_refresh_drops_emptied_partitions_and_preserves_others(run, tables, out):
    run(reports.weekly_activity)
    before = files_by_partition(out / "weekly_activity")
    tables["booking_changes"] = [
        change(n, "04-01", code) for n, code in enumerate(["b16", "b19", "b08"])
    ]
    weeks = Weeks(parse_day("02-26"), WEEK)
    fact_rows = run(reports.refresh_partitions, weeks=weeks)
    stored_weeks = {row.week for row in fact_rows}
    assert (
        parse_day("02-26") not in stored_weeks
        and {parse_day("01-01"), NEXT_WEEK} <= stored_weeks
    )
    assert find_rewritten_partitions(out / "weekly_activity", before) == {
        "2024-02-26",
        "2024-03-04",
    }
    assert_same_rows(run(reports.refresh_partitions, weeks=weeks), fact_rows)


def test_only_stale_weeks_are_restated(run, tables):
    assert run(reports.restate_reports) == []
    tables["booking_changes"] = [
        change(1, "02-01", booking("b08", 4, 3, "01-08")),
        change(2, "07-01", "b08"),
        change(3, "06-30", "b19"),
    ]
    restated_weeks = {
        row.week for row in run(reports.restate_reports) if row[0] == "brand_lapse"
    }
    assert restated_weeks == {parse_day("02-26"), WEEK}


def test_restatement_skips_weeks_between_distant_corrections(run, tables, out):
    tables["bookings"] += [booking("x", 1, 1, day) for day in ("04-15", "05-06")]
    tables["booking_changes"] = [
        change(1, "07-01", "b08"),
        change(2, "07-01", booking("y", 2, 1, "06-24")),
    ]
    run(reports.restate_reports)
    assert set(files_by_partition(out / "brand_lapse")) == {"2024-02-26", "2024-06-24"}
    assert "2024-04-15" not in files_by_partition(out / "weekly_activity")


def test_stale_changes_in_later_run_are_ignored(run, tables, out):
    tables["booking_changes"] = [
        change(1, "04-02", booking("b01", 1, 1, "01-02")),
        change(2, "04-02", "b19"),
    ]
    merged = run(upkeep.bookings_merge_changes)
    assert [row.booked_on for row in merged if row.corrected] == [parse_day("01-02")]
    before = files_by_partition(out / "bookings")
    tables["booking_changes"] = [
        change(3, "04-01", "b01"),
        change(4, "04-01", booking("b19", 5, 1, "03-11")),
    ]
    assert_same_rows(run(upkeep.bookings_merge_changes), merged)
    assert not find_rewritten_partitions(out / "bookings", before)


def test_interrupted_change_merge_can_be_retried(run, tables):
    tables["booking_changes"] = [change(1, "04-02", booking("b19", 5, 1, "01-02"))]
    with stopped_at(StoredTable, "_publish"):
        run(upkeep.bookings_merge_changes)
    assert_same_rows(
        run(upkeep.bookings_merge_changes), run(upkeep.bookings_merge_changes, None)
    )


@pytest.mark.parametrize("after", [False, True])
def test_late_load_is_applied_once_to_affected_partitions_only(run, tables, out, after):
    run(upkeep.weekly_activity_late_merge)
    before = files_by_partition(out / "loaded_activity")
    tables["bookings"].append(
        booking("late", 7, 3, "01-09", loaded_at=datetime(2024, 5, 1))
    )
    with stopped_at(StoredTable, "_publish", after=after):
        run(upkeep.weekly_activity_late_merge)
    fact_rows = run(upkeep.weekly_activity_late_merge)
    assert [(row.customer_id, row.orders) for row in fact_rows if row.loads == 2] == [
        (7, 2)
    ]
    assert find_rewritten_partitions(out / "loaded_activity", before) == {"2024-01-08"}


def test_rows_loaded_in_same_month_count_as_one_load_across_runs(run, tables):
    run(upkeep.weekly_activity_late_merge)
    for month in (3, 4):
        tables["bookings"].append(
            booking("x", 1, 1, "03-06", loaded_at=datetime(2024, month, 20))
        )
    fact_rows = run(upkeep.weekly_activity_late_merge)
    assert [(row.orders, row.loads) for row in fact_rows if row.loads > 1] == [(3, 2)]
    assert_same_rows(fact_rows, run(upkeep.weekly_activity_late_merge, None))


def test_rows_timestamped_at_or_before_last_load_are_merged(run, tables):
    tables["bookings"] = [booking("a", 1, 1, "03-05")]
    run(upkeep.weekly_activity_late_merge)
    tables["bookings"] += [booking("b", 1, 1, "03-05"), booking("c", 1, 1, "02-29")]
    for _ in range(2):
        fact_rows = run(upkeep.weekly_activity_late_merge)
        assert sorted((row.orders, row.loads) for row in fact_rows) == [(1, 1), (2, 1)]


def test_merged_source_rows_can_be_archived_but_not_modified(run, tables):
    tables["bookings"] = [booking("a", 1, 1, "03-05")]
    run(upkeep.weekly_activity_late_merge)
    tables["bookings"] = [booking("a", 1, 1, "03-05", gross=11)]
    with pytest.raises(ValueError, match="have changed in weeks.*2024-03-04"):
        run(upkeep.weekly_activity_late_merge)
    tables["bookings"] = [booking("b", 1, 1, "03-06")]
    assert [row.orders for row in run(upkeep.weekly_activity_late_merge)] == [2]


@pytest.mark.parametrize(
    "job",
    [
        upkeep.bookings_merge_changes,
        upkeep.weekly_activity_late_merge,
        upkeep.first_orders_upsert,
        upkeep.merchants_upsert,
    ],
)
def test_rerun_without_new_data_writes_no_files(run, tables, out, job):
    tables["booking_changes"] = [change(1, "04-02", "b19")]
    tables["merchant_edits"] = [(1, 3, parse_day("05-01"), "Newer", None)]
    tables["first_orders"].append((50, None))
    first_run, before = run(job), set(out.rglob("*"))
    assert_same_rows(run(job), first_run)
    assert set(out.rglob("*")) == before


def test_upsert_preserves_bucket_count_and_rewrites_only_changed_buckets(
    run, tables, out
):
    tables["first_orders"] += [(n, None) for n in range(100, 400)]
    run(upkeep.first_orders_upsert, buckets=20)
    before = files_by_partition(out / "first_orders")
    tables["first_orders"].append((100, "found"))
    assert (100, "found", "kept") in run(upkeep.first_orders_upsert)
    assert (
        len(before) == 20
        and len(find_rewritten_partitions(out / "first_orders", before)) == 1
    )
    with pytest.raises(ValueError, match="has 20 buckets"):
        run(upkeep.first_orders_upsert, buckets=8)


def test_backdated_edit_does_not_overwrite_newer_record(run, tables):
    tables["merchant_edits"] = [(1, 3, parse_day("05-01"), "Newer", None)]
    run(upkeep.merchants_upsert)
    tables["merchant_edits"] = [(2, 3, parse_day("04-01"), "Older", "Soup")]
    merchants_by_id = {
        row.merchant_id: tuple(row) for row in run(upkeep.merchants_upsert)
    }
    assert merchants_by_id[3] == (3, "Newer", None, parse_day("05-01"), "updated")


def test_upsert_rejects_duplicate_merchant_ids(run, tables):
    tables["merchants"].append((3, "Other", None))
    with pytest.raises(ValueError, match="merchant 3 has 2 rows"):
        run(upkeep.merchants_upsert)


def test_stored_first_order_is_never_overwritten(run, tables):
    first_run = run(upkeep.first_orders_upsert)
    assert (9, "b18", "inserted") in first_run
    tables["bookings"].append(booking("earlier", 9, 1, "01-01"))
    tables["first_orders"].append((50, "upstream"))
    assert_same_rows(
        run(upkeep.first_orders_upsert), first_run + [(50, "upstream", "kept")]
    )


def test_derived_first_orders_can_be_read_as_input(spark, run, tables, out):
    run(upkeep.derive_first_orders)
    assert_same_rows(
        Inputs(spark, out).first_orders, tables["first_orders"] + [(9, "b18")]
    )
