"""Check that jobs avoid redundant scans of stored data. All test data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from regulars.definitions import build_job_sql
from regulars.operators import activity
from regulars.operators.orders import select_orders
from regulars.plans import upkeep
from regulars.sources.inputs import Inputs
from regulars.sources.stored import StoredTable
from regulars.streaming import jobs as streams
from tests.compare import assert_matches_sql
from tests.faults import stopped_at
from tests.samples import booking, change, write_tables


@pytest.fixture
def searched_codes(spark, monkeypatch):
    """Record how many rows of the initial orders each hot key detection pass scans."""
    df_class, row_counts = type(spark.range(0)), []
    original_freq_items = df_class.freqItems

    def spy_freq_items(df, *args):
        if any("/starting_" in path for path in df.inputFiles()):
            row_counts.append(df.count())
        return original_freq_items(df, *args)

    monkeypatch.setattr(df_class, "freqItems", spy_freq_items)
    return row_counts


def run_sales_corrections(spark, base_dir, changes: list, batches: int) -> None:
    """Stream changes against 600 orders and compare the result with the reference SQL.

    A third of the orders share one booking code, and some have a null code, merchant or amount.
    """
    bookings = [
        booking(f"b{n}", n, n % 3 or None, "03-05", n % 5 or None) for n in range(398)
    ]
    bookings += [booking("b7", 7, 1, "03-12")] * 200 + [
        booking(None, None, 1, "03-05")
    ] * 2
    base_dir = write_tables(
        base_dir,
        bookings=bookings,
        merchants=[(1, "Alpha", None)],
        booking_changes=changes,
    )
    job = streams.stream_corrected_sales
    assert_matches_sql(
        job(spark, base_dir, batches=batches), base_dir, build_job_sql(job)
    )


def test_large_batches_share_one_hot_key_scan(
    spark, tmp_path, as_if_large, searched_codes
):
    updates = [change(n, "04-02", booking(f"b{n}", n, 1, "03-19")) for n in range(100)]
    deletions = [change(100 + n, "04-03", f"b{n}") for n in range(50, 149)]
    run_sales_corrections(
        spark, tmp_path, updates + deletions + updates[-1:], batches=2
    )
    assert searched_codes == [600]


def test_small_batch_avoids_full_hot_key_scan(
    spark, tmp_path, as_if_large, searched_codes
):
    run_sales_corrections(spark, tmp_path, [change(1, "04-02", "b1")], batches=1)
    assert 0 < max(searched_codes) < 600


@pytest.fixture
def loads(tmp_path):
    """Write one week of orders for a single brand, followed by a late-arriving load.

    The late load contains duplicates, a guest order, a null merchant and a new week.
    """
    initial = [
        booking(f"b{n}", n or None, 1, "03-05", n % 5 or None) for n in range(1000)
    ]
    late = [
        *initial[:10],
        *initial[:2],
        booking("x", 1, None, "03-06"),
        booking("y", 1, 1, "04-01"),
    ]
    late = [row | {"loaded_at": datetime(2024, 4, 2)} for row in late]
    return write_tables(
        tmp_path / "in", bookings=initial + late, merchants=[(1, "Alpha", None)]
    )


def test_late_merge_reads_stored_partitions_once(
    spark, loads, as_if_large, monkeypatch
):
    job = upkeep.weekly_activity_late_merge
    original_write = DataFrameWriter.parquet
    reads_stored = []

    def spy_write(writer, *args, **kwargs):
        paths = writer._df.inputFiles()
        reads_stored.append(
            any("/loaded_activity/partition_date=" in path for path in paths)
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert_matches_sql(job(spark, loads), loads, build_job_sql(job))
    assert sum(reads_stored) == 1


def test_load_interrupted_between_writes_is_applied_once(
    spark, loads, tmp_path, as_if_large
):
    job = upkeep.weekly_activity_late_merge
    with stopped_at(StoredTable, "stage_except", after=True):
        job(spark, loads, tmp_path / "out")
    assert_matches_sql(job(spark, loads, tmp_path / "out"), loads, build_job_sql(job))


def test_orders_with_null_load_time_are_merged(spark, tmp_path, as_if_large):
    rows = [
        booking("a", 1, 1, "03-05"),
        *[booking("b", 1, 1, "03-06", loaded_at=None)] * 2,
    ]
    fact_df = upkeep.weekly_activity_late_merge(
        spark, write_tables(tmp_path, bookings=rows)
    )
    assert [row.orders for row in fact_df.collect()] == [3]


def test_loads_are_aggregated_in_balanced_partitions_without_sampling(
    spark, loads, configure, capsys
):
    configure({"spark.regulars.rowsPerTask": "50"})
    inputs = Inputs(spark, loads)
    orders_df = select_orders(inputs.loaded_bookings)
    facts_df = activity.build_facts_per_load(
        orders_df, inputs.merchants, activity.count_orders_per_load(orders_df)
    )
    facts_df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan and "hashpartitioning" not in plan
    partition_sizes = [
        size for _, size in facts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 20 and max(partition_sizes) < 80
