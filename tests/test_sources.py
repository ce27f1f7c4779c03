"""Tests for input schema validation, scratch directories and stored tables."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from regulars.plans import reports
from regulars.sources import files, schemas, scratch
from regulars.sources.inputs import Inputs
from regulars.sources.stored import StoredTable, open_weekly_table
from tests.compare import assert_same_rows
from tests.faults import files_by_partition, find_rewritten_partitions, stopped_at
from tests.samples import WEEK, booking, parse_day, make_worked_example, write_tables

FIRST = parse_day("01-01")
SECOND = parse_day("01-08")
THIRD = parse_day("01-15")


def test_schema_error_reports_every_violation(spark):
    df = spark.createDataFrame([], "merchant_id string, brand string")
    with pytest.raises(
        schemas.SchemaError, match="merchant_id is string, .* tags .* missing"
    ):
        schemas.enforce_schema(df, schemas.MERCHANTS, "merchants")


def test_schema_accepts_string_dates_small_integers_and_decimals(spark):
    df = spark.createDataFrame(
        [("AAA", "2024-03-04 23:59:00", Decimal("2.5"), None, 1)],
        "currency string, rate_date string, fx_per_usd decimal(5,1), published_at timestamp, x int",
    )
    assert_same_rows(
        schemas.enforce_schema(df, schemas.FX_RATES, "rates"),
        [("AAA", WEEK, 2.5, None)],
    )


def test_decimal_amounts_keep_precision_in_fact_table_and_scorecards(spark, tmp_path):
    bookings = [
        booking("a", 1, 1, booked_on) for booked_on in ["02-26"] + ["03-04"] * 3
    ]
    double_inputs = Inputs(
        spark, write_tables(tmp_path, bookings=bookings, merchants=[(1, "A", "B")])
    )
    amounts = {
        "gross_value": "90071992547409.93",
        "promo_value": "0.20",
        "fx_per_usd": "2.0000",
    }
    decimal_cols = {name: F.lit(Decimal(value)) for name, value in amounts.items()}
    input_dir = tmp_path / "decimals"
    out_dir = tmp_path / "out"
    double_inputs.bookings.withColumns(decimal_cols).write.parquet(
        f"{input_dir}/bookings.parquet"
    )
    for name in ("merchants.parquet", "first_orders.parquet"):
        (input_dir / name).symlink_to(tmp_path / name)

    totals_df = reports.weekly_report_run(spark, input_dir, out_dir).filter(
        F.col("week") == WEEK
    )
    usd_amounts = [(row.gmv_usd, row.promo_usd) for row in totals_df.collect()]
    assert usd_amounts == [(Decimal("135107988821114.895"), Decimal("0.3"))] * 3
    with pytest.raises(ValueError, match="decimal dollars"):
        reports.brand_lapse(spark, tmp_path, out_dir)


def test_inputs_can_be_catalog_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path, **make_worked_example())
    spark.sql("CREATE DATABASE shop")
    for name in make_worked_example():
        spark.catalog.createTable(f"shop.{name}", Inputs(spark, input_dir).path(name))
    assert_same_rows(
        reports.brand_lifecycle(spark, "catalog:shop"),
        reports.brand_lifecycle(spark, input_dir),
    )


def test_scope_removes_only_its_own_scratch_directories(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    dirs_before = set(checkpoint_root.iterdir())
    with scratch.scope():
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(set(checkpoint_root.iterdir()) - dirs_before) == 1
    assert set(checkpoint_root.iterdir()) == dirs_before
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


@pytest.fixture
def table(spark, tmp_path):
    table = open_weekly_table(
        spark, str(tmp_path / "table"), "key string, total bigint"
    )
    rows = [("a", 1, FIRST), ("b", 2, SECOND), ("c", 3, THIRD), ("d", 4, None)]
    table.replace(make_table_df(table, *rows))
    return table


def make_table_df(table, *rows):
    return table.spark.createDataFrame(list(rows), table.schema)


def totals(table) -> dict:
    rows = table.read().collect()
    assert len({row.key for row in rows}) == len(rows)
    return {row.key: row.total for row in rows}


def add_up(rows):
    return rows.groupBy("key", "partition_date").agg(F.sum("total").alias("total"))


def test_replace_overwrites_only_specified_partitions(table):
    files_before = files_by_partition(Path(table.path))
    table.replace(
        make_table_df(table, ("e", 5, FIRST), ("stray", 6, THIRD)), [FIRST, SECOND]
    )
    assert totals(table) == {"e": 5, "c": 3, "d": 4}
    assert find_rewritten_partitions(Path(table.path), files_before) == {
        str(FIRST),
        str(SECOND),
    }
    assert table.spark.read.parquet(table.path).count() == 3


def test_full_replace_preserves_unrelated_files(table):
    unrelated_file = Path(table.path, "_owner.txt")
    unrelated_file.write_text("analytics")
    table.replace(make_table_df(table))
    assert totals(table) == {} and unrelated_file.exists()


def test_fold_is_idempotent_per_change_id(table):
    for _ in range(2):
        affected_partitions = table.fold(
            make_table_df(table, ("a", 10, FIRST), ("d", 10, None)), add_up, "load"
        )
        assert len(affected_partitions) == 2
    assert totals(table) == {"a": 11, "b": 2, "c": 3, "d": 14}
    assert not list(Path(table.path, "_staged").rglob("*.parquet"))


def test_retried_merge_publishes_previously_staged_files(table):
    updates_df = make_table_df(table, ("a", 10, FIRST))
    with stopped_at(StoredTable, "_publish"):
        table.fold(updates_df, add_up, "load")
    staged_files = {
        file.name for file in Path(table.path, "_staged").rglob("*.parquet")
    }
    table.fold(updates_df, add_up, "load")
    assert files_by_partition(Path(table.path))[str(FIRST)] == staged_files


@pytest.mark.parametrize("move", range(1, 8))
def test_merge_can_be_retried_after_failure_at_any_rename(table, move):
    def rewrite():
        updated_df = table.read([FIRST, THIRD]).withColumn("total", F.col("total") + 10)
        return updated_df, {str(FIRST), str(SECOND), str(THIRD)}

    with stopped_at(files, "move", call=move):
        table.merge(rewrite, "load")
    table.merge(rewrite, "load")
    assert totals(table) == {"a": 11, "c": 13, "d": 4}


def test_next_fold_recovers_partition_after_interrupted_swap(table):
    with stopped_at(files, "move", call=2, after=True):
        table.fold(make_table_df(table, ("a", 10, FIRST)), add_up, "one")
    assert "a" not in totals(table)
    table.fold(make_table_df(table, ("a", 100, FIRST)), add_up, "two")
    assert totals(table)["a"] == 111


def test_add_missing_is_idempotent_with_null_keys(table):
    for _ in range(2):
        table.add_missing(
            make_table_df(table, ("a", 9, FIRST), (None, 8, FIRST)), ["key"]
        )
    assert totals(table) == {"a": 1, "b": 2, "c": 3, "d": 4, None: 8}


def test_add_missing_ignores_uncommitted_files_from_failed_append(table):
    df = make_table_df(table, ("e", 5, FIRST))
    # Hadoop keeps the output of completed tasks here until the whole job is committed.
    df.write.partitionBy("partition_date").parquet(f"{table.path}/_temporary/0/task_1")
    table.add_missing(df, ["key"])
    assert totals(table)["e"] == 5


def test_seed_does_not_modify_existing_table(table):
    table.seed(lambda: make_table_df(table, ("z", 9, FIRST)))
    assert "z" not in totals(table)


def test_interrupted_seed_is_rerun(spark, tmp_path):
    table = open_weekly_table(spark, str(tmp_path), "key string, total bigint")
    with stopped_at(StoredTable, "replace", after=True):
        table.seed(lambda: make_table_df(table, ("half", 1, FIRST)))
    table.seed(lambda: make_table_df(table, ("whole", 2, SECOND)))
    assert totals(table) == {"whole": 2}
