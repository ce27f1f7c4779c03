"""Maintenance jobs for the stored bookings, merchants, first orders and weekly fact table.

All jobs are idempotent: rerunning after a failure or with more input never double-counts rows.
"""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators import acquisition, activity, corrections, feed, fx, merchants
from regulars.operators.joins import with_bloom_filter_flag
from regulars.operators.ordering import get_latest_records
from regulars.operators.orders import select_orders
from regulars.settings import (
    ALL_CITIES,
    HOME_CITY,
    REPORT_WEEK,
    DEFAULT_RULES,
    Rules,
    Scope,
)
from regulars.sources.inputs import Inputs
from regulars.sources.progress import pin_settings
from regulars.sources.schemas import BOOKINGS, LOADED_ACTIVITY
from regulars.sources.scratch import materialize, create_scratch_dir
from regulars.sources.stored import (
    Partitions,
    StoredTable,
    append_missing_by_week,
    estimate_num_buckets,
    resolve_output_dir,
    collect_partitions,
    overwrite_by_key,
    overwrite_by_week,
    resolve_num_buckets,
    with_bucket,
    with_week_partition,
)


def booking_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest JSON messages as bookings and quarantine invalid ones with a rejection reason.

    Returns the outcome of every stored message, with the booking columns for accepted messages.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    is_accepted = feed.is_accepted()
    messages_df = feed.parse_messages(Inputs(spark, data_dir).booking_feed)
    messages_df = materialize(feed.drop_accepted_payloads(messages_df))

    valid_df = messages_df.filter(is_accepted).select(
        "message_id", "received_at", *BOOKINGS.names
    )
    invalid_df = messages_df.filter(~is_accepted).select(
        "message_id", "received_at", "outcome", "payload"
    )
    valid_df = append_missing_by_week(
        valid_df, f"{output_dir}/feed_bookings", "booked_on", ["message_id"]
    )
    invalid_df = append_missing_by_week(
        invalid_df, f"{output_dir}/feed_quarantine", "received_at", ["message_id"]
    )
    return (
        valid_df.withColumn("outcome", F.lit(feed.ACCEPTED))
        .unionByName(invalid_df, allowMissingColumns=True)
        .select("message_id", "outcome", *BOOKINGS.names)
    )


def bookings_latest_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate bookings and write the most recently loaded version of each."""
    latest_df = corrections.get_latest_versions(Inputs(spark, data_dir).loaded_bookings)
    path = f"{resolve_output_dir(spark, out_dir)}/latest_bookings"
    return overwrite_by_week(latest_df, path, "booked_on").drop("partition_date")


def bookings_merge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the bookings table and return the result.

    Only the old and new week partitions of changed bookings are rewritten. A change log ensures
    that no change is applied twice and that a late-arriving change cannot overwrite a newer one.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    changes_df = inputs.booking_changes

    def with_storage_columns(df: DataFrame, corrected: bool) -> DataFrame:
        return with_week_partition(
            df.withColumn("corrected", F.lit(corrected)), "booked_on"
        )

    original_df = with_storage_columns(inputs.loaded_bookings, corrected=False)
    table = StoredTable(spark, f"{output_dir}/bookings", original_df.schema)
    table.seed(lambda: original_df)
    weekly_changes_df = with_week_partition(changes_df, "changed_at")
    change_log = StoredTable(
        spark, f"{output_dir}/change_log", weekly_changes_df.schema
    )
    applied_df = (
        change_log.read(collect_partitions(weekly_changes_df, "partition_date"))
        if change_log.partitions()
        else change_log.read()
    )
    new_changes_df = materialize(
        weekly_changes_df.join(applied_df, "change_id", "left_anti").distinct()
    )

    def build_merged_partitions() -> tuple[DataFrame, Partitions]:
        effective_changes_df = materialize(
            corrections.get_effective_changes(new_changes_df, change_log.read())
        )
        added_df = with_storage_columns(
            corrections.build_replacement_rows(effective_changes_df), corrected=True
        )
        removed_df = corrections.filter_changed(table.read(), effective_changes_df)
        affected_weeks = collect_partitions(
            removed_df.unionByName(added_df), "partition_date"
        )
        # Unchanged rows are already partitioned by week, so only the added rows need a rebalance.
        unchanged_df = corrections.filter_unchanged(
            table.read(affected_weeks), effective_changes_df
        )
        return (
            unchanged_df.unionByName(added_df.hint("rebalance", "partition_date")),
            affected_weeks,
        )

    table.finish_pending()
    if not new_changes_df.isEmpty():
        dataclasses.replace(table, rebalance=False).merge(build_merged_partitions)
        change_log.add_missing(new_changes_df, ["change_id"])
    return table.read().drop("partition_date")


def derive_first_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Write each customer's first and last order, for use when no first-order table is supplied.

    The output name and layout let the reports read it as their `first_orders` input.
    """
    orders_df = select_orders(Inputs(spark, data_dir).bookings, scope)
    path = f"{resolve_output_dir(spark, out_dir)}/first_orders.parquet"
    num_buckets = estimate_num_buckets(orders_df.select("customer_id"))
    return overwrite_by_key(
        acquisition.get_first_and_last_orders(orders_df),
        path,
        "customer_id",
        num_buckets,
    )


def first_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = ALL_CITIES,
    buckets: int = 0,
) -> DataFrame:
    """Upsert first orders derived from bookings, never overwriting a known first order.

    A new table is created with `buckets` partitions, estimated from its size by default. Only
    partitions with changed rows are rewritten.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/first_orders"
    supplied_df = acquisition.deduplicate_first_orders(inputs.first_orders)
    derived_df = acquisition.get_first_and_last_orders(
        select_orders(inputs.bookings, scope)
    )
    buckets = resolve_num_buckets(inputs.first_orders, path, buckets)
    seed_df = with_bucket(supplied_df, "customer_id", buckets)
    table = StoredTable(spark, path, seed_df.schema, "bucket")
    table.seed(lambda: seed_df)

    def build_merged_partitions() -> tuple[DataFrame, Partitions]:
        candidates_df = acquisition.coalesce_first_orders(supplied_df, derived_df)
        upserts_df = acquisition.get_first_order_upserts(candidates_df, table.read())
        upserts_df = materialize(with_bucket(upserts_df, "customer_id", buckets))
        affected_buckets = collect_partitions(upserts_df, "bucket")
        merged_df = acquisition.deduplicate_first_orders(
            table.read(affected_buckets).unionByName(upserts_df)
        )
        return with_bucket(merged_df, "customer_id", buckets), affected_buckets

    table.merge(build_merged_partitions)
    return acquisition.with_upsert_outcome(table.read().drop("bucket"), supplied_df)


def merchants_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, buckets: int = 0
) -> DataFrame:
    """Upsert brand renames, cuisine tag changes and new merchants into the merchants table.

    Each row stores its edit version, so a backdated edit in a later run cannot overwrite a newer
    one. A new table is created with `buckets` partitions, estimated from its size by default. Only
    partitions with changed rows are rewritten.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/merchants"
    inputs.require("merchant_edits")
    merchants.validate_unique_merchants(inputs.merchants)
    buckets = resolve_num_buckets(inputs.merchants, path, buckets)
    seed_df = with_bucket(inputs.merchants, "merchant_id", buckets).withColumns(
        {
            "edit_id": F.lit(None).cast("bigint"),
            "effective_on": F.lit(None).cast("date"),
        }
    )
    table = StoredTable(spark, path, seed_df.schema, "bucket")
    table.seed(lambda: seed_df)
    table.finish_pending()

    def get_latest_per_merchant(df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["merchant_id"], ["effective_on", "edit_id"])

    version = F.struct("effective_on", "edit_id")
    stored_versions_df = table.read().select("merchant_id", version.alias("stored"))
    edits_df = get_latest_per_merchant(inputs.merchant_edits).join(
        stored_versions_df, "merchant_id", "left"
    )
    upserts_df = edits_df.filter(
        F.col("stored").isNull() | (version > F.col("stored"))
    ).drop("stored")
    table.fold(
        materialize(with_bucket(upserts_df, "merchant_id", buckets)),
        get_latest_per_merchant,
    )
    current_df = table.read().select(
        "merchant_id", *merchants.TRACKED_ATTRIBUTES, "effective_on"
    )
    merchants.validate_unique_merchants(current_df)
    return merchants.with_edit_outcome(current_df, inputs.merchants)


def merchant_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each merchant's brand and cuisine tags."""
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/merchant_history"
    history_df = merchants.build_scd2_history(inputs.merchants, inputs.merchant_edits)
    return overwrite_by_key(
        history_df, path, "merchant_id", estimate_num_buckets(inputs.merchants)
    )


def weekly_activity_late_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Incrementally merge monthly booking loads, including late data, into a weekly fact table.

    Each run takes the rows loaded after the fact table's high watermark and merges them by calendar
    month of `loaded_at`, oldest first. A load rewrites only the weeks in which it has orders, and
    `loads` counts the loads that contributed to a row.

    Rows at or before the watermark are only validated against the stored checksums. A week that has
    gained such rows is recomputed. A week with deleted or modified rows raises ValueError, unless
    all of them are gone, for example after archiving.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    orders_df = select_orders(inputs.loaded_bookings, scope)
    fact_table = StoredTable(
        spark, f"{output_dir}/loaded_activity", LOADED_ACTIVITY, codec="zstd"
    )
    pin_settings(spark, fact_table.path, scope)
    fact_table.finish_pending()
    if (
        high_watermark := fact_table.read()
        .agg(F.max("last_loaded_at").cast("string"))
        .first()[0]
    ):
        is_new = F.col("loaded_at") > F.lit(high_watermark).cast("timestamp_ntz")
        _recompute_grown_weeks(fact_table, orders_df.filter(~is_new), inputs.merchants)
        orders_df = orders_df.filter(is_new)

    # Aggregate all pending loads in one pass, so each merge reads only its own partition.
    load_counts_df = activity.count_orders_per_load(orders_df)
    load_facts_df = activity.build_facts_per_load(
        orders_df, inputs.merchants, load_counts_df
    )
    pending_loads = StoredTable(
        spark,
        create_scratch_dir(spark),
        load_facts_df.schema,
        "load",
        rebalance=False,
        codec=fact_table.codec,
    )
    pending_loads.replace(load_facts_df)
    for load_month in sorted(pending_loads.partitions()):
        month_counts_df = load_counts_df.filter(
            F.col("load").eqNullSafe(F.lit(load_month).try_cast("date"))
        )
        _merge_load(
            fact_table,
            pending_loads.read([load_month]).drop("load"),
            collect_partitions(month_counts_df, "week"),
        )
    return fact_table.read().drop("last_loaded_at", "checksum")


def stale_report_weeks(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the fact weeks and report weeks invalidated by each day's corrections."""
    inputs = Inputs(spark, data_dir)
    return corrections.find_stale_weeks(inputs.bookings, inputs.booking_changes, rules)


def lapse_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return customers whose label, as published at week close, was changed by later data."""
    inputs = Inputs(spark, data_dir)
    return corrections.find_restated_labels(
        inputs.loaded_bookings,
        inputs.booking_changes,
        inputs.merchants,
        week,
        scope,
        rules,
    )


def fx_rate_repair(
    spark: SparkSession, data_dir: str, *, max_age_days: int = 7
) -> DataFrame:
    """Value bookings with a missing exchange rate using the latest published rate."""
    inputs = Inputs(spark, data_dir)
    return fx.fill_missing_fx_rates(
        inputs.bookings, inputs.cities, inputs.fx_rates, max_age_days
    )


def _merge_load(fact_table: StoredTable, load_df: DataFrame, weeks: Partitions) -> None:
    """Merge one load into the given week partitions of the fact table.

    Both sides are already partitioned by week, so unmatched rows are written without a rebalance.
    Existing partitions are read once: the pass that stages them also splits off merge candidates.
    """
    fact_table = dataclasses.replace(fact_table, rebalance=False)
    staging = fact_table.staging()

    def build_merged_partitions() -> tuple[DataFrame, Partitions]:
        existing_weeks = weeks & fact_table.partitions()
        if not existing_weeks:
            return load_df, weeks
        in_existing_week = F.col("partition_date").isin(
            [F.lit(week).cast("date") for week in existing_weeks]
        )
        late_df = load_df.filter(in_existing_week)
        existing_df = with_bloom_filter_flag(
            fact_table.read(existing_weeks), late_df, activity.FACT_KEYS
        )
        candidates_df = with_week_partition(
            staging.stage_except(existing_df, F.col("may_match"))
        )
        return (
            activity.merge_overlapping_load(candidates_df, late_df).unionByName(
                load_df.filter(~in_existing_week)
            ),
            weeks,
        )

    fact_table.merge(build_merged_partitions, staged=staging)


def _recompute_grown_weeks(
    fact_table: StoredTable, merged_orders_df: DataFrame, merchants_df: DataFrame
) -> None:
    has_grown_by_week = dict(
        activity.find_changed_weeks(fact_table.read(), merged_orders_df).collect()
    )
    if modified_weeks := sorted(
        str(week) for week in has_grown_by_week if not has_grown_by_week[week]
    ):
        raise ValueError(
            f"orders already merged into {fact_table.path} have changed in weeks {modified_weeks}"
        )
    if has_grown_by_week:
        orders_df = merged_orders_df.filter(F.col("week").isin(*has_grown_by_week))
        load_facts_df = activity.build_facts_per_load(
            orders_df, merchants_df, activity.count_orders_per_load(orders_df)
        )
        fact_table.merge(
            lambda: (
                activity.merge_loads(load_facts_df),
                set(map(str, has_grown_by_week)),
            )
        )
