"""Handle duplicate, corrected and deleted bookings, and find the reports they invalidate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks, week_start_col
from regulars.operators.joins import HotKeyPredicate, matching, anti_join
from regulars.operators.labels import lapse_label
from regulars.operators.ordering import get_latest_records
from regulars.operators.orders import PAIR_KEYS, join_brand, filter_known_customers
from regulars.operators.timelines import carry_forward
from regulars.settings import DEFAULT_RULES, Rules, Scope
from regulars.sources.schemas import BOOKINGS

DELETE = "DELETE"


def get_latest_versions(bookings: DataFrame) -> DataFrame:
    """Return the last loaded row per booking code, with counts of `copies` and distinct `versions`.

    Ties on `loaded_at` are broken by the remaining columns, so the result is deterministic.
    """
    value_columns = [column for column in BOOKINGS.names if column != "booking_code"]
    versions = bookings.groupBy("booking_code", *value_columns).agg(
        F.max("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )
    return (
        versions.groupBy("booking_code")
        .agg(
            F.max(F.struct("loaded_at", *value_columns)).alias("row"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("booking_code", "row.*", "copies", "versions")
        .select(*BOOKINGS.names, "loaded_at", "copies", "versions")
    )


def filter_unchanged(
    bookings: DataFrame, changes: DataFrame, hot_keys: HotKeyPredicate | None = None
) -> DataFrame:
    """Return the rows whose booking code does not appear in `changes`."""
    return anti_join(bookings, changes, ["booking_code"], hot_keys)


def filter_changed(
    bookings: DataFrame, changes: DataFrame, hot_keys: HotKeyPredicate | None = None
) -> DataFrame:
    """Return the rows whose booking code appears in `changes`."""
    return matching(bookings, changes, ["booking_code"], hot_keys)


def get_effective_changes(
    new_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return the latest new change per booking code, unless a later one was already applied."""
    combined = new_changes.withColumn("is_new", F.lit(True)).unionByName(
        filter_changed(applied_changes, new_changes), allowMissingColumns=True
    )
    return get_latest_records(
        combined, ["booking_code"], ["changed_at", "change_id"]
    ).filter("is_new")


def build_replacement_rows(changes: DataFrame) -> DataFrame:
    """Build each non-deleted booking from its latest change, using `changed_at` as `loaded_at`."""
    return (
        get_latest_records(changes, ["booking_code"], ["changed_at", "change_id"])
        .filter(F.col("change_kind") != DELETE)
        .select(*BOOKINGS.names, F.col("changed_at").alias("loaded_at"))
    )


def apply_corrections(
    bookings: DataFrame, changes: DataFrame, predicate: Column
) -> DataFrame:
    """Apply each code's latest upsert or delete, and return the bookings matching `predicate`."""
    unchanged = filter_unchanged(
        bookings.select(BOOKINGS.names).filter(predicate), changes
    )
    return unchanged.unionByName(
        build_replacement_rows(changes).select(BOOKINGS.names).filter(predicate)
    )


def find_affected_weeks(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Find each `week` a booking is stored in or moved to, per booking code and change date."""
    week = week_start_col("booked_on").alias("week")
    changed_on = F.col("changed_at").cast("date").alias("changed_on")
    target_weeks = changes.select("booking_code", changed_on, week)
    stored_weeks = (
        filter_changed(bookings, changes).select("booking_code", week).distinct()
    )
    source_weeks = (
        target_weeks.drop("week").distinct().join(stored_weeks, "booking_code")
    )
    return target_weeks.unionByName(source_weeks).filter(F.col("week").isNotNull())


def find_stale_weeks(
    bookings: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the report weeks that read an affected week, with booking counts, per change date."""
    per_booking = (
        find_affected_weeks(bookings, changes)
        .transform(carry_forward, 0, rules.lookback_weeks)
        .groupBy("changed_on", F.col("week").alias("report_week"), "booking_code")
        .agg(F.min("ahead").alias("nearest"), F.max("ahead").alias("farthest"))
    )
    return (
        per_booking.groupBy("changed_on", "report_week")
        .agg(
            F.count_if(F.col("nearest") == 0).alias("current_bookings"),
            F.count_if(F.col("farthest") > 0).alias("history_bookings"),
        )
        .withColumn("refresh_fact", F.col("current_bookings") > 0)
    )


def find_restated_labels(
    bookings: DataFrame,
    changes: DataFrame,
    merchants: DataFrame,
    week: date,
    scope: Scope,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find customer-brand pairs whose label as of the end of `week` changes given all later data."""
    weeks = Weeks.only(week).extended(before=rules.lookback_weeks)
    is_order = scope.admits() & weeks.hold("booked_on")
    published = bookings.filter(
        is_order & (F.col("loaded_at").cast("date") < weeks.next_monday)
    )
    final = apply_corrections(bookings, changes, is_order)
    combined = published.withColumnRenamed("booked_on", "published").unionByName(
        final.withColumnRenamed("booked_on", "final"), allowMissingColumns=True
    )

    def compute_label(date_col: str) -> Column:
        recency_days = F.datediff(F.lit(week), F.max(date_col))
        status = F.when(recency_days.isNull(), "absent").when(
            recency_days <= 0, "ordering"
        )
        return status.otherwise(lapse_label(recency_days, rules)).alias(
            f"{date_col}_label"
        )

    return (
        join_brand(
            filter_known_customers(combined), merchants, scan=bookings.filter(is_order)
        )
        .groupBy(*PAIR_KEYS)
        .agg(compute_label("published"), compute_label("final"))
        .filter(F.col("published_label") != F.col("final_label"))
    )
