"""Data quality reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import quality
from regulars.settings import HOME_CITY, Scope
from regulars.sources.inputs import Inputs


def bookings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per week, the data quality issues in bookings that would distort the reports."""
    inputs = Inputs(spark, data_dir)
    return quality.count_weekly_quality_issues(inputs.bookings, inputs.merchants)


def first_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the first-orders table, which determines who is labelled new, against the bookings."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_first_orders(inputs.first_orders, inputs.bookings)


def segment_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which split a brand or cuisine in reports, to the most frequent one."""
    return quality.build_spelling_map(Inputs(spark, data_dir).merchants)


def scorecard_reconciliation(
    spark: SparkSession, data_dir: str, *, scope: Scope = HOME_CITY
) -> DataFrame:
    """Reconcile raw booking row counts with the scorecards' order totals."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_bookings(inputs.bookings, inputs.merchants, scope)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking arrival delay percentiles, to choose how many weeks a refresh must cover."""
    return quality.compute_arrival_delay_percentiles(
        Inputs(spark, data_dir).loaded_bookings
    )
