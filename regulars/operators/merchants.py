"""Merchant dimension history (SCD Type 2): rebrands, acquisitions and cuisine tag changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.joins import lookup
from regulars.operators.ordering import get_latest_records
from regulars.operators.orders import order_measure_aggs
from regulars.operators.spreading import spread

TRACKED_ATTRIBUTES = ("brand", "tags")


def validate_unique_merchants(merchants: DataFrame) -> None:
    """Raise ValueError on a duplicate `merchant_id`, which would duplicate bookings in joins."""
    duplicate_row = (
        merchants.groupBy("merchant_id").count().filter(F.col("count") > 1).first()
    )
    if duplicate_row:
        raise ValueError(
            f"merchant {duplicate_row['merchant_id']} has {duplicate_row['count']} rows"
        )


def build_scd2_history(
    merchants: DataFrame,
    edits: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Return every merchant version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    Null bounds are open-ended. Edits are deduplicated to the latest per merchant and day, so a
    window partition holds at most one row per day.
    """
    daily_edits_df = get_latest_records(
        edits, ["merchant_id", "effective_on"], ["edit_id"]
    )
    versions_df = merchants.select("merchant_id", *attributes).unionByName(
        daily_edits_df.select(
            "merchant_id", *attributes, F.col("effective_on").alias("valid_from")
        ),
        allowMissingColumns=True,
    )
    version_window = Window.partitionBy("merchant_id").orderBy("valid_from")
    tracked_values = F.struct(*attributes)
    return (
        versions_df.withColumn(
            "repeats",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(version_window)),
        )
        .filter(~F.col("repeats"))
        .select(
            "merchant_id",
            F.row_number().over(version_window).alias("version_number"),
            *attributes,
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def with_edit_outcome(current_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Add `outcome` to each merchant: 'inserted', 'updated' or 'unchanged' since `original_df`."""
    tracked_values = F.struct(*TRACKED_ATTRIBUTES)
    outcome = (
        F.when(F.col("original").isNull(), "inserted")
        .when(tracked_values.eqNullSafe(F.col("original")), "unchanged")
        .otherwise("updated")
    )
    original_values_df = original_df.select(
        "merchant_id", tracked_values.alias("original")
    )
    return current_df.join(original_values_df, "merchant_id", "left").select(
        *current_df.columns, outcome.alias("outcome")
    )


def aggregate_point_in_time_sales(
    orders: DataFrame, merchants: DataFrame, edits: DataFrame
) -> DataFrame:
    """Aggregate weekly sales by the merchant's brand as of the order date and its current brand."""
    brand_history_df = build_scd2_history(merchants, edits, ["brand"]).withColumn(
        "brand_now",
        F.max_by("brand", "version_number").over(Window.partitionBy("merchant_id")),
    )
    is_before_version = F.coalesce(
        F.col("booked_on") < F.col("valid_from"), F.lit(False)
    )
    is_after_version = F.coalesce(F.col("booked_on") >= F.col("valid_to"), F.lit(False))
    keys = ["week", "brand_then", "brand_now"]
    # Orders that predate a merchant's first version join to that version with a null `brand_then`.
    return (
        lookup(orders, brand_history_df, ["merchant_id"])
        .filter(
            ~is_after_version & (~is_before_version | (F.col("version_number") == 1))
        )
        .withColumn("brand_then", F.when(~is_before_version, F.col("brand")))
        .transform(spread, [*keys, "customer_id"], orders.count())
        .groupBy(*keys)
        .agg(F.count_distinct("customer_id").alias("customers"), *order_measure_aggs())
        .select(*keys, "orders", "customers", "gmv_usd", "promo_usd")
    )
