"""Data quality checks that detect and quantify input issues affecting the weekly reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import is_finite, sum_or_zero
from regulars.functions.spelling import normalise_match_key
from regulars.functions.tags import split_tags, distinct_tags
from regulars.functions.weeks import week_start_col
from regulars.operators.acquisition import FIRST_ORDER_KEYS
from regulars.operators.joins import join_totals, lookup
from regulars.operators.orders import filter_known_customers, with_merchant_attributes
from regulars.settings import BOOKING_STATES, Scope
from regulars.sources.scratch import materialize

DELAY_PERCENTILES = (50, 95, 99)


def count_weekly_quality_issues(bookings: DataFrame, merchants: DataFrame) -> DataFrame:
    """Count the booking rows failing each check per week. Undated rows get a null week."""
    merchant_flags = merchants.select(
        "merchant_id",
        _is_blank("brand").alias("no_brand"),
        _is_blank("tags").alias("no_tags"),
    )
    issue_conditions = {
        "no_customer": F.col("customer_id").isNull(),
        "unknown_merchant": F.col("no_brand").isNull(),
        "no_brand": F.col("no_brand"),
        "no_tags": F.col("no_tags"),
        "odd_state": _is_not_true(F.col("state").isin(*BOOKING_STATES)),
        "bad_rate": ~is_finite("fx_per_usd") | (F.col("fx_per_usd") <= 0),
        "bad_amount": ~is_finite("gross_value") | (F.col("gross_value") < 0),
    }
    return (
        lookup(bookings, merchant_flags, ["merchant_id"])
        .groupBy(week_start_col("booked_on").alias("week"))
        .agg(
            F.count("*").alias("booking_rows"),
            (F.count("*") - F.count_distinct("booking_code")).alias("repeated_codes"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
    )


def reconcile_bookings(
    bookings: DataFrame, merchants: DataFrame, scope: Scope
) -> DataFrame:
    """Reconcile weekly counts of dated bookings with the brand and tag scorecards' order counts."""
    in_city = (
        F.lit(True) if scope.city_id is None else F.col("city_id") == scope.city_id
    )
    in_scope = scope.admits()
    return (
        with_merchant_attributes(
            bookings.filter(F.col("booked_on").isNotNull()), merchants
        )
        .groupBy(week_start_col("booked_on").alias("week"))
        .agg(
            F.count("*").alias("booking_rows"),
            F.count_if(_is_not_true(in_city)).alias("other_city_rows"),
            F.count_if(in_city & _is_not_true(in_scope)).alias("other_state_rows"),
            F.count_if(in_scope).alias("brand_orders"),
            F.count_if(in_scope & F.col("customer_id").isNull()).alias(
                "anonymous_orders"
            ),
            F.count_if(in_scope & F.col("brand").isNull()).alias("unbranded_orders"),
            F.count_if(in_scope & F.col("tags").isNull()).alias("untagged_orders"),
            sum_or_zero(F.when(in_scope, F.array_size(split_tags()))).alias(
                "tag_orders"
            ),
        )
    )


def audit_first_orders(first_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Validate each customer's `first_orders` entry and report the first failed check, or 'ok'."""
    entry_counts = first_orders.groupBy(*FIRST_ORDER_KEYS).agg(
        F.count("*").alias("listed_rows")
    )
    booking_codes = first_orders.select("booking_code").dropna().distinct()
    matched_bookings = materialize(
        lookup(bookings, booking_codes, ["booking_code"], "left_semi")
        .groupBy(*FIRST_ORDER_KEYS)
        .agg(F.min("booked_on").alias("listed_on"), F.lit(True).alias("is_own"))
    )
    matched_codes = matched_bookings.groupBy("booking_code").agg(
        F.lit(True).alias("is_found")
    )
    flagged_entries = join_totals(
        entry_counts.join(matched_bookings, list(FIRST_ORDER_KEYS), "left"),
        matched_codes,
        ["booking_code"],
        "left",
    )
    audit_rows = flagged_entries.unionByName(
        bookings.select("customer_id", "booked_on"), allowMissingColumns=True
    )
    listed_rows = sum_or_zero("listed_rows")
    listed_codes = F.count("booking_code")
    finding = (
        F.when(listed_rows == 0, "not_listed")
        .when(listed_codes == 0, "no_code")
        .when(listed_codes > 1, "conflicting")
        .when(F.count("is_found") == 0, "code_not_found")
        .when(F.count("is_own") == 0, "other_customer")
        .when(F.count("listed_on") == 0, "undated")
        .when(F.min("booked_on") < F.min("listed_on"), "not_earliest")
        .otherwise("ok")
    )
    return (
        filter_known_customers(audit_rows)
        .groupBy("customer_id")
        .agg(
            listed_rows.alias("listed_rows"),
            listed_codes.alias("listed_codes"),
            finding.alias("finding"),
        )
    )


def build_spelling_map(merchants: DataFrame) -> DataFrame:
    """Map each brand or tag spelling to the most frequent spelling with the same match key."""
    brands = merchants.select(
        F.lit("brand").alias("kind"), F.col("brand").alias("spelling")
    )
    tags = merchants.select(
        F.lit("tag").alias("kind"), F.explode(distinct_tags()).alias("spelling")
    )
    spellings = materialize(
        brands.dropna()
        .unionByName(tags)
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("outlets"))
        .withColumn("match_key", normalise_match_key("spelling"))
    )
    canonical_spellings = spellings.groupBy("kind", "match_key").agg(
        F.min_by("spelling", F.struct(-F.col("outlets"), "spelling")).alias("canonical")
    )
    mapped = join_totals(spellings, canonical_spellings, ["kind", "match_key"])
    return mapped.select(*spellings.columns, "canonical")


def compute_arrival_delay_percentiles(bookings: DataFrame) -> DataFrame:
    """Compute exact percentiles of the booking-to-load delay in days, per city and week.

    Uses a histogram with one row per day of delay to avoid sorting all the rows in a group.
    """
    loaded_on = F.col("loaded_at").cast("date")
    histogram = (
        bookings.filter(F.col("booked_on").isNotNull())
        .withColumn("week", week_start_col("booked_on"))
        .groupBy("city_id", "week", F.datediff(loaded_on, "booked_on").alias("delay"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.datediff(loaded_on, "week") >= 7).alias("missed"),
        )
    )
    city_week_window = Window.partitionBy("city_id", "week")
    cumulative_counts = histogram.select(
        "*",
        F.sum("rows").over(city_week_window.orderBy("delay")).alias("so_far"),
        F.sum("rows").over(city_week_window).alias("total"),
    )

    def percentile_agg(percent: int) -> Column:
        meets_threshold = 100 * F.col("so_far") >= percent * F.col("total")
        return F.min(F.when(meets_threshold, F.col("delay"))).alias(f"p{percent}_days")

    return cumulative_counts.groupBy("city_id", "week").agg(
        F.sum("rows").alias("booking_rows"),
        F.sum("missed").alias("missed_close"),
        *map(percentile_agg, DELAY_PERCENTILES),
        F.max("delay").alias("max_days"),
    )


def _is_blank(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit("")) == ""


def _is_not_true(condition: Column) -> Column:
    """Return true where `condition` is false or null."""
    return ~F.coalesce(condition, F.lit(False))
