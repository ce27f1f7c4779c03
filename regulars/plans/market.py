"""Analyses of sales, and of how brands and cuisines compete for the same customers."""

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.weeks import Weeks
from regulars.operators import customers, merchants, overlap, sales, switching
from regulars.operators.orders import (
    join_brand,
    filter_known_customers,
    select_pair_orders,
    explode_cuisines,
    select_orders,
)
from regulars.settings import ALL_CITIES, REPORT_WEEKS, DEFAULT_RULES, Scope
from regulars.sources.inputs import Inputs


def sales_rollup(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Roll up weekly customers and sales at the platform, country, city and city-brand levels."""
    inputs = Inputs(spark, data_dir)
    orders = select_orders(inputs.bookings, scope)
    return sales.roll_up_by_geography(orders, inputs.merchants, inputs.cities)


def brand_sales_as_booked(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Aggregate weekly sales by point-in-time brand, showing the effect of renames and takeovers."""
    inputs = Inputs(spark, data_dir)
    orders = select_orders(inputs.bookings, scope)
    return merchants.aggregate_point_in_time_sales(
        orders, inputs.merchants, inputs.merchant_edits
    )


def brand_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = ALL_CITIES,
    baseline_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Compare each brand's weekly orders with a trailing baseline to detect drops and spikes."""
    inputs = Inputs(spark, data_dir)
    orders = select_orders(
        inputs.bookings, scope, weeks.extended(before=baseline_weeks)
    )
    return sales.compute_weekly_trend(
        join_brand(orders, inputs.merchants), weeks, baseline_weeks
    )


def tag_value_allocation(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Allocate each order evenly across its cuisines, so cuisine totals sum to actual sales."""
    inputs = Inputs(spark, data_dir)
    return sales.allocate_to_tags(
        select_orders(inputs.bookings, scope), inputs.merchants
    )


def top_brands_by_tag(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES, places: int = 10
) -> DataFrame:
    """Rank the top brands per cuisine and week, with their customer reach and previous rank."""
    tagged_orders = _load_tagged_orders(Inputs(spark, data_dir), scope)
    return sales.rank_top_brands(tagged_orders.dropna(subset=["brand"]), places)


def tag_affinity(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Find cuisines bought by the same customers, for cross-selling."""
    return overlap.compute_tag_affinities(
        _load_tagged_orders(Inputs(spark, data_dir), scope)
    )


def brand_share_of_wallet(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Compute each brand's share of wallet and how often it is a customer's top brand."""
    return customers.compute_share_of_wallet(
        _load_pair_orders(Inputs(spark, data_dir), scope)
    )


def brand_switching(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Build the switching matrix of where each brand's customers place their next order."""
    return switching.build_switching_matrix(
        _load_pair_orders(Inputs(spark, data_dir), scope)
    )


def brand_flow_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    damping: float = 0.85,
) -> DataFrame:
    """Rank brands by PageRank on the brand-switching graph."""
    return switching.compute_brand_page_rank(
        _load_pair_orders(Inputs(spark, data_dir), scope), damping
    )


def brand_competitor_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    min_similarity: float = 0.1,
    min_shared: int = 5,
) -> DataFrame:
    """Group brands that are connected, directly or transitively, by customer overlap."""
    orders = _load_pair_orders(Inputs(spark, data_dir), scope)
    return overlap.find_competitor_groups(orders, min_similarity, min_shared)


def similar_brands(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    min_similarity: float = 0.15,
    min_customers: int = 20,
) -> DataFrame:
    """Find pairs of brands with high customer overlap."""
    orders = _load_pair_orders(Inputs(spark, data_dir), scope)
    return overlap.find_similar_brands(
        orders, min_similarity, min_customers=min_customers
    )


def _load_pair_orders(inputs: Inputs, scope: Scope) -> DataFrame:
    return select_pair_orders(inputs.bookings, inputs.merchants, scope)


def _load_tagged_orders(inputs: Inputs, scope: Scope) -> DataFrame:
    return explode_cuisines(
        filter_known_customers(select_orders(inputs.bookings, scope)), inputs.merchants
    )
