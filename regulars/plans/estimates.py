"""Low-cost, sketch-based estimates for dashboards that do not need exact customer counts."""

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.weeks import Weeks
from regulars.operators import sketches
from regulars.operators.orders import (
    join_brand,
    filter_known_customers,
    select_pair_orders,
    explode_cuisines,
    select_orders,
)
from regulars.settings import ALL_CITIES, REPORT_WEEKS, DEFAULT_RULES, Scope
from regulars.sources.inputs import Inputs
from regulars.sources.stored import resolve_output_dir, overwrite_by_week

REACH_WEEKS = REPORT_WEEKS.extended(after=1)


def approx_brand_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: Weeks = REACH_WEEKS,
    scope: Scope = ALL_CITIES,
    lookback_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Write weekly sketches and estimate each brand's customers per lookback window from them."""
    inputs = Inputs(spark, data_dir)
    history_weeks = weeks.extended(before=lookback_weeks, after=-1)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, history_weeks)
    path = f"{resolve_output_dir(spark, out_dir)}/brand_reach_summaries"
    weekly_sketches = overwrite_by_week(
        sketches.build_reach_sketches(orders), path, weeks=history_weeks
    )
    return sketches.estimate_trailing_reach(weekly_sketches, weeks, lookback_weeks)


def approx_tag_lapse(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = ALL_CITIES,
    lookback_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Estimate how many of each cuisine's recent buyers lapsed, without building customer lists."""
    inputs = Inputs(spark, data_dir)
    orders = select_orders(
        inputs.bookings, scope, weeks.extended(before=lookback_weeks)
    )
    tagged_orders = explode_cuisines(filter_known_customers(orders), inputs.merchants)
    return sketches.estimate_lapsed_customers(tagged_orders, weeks, lookback_weeks)


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, scope: Scope = ALL_CITIES
) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each city and week."""
    return sketches.estimate_order_value_quantiles(
        select_orders(Inputs(spark, data_dir).bookings, scope)
    )


def approx_heavy_brands(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    min_share: float = 0.005,
) -> DataFrame:
    """Find each week's heavy-hitter brands by share of orders, with estimated order counts."""
    inputs = Inputs(spark, data_dir)
    orders = join_brand(select_orders(inputs.bookings, scope), inputs.merchants)
    return sketches.find_heavy_hitter_brands(orders, min_share)
