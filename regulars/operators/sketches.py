"""Approximate aggregations using bounded-size sketches, which merge map-side and avoid skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import is_finite
from regulars.functions.weeks import Weeks
from regulars.operators.timelines import carry_forward

# 2**13 registers or entries give a standard error of about 1.1%.
SKETCH_LG_K = 13
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
QUANTILE_RANK_ERROR = 0.001


def build_reach_sketches(orders: DataFrame) -> DataFrame:
    """Compute the exact order count and a HyperLogLog sketch of customers per brand and week."""
    return orders.groupBy("brand", "week").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"),
    )


def estimate_trailing_reach(
    weekly_sketches: DataFrame, weeks: Weeks, lookback_weeks: int
) -> DataFrame:
    """Sum orders and estimate distinct customers per brand in the lookback before each week."""
    customers_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        carry_forward(weekly_sketches, 1, lookback_weeks, weeks)
        .groupBy("brand", "week")
        .agg(
            F.sum("orders").alias("orders"),
            customers_estimate.alias("customers_estimate"),
        )
    )


def estimate_lapsed_customers(
    tagged_orders: DataFrame, weeks: Weeks, lookback_weeks: int
) -> DataFrame:
    """Estimate the buyers in the lookback window, and how many lapsed, per cuisine and week.

    Theta sketches support set difference as well as union, which avoids an anti-join.
    """
    weekly_sketches = (
        tagged_orders.filter(weeks.extended(before=lookback_weeks).hold("booked_on"))
        .groupBy("tag", "week")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"))
    )
    in_lookback = F.col("ahead") > 0
    recent_estimate = F.theta_sketch_estimate("recent")
    lapsed_estimate = F.theta_sketch_estimate(F.theta_difference("recent", "current"))
    return (
        carry_forward(weekly_sketches, 0, lookback_weeks, weeks)
        .groupBy("tag", "week")
        .agg(
            F.max(in_lookback).alias("has_history"),
            F.theta_union_agg(F.when(in_lookback, F.col("sketch")), SKETCH_LG_K).alias(
                "recent"
            ),
            F.theta_union_agg(F.when(~in_lookback, F.col("sketch")), SKETCH_LG_K).alias(
                "current"
            ),
        )
        .filter("has_history")
        .select(
            "tag",
            "week",
            recent_estimate.alias("recent_estimate"),
            F.least(lapsed_estimate, recent_estimate).alias("lapsed_estimate"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate QUANTILES of finite order values per city and week, within QUANTILE_RANK_ERROR."""
    accuracy = math.ceil(1 / QUANTILE_RANK_ERROR)
    estimates = F.percentile_approx("gmv_usd", list(QUANTILES.values()), accuracy)
    return (
        orders.filter(is_finite("gmv_usd"))
        .groupBy("city_id", "week")
        .agg(
            F.count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitter_brands(orders: DataFrame, min_share: float) -> DataFrame:
    """Return all brands with at least `min_share` of a week's orders, and none below half of that.

    A frequent-items sketch with n counters overestimates a count by at most 3.5 / n of the total.
    The sketch is sized to keep that error under a quarter of `min_share`, regardless of row order.
    """
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        orders.groupBy("week")
        .agg(
            F.count("*").alias("week_orders"),
            F.expr(f"approx_top_k(brand, {num_candidates}, {num_counters})").alias(
                "frequent"
            ),
        )
        .select(
            "week",
            "week_orders",
            F.inline("frequent").alias("brand", "orders_estimate"),
        )
        .filter(F.col("orders_estimate") >= 0.75 * min_share * F.col("week_orders"))
        .select("week", "brand", "week_orders", "orders_estimate")
    )
