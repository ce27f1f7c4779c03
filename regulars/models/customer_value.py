"""Forecast each recent customer's spend as expected orders times average order value.

Expected orders are the customer's recency-weighted order count (`pace`) times a multiplier
(`carry`) learned one horizon earlier from customers with similar frequency and recency. Only
integers are summed for the prediction, so it does not depend on how rows are partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import to_cents, is_finite, sum_or_zero
from regulars.models.snapshots import (
    WEIGHT_SCALE,
    ForecastWindow,
    decay_weight,
    in_last_days,
    in_horizon,
    build_snapshots,
)
from regulars.sources.scratch import materialize

HALF_LIFE_DAYS = 28
# Pseudo-counts that shrink group multipliers and customer order values towards the global average.
GROUP_PRIOR_ORDERS = 20
BASKET_PRIOR_ORDERS = 2


def forecast_customer_value(orders: DataFrame, window: ForecastWindow) -> DataFrame:
    """Return each recent customer's past, actual and predicted GMV in dollars."""
    customers = materialize(_build_customer_features(orders, window))
    training = customers.filter("is_training")
    current = customers.filter(~F.col("is_training"))
    global_multiplier = _ratio_of_sums(training, "next_orders", "pace")
    global_order_cents = _ratio_of_sums(current, "cents", "baskets") or 0.0
    if global_multiplier is None:
        # Without training data, assume that every customer keeps ordering at the same rate.
        decay_sum = sum(
            0.5 ** (age / HALF_LIFE_DAYS) for age in range(window.recent_days)
        )
        global_multiplier = window.horizon_days / (WEIGHT_SCALE * decay_sum)

    prior = GROUP_PRIOR_ORDERS * WEIGHT_SCALE
    groups = training.groupBy("pace_class", "silence_class").agg(
        (
            (F.sum("next_orders") + prior * global_multiplier) / (F.sum("pace") + prior)
        ).alias("carry")
    )
    avg_order_cents = (F.col("cents") + BASKET_PRIOR_ORDERS * global_order_cents) / (
        F.col("baskets") + BASKET_PRIOR_ORDERS
    )
    predicted = (
        F.col("pace")
        * F.coalesce("carry", F.lit(global_multiplier))
        * avg_order_cents
        / 100
    )
    # Safe to broadcast: both join keys are log2 buckets of integers, so at most 64 * 32 groups.
    return current.join(
        F.broadcast(groups), ["pace_class", "silence_class"], "left"
    ).select(
        "customer_id",
        "past_gmv_usd",
        "actual_gmv_usd",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_gmv_usd"),
    )


def _build_customer_features(orders: DataFrame, window: ForecastWindow) -> DataFrame:
    is_past = ~in_horizon()
    has_valid_gmv = is_finite("gmv_usd")
    gmv = F.when(has_valid_gmv, F.col("gmv_usd"))
    return (
        build_snapshots(orders, window)
        .groupBy("is_training", "customer_id")
        .agg(
            F.min(F.when(is_past, F.col("age"))).alias("silence"),
            F.sum(decay_weight(HALF_LIFE_DAYS)).alias("pace"),
            F.count_if(is_past & has_valid_gmv).alias("baskets"),
            F.sum(F.when(is_past, to_cents("gmv_usd"))).alias("cents"),
            F.count_if(in_horizon()).alias("next_orders"),
            sum_or_zero(F.when(in_last_days(window.recent_days), gmv)).alias(
                "past_gmv_usd"
            ),
            sum_or_zero(F.when(in_horizon(), gmv)).alias("actual_gmv_usd"),
        )
        .filter(F.col("silence") <= window.recent_days)
        .withColumn("pace_class", F.floor(F.log2("pace")))
        .withColumn("silence_class", F.floor(F.log2(F.col("silence") + 3)))
    )


def _ratio_of_sums(rows: DataFrame, numerator: str, denominator: str) -> float | None:
    totals = (
        F.sum(F.col(column).cast("decimal(38,0)")).cast("double")
        for column in (numerator, denominator)
    )
    return rows.agg(F.try_divide(*totals)).first()[0]
