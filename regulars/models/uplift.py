"""Estimate the incremental orders caused by promotion spend, from observational data.

A buyer's week at a brand is promoted (treated) if it had any promotion cost. Its outcome is the
customer-brand pair's order count in the following weeks. Promoted weeks are matched to unpromoted
ones of the same brand and label on current orders, past orders and past promotion use. The estimate
is causal only if promotions are not targeted on anything else that also predicts ordering. It
excludes the promoted order itself, because bookings do not record unredeemed offers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import is_finite, sum_or_zero
from regulars.functions.weeks import Weeks
from regulars.operators.orders import PAIR_KEYS, sum_columns
from regulars.sources.scratch import materialize

MATCHING_COLUMNS = ["label", "current_class", "past_class", "was_promoted"]


def estimate_promotion_uplift(
    buyers: DataFrame, weeks: Weeks, follow_weeks: int
) -> DataFrame:
    """Estimate incremental orders per promoted buyer, in total and per dollar, by brand and label.

    `buyers` holds labelled customer-brand weeks that extend `follow_weeks` beyond `weeks`.
    `raw_difference` is the unadjusted difference in means between promoted and other buyers.
    """
    strata = materialize(_aggregate_strata(buyers, weeks, follow_weeks))
    extra_orders = F.col("uplift") * F.col("promoted_buyers")
    return _shrink_estimates(materialize(_estimate_matched_effects(strata))).select(
        "brand",
        "label",
        "promoted_buyers",
        "matched_buyers",
        "promo_usd",
        "raw_difference",
        "uplift",
        "standard_error",
        extra_orders.alias("extra_orders"),
        F.try_divide(extra_orders, "promo_usd").alias("extra_orders_per_usd"),
    )


def _aggregate_strata(buyers: DataFrame, weeks: Weeks, follow_weeks: int) -> DataFrame:
    follow_up_window = (
        Window.partitionBy(*PAIR_KEYS).orderBy("day").rangeBetween(1, 7 * follow_weeks)
    )
    is_promoted = is_finite("promo_usd") & (F.col("promo_usd") > 0)
    outcome = F.col("outcome")
    return (
        buyers.withColumn("day", F.unix_date("week"))
        .withColumn(
            "outcome",
            F.zeroifnull(F.sum("orders").over(follow_up_window)).cast("double"),
        )
        .filter(weeks.hold("week"))
        .withColumn("current_class", _count_bucket("orders"))
        .withColumn("past_class", _count_bucket("past_orders"))
        .withColumn("was_promoted", F.zeroifnull("past_promo_usd") > 0)
        .groupBy("brand", *MATCHING_COLUMNS)
        .agg(
            F.count_if(is_promoted).alias("promoted_buyers"),
            F.count_if(~is_promoted).alias("other_buyers"),
            sum_or_zero(F.when(is_promoted, outcome)).alias("promoted_orders"),
            sum_or_zero(F.when(~is_promoted, outcome)).alias("other_orders"),
            sum_or_zero(F.when(is_promoted, F.col("promo_usd"))).alias("promo_usd"),
            F.sum(outcome * outcome).alias("squares"),
        )
    )


def _count_bucket(count_col: str) -> Column:
    """Bucket a count on a log scale: small counts stay separate, larger ones group within ~40%."""
    return F.floor(2 * F.log2(F.zeroifnull(count_col) + 1))


def _estimate_matched_effects(strata: DataFrame) -> DataFrame:
    """Compute each brand's `estimate` and `variance` from strata with treated and control buyers."""
    n_treated = F.col("promoted_buyers")
    n_control = F.col("other_buyers")
    n_buyers = F.sum(n_treated + n_control)
    mean = F.sum(F.col("promoted_orders") + F.col("other_orders")) / n_buyers
    # Floor the variance at the mean (the Poisson variance), as small groups may underestimate it.
    outcome_variances = strata.groupBy(MATCHING_COLUMNS).agg(
        F.greatest(F.sum("squares") / n_buyers - mean * mean, mean).alias("noise")
    )
    mean_difference = F.try_divide("promoted_orders", n_treated) - F.try_divide(
        "other_orders", n_control
    )
    n_matched = sum_or_zero(F.when(n_control > 0, n_treated))
    variance_sum = F.sum(
        F.col("noise") * n_treated * (1 + F.try_divide(n_treated, n_control))
    )
    # Safe to broadcast: log-scale buckets bound the number of rows in `outcome_variances`.
    return (
        strata.join(F.broadcast(outcome_variances), MATCHING_COLUMNS)
        .groupBy("brand", "label")
        .agg(
            *sum_columns(
                "promoted_buyers", "other_buyers", "promoted_orders", "other_orders"
            ),
            *sum_columns("promo_usd"),
            n_matched.alias("matched_buyers"),
            F.try_divide(F.sum(n_treated * mean_difference), n_matched).alias(
                "estimate"
            ),
            F.try_divide(variance_sum, F.pow(n_matched, 2)).alias("variance"),
        )
        .filter(n_treated > 0)
        .withColumn("raw_difference", mean_difference)
    )


def _shrink_estimates(brand_estimates: DataFrame) -> DataFrame:
    """Shrink each estimate towards its label's mean, more strongly the higher its variance."""
    weight, estimate, variance = map(F.col, ("matched_buyers", "estimate", "variance"))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    between_variance = (
        weighted_mean(estimate * estimate)
        - F.pow(weighted_mean(estimate), 2)
        - weighted_mean(variance)
    )
    label_priors = brand_estimates.groupBy("label").agg(
        weighted_mean(estimate).alias("common"),
        F.try_divide(weighted_mean(weight * variance), F.sum(weight)).alias(
            "common_variance"
        ),
        F.greatest(between_variance, F.lit(0.0)).alias("between"),
    )
    shrinkage = 1 - F.zeroifnull(F.try_divide("between", F.col("between") + variance))
    standard_error = F.sqrt(
        shrinkage * F.col("between") + shrinkage * shrinkage * F.col("common_variance")
    )
    # Safe to broadcast: one row per lifecycle label.
    return brand_estimates.join(F.broadcast(label_priors), "label").withColumns(
        {
            "uplift": shrinkage * F.col("common")
            + (1 - shrinkage) * F.zeroifnull(estimate),
            "standard_error": standard_error,
        }
    )
