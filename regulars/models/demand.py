"""Forecast weekly orders per brand by exponential smoothing over all earlier weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.functions.weeks import add_weeks, weeks_between
from regulars.sources.scratch import materialize

# Candidate weights of a week relative to the following week. Ties go to the earlier entry.
DECAY_FACTORS = (0.8, 0.9, 1.0, 0.7, 0.5, 0.2)
# Weights and errors are scaled to integers so that their sums do not depend on row order.
WEIGHT_SCALE = 1_000_000


def forecast_demand(
    orders: DataFrame, week: date, horizon_weeks: int, recent_weeks: int
) -> DataFrame:
    """Return predicted and actual orders from `week` on, for brands active in the `recent_weeks`.

    The prediction is a weighted mean over every earlier week in which any brand had an order. The
    decay is chosen from DECAY_FACTORS by backtesting on the horizon just before `week`.
    """
    weekly_counts = materialize(
        orders.filter(F.col("booked_on") < week + timedelta(weeks=horizon_weeks))
        .groupBy("brand", weeks_between("week", F.lit(week)).alias("age"))
        .count()
    )
    backtest = weekly_counts.filter(F.col("age") > 0).withColumn(
        "age", F.col("age") - horizon_weeks
    )
    levels = [F.col("levels")[index] for index in range(len(DECAY_FACTORS))]
    abs_errors = [
        F.floor(1000 * F.abs(level - F.col("actual_orders"))) for level in levels
    ]
    total_errors = list(
        _compute_smoothed_levels(backtest, horizon_weeks)
        .agg(*map(sum_or_zero, abs_errors))
        .first()
    )
    return (
        _compute_smoothed_levels(weekly_counts, horizon_weeks)
        .filter(F.col("silent_weeks") <= recent_weeks)
        .select(
            "brand",
            add_weeks(F.lit(week), F.col("ahead")).alias("week"),
            "actual_orders",
            levels[total_errors.index(min(total_errors))].alias("predicted_orders"),
        )
    )


def _compute_smoothed_levels(weekly_counts: DataFrame, horizon_weeks: int) -> DataFrame:
    """Return actual orders and smoothed `levels` (one per decay) for each brand and week ahead."""
    weights = [_decay_weight(decay) for decay in DECAY_FACTORS]
    totals = (
        weekly_counts.select("age").distinct().agg(*map(sum_or_zero, weights)).first()
    )
    levels = [
        sum_or_zero(w * F.col("count")) / max(total, 1)
        for w, total in zip(weights, totals)
    ]
    actual = [
        sum_or_zero(F.when(F.col("age") == -n, F.col("count")))
        for n in range(horizon_weeks)
    ]
    return (
        weekly_counts.groupBy("brand")
        .agg(
            F.array(*levels).alias("levels"),
            F.array(*actual).alias("actual"),
            F.min(F.when(F.col("age") > 0, F.col("age"))).alias("silent_weeks"),
        )
        .select("*", F.posexplode("actual").alias("ahead", "actual_orders"))
    )


def _decay_weight(decay: float) -> Column:
    return F.when(
        F.col("age") > 0, F.ceil(WEIGHT_SCALE * F.pow(decay, F.col("age") - 1))
    )
