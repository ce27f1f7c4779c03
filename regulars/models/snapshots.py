"""Point-in-time snapshots of order history, to prevent data leakage past a cut-off date.

A model is trained on a snapshot taken one horizon before the cut-off, whose outcomes are all known
by the cut-off, and is then applied to the snapshot at the cut-off itself.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.settings import FORECAST_WEEK, DEFAULT_RULES


@dataclass(frozen=True)
class ForecastWindow:
    """A forecast of `horizon_days` from `cutoff`, for customers active in the last `recent_days`."""

    cutoff: date = FORECAST_WEEK
    horizon_days: int = DEFAULT_RULES.active_days
    recent_days: int = DEFAULT_RULES.lookback_days


DEFAULT_FORECAST_WINDOW = ForecastWindow()

# The weight of an order placed just before the snapshot.
WEIGHT_SCALE = 1000


def build_snapshots(orders: DataFrame, window: ForecastWindow) -> DataFrame:
    """Return one row per order and relevant snapshot, with `is_training` and its `age` in days.

    Past orders are all retained and have `age` >= 1. Orders in the horizon have `age` <= 0.
    """
    horizon = window.horizon_days
    offset_days = F.when(F.col("is_training"), horizon).otherwise(0)
    return (
        orders.filter(F.col("booked_on") < window.cutoff + timedelta(days=horizon))
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .withColumn("age", F.datediff(F.lit(window.cutoff), "booked_on") - offset_days)
        .filter(F.col("age") > -horizon)
    )


def decay_weight(half_life_days: int) -> Column:
    """Return a past order's exponentially decayed integer weight, which is at least 1.

    The decay makes the training and scoring snapshots comparable.
    """
    weight = F.ceil(WEIGHT_SCALE * F.pow(0.5, F.col("age") / half_life_days))
    return F.when(~in_horizon(), F.greatest(weight, F.lit(1)))


def in_last_days(days: int) -> Column:
    """Return a predicate for orders placed in the `days` before the snapshot."""
    return F.col("age").between(1, days)


def in_horizon() -> Column:
    """Return a predicate for orders placed within the forecast horizon."""
    return F.col("age") <= 0
