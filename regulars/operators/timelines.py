"""Daily and weekly order timelines per customer-brand pair, with previous and next order dates.

Orders are first reduced to one row per day or week, so window partitions are bounded by the date
range regardless of how often a customer orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.series import explode_range
from regulars.functions.weeks import Weeks, add_weeks
from regulars.operators.orders import (
    MEASURES,
    PAIR_KEYS,
    order_measure_aggs,
    sum_columns,
)


def build_daily_timeline(
    orders: DataFrame, *aggs: Column, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return one row per `keys` and `booked_on`, with `aggs`, `previous_day` and `next_day`."""
    return _build_timeline(orders, keys, "booked_on", "day", aggs)


def build_weekly_timeline(
    orders: DataFrame, *aggs: Column, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return one row per `keys` and `week`, with `aggs`, `previous_week` and `next_week`."""
    return _build_timeline(orders, keys, "week", "week", aggs)


def carry_forward(
    rows: DataFrame,
    nearest: Column | int,
    farthest: Column | int,
    weeks: Weeks | None = None,
) -> DataFrame:
    """Replicate each row into every `week` from `nearest` to `farthest` weeks after its own.

    The offset is stored in `ahead`. This supports trailing-window aggregation without a range join.
    """
    exploded = rows.withColumn("ahead", explode_range(nearest, farthest)).withColumn(
        "week", add_weeks("week", F.col("ahead"))
    )
    return exploded.filter(weeks.hold("week")) if weeks else exploded


def merge_intervals(
    intervals: DataFrame, max_gap_days: int, *aggs: Column
) -> DataFrame:
    """Merge each pair's `started_on` to `ended_on` intervals at most `max_gap_days` apart."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("started_on", "ended_on")
    previous_max_end = F.max("ended_on").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = F.col("gap").isNull() | (F.col("gap") > max_gap_days)
    return (
        intervals.withColumn("gap", F.datediff("started_on", previous_max_end))
        .withColumn(
            "spell_number", F.count_if(is_spell_start).over(pair_window).cast("int")
        )
        .groupBy(*PAIR_KEYS, "spell_number")
        .agg(
            F.min("started_on").alias("started_on"),
            F.max("ended_on").alias("ended_on"),
            *aggs,
            F.max(F.when(is_spell_start, F.col("gap"))).alias("days_away"),
        )
    )


def spells(orders: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionise each pair's orders into spells, with their measures and the gap before each."""
    daily_totals = orders.groupBy(
        *PAIR_KEYS, F.col("booked_on").alias("started_on")
    ).agg(*order_measure_aggs())
    intervals = daily_totals.withColumn("ended_on", F.col("started_on"))
    return merge_intervals(intervals, max_gap_days, *sum_columns(*MEASURES))


def _build_timeline(
    orders: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: str,
    aggs: Sequence[Column],
) -> DataFrame:
    if aggs:
        periods = orders.groupBy(*keys, period_col).agg(*aggs)
    else:
        periods = orders.select(*keys, period_col).distinct()
    timeline_window = Window.partitionBy(*keys).orderBy(period_col)
    return periods.select(
        "*",
        F.lag(period_col).over(timeline_window).alias(f"previous_{unit}"),
        F.lead(period_col).over(timeline_window).alias(f"next_{unit}"),
    )
