"""Lifecycle labels for customer-segment pairs, where a segment is a brand, cuisine or city.

The gap is the number of days from the pair's last order in the lookback window to the Monday of
the report week.

    ordered that week     new           the customer's first-ever order is in this week and segment
                          active        gap <= active_days
                          resurrected   gap > active_days
                          unseen        no order in the lookback window
    did not order         pending       gap <= active_days
                          churned       gap > active_days

A pair with a null customer or segment does not identify a single buyer, so it is not linked across
weeks: it is unseen when it orders, and its past orders lapse regardless of later ones. Fact rows
without a last order date cannot be classified and produce the label 'error'.

To avoid skew from large brands and high-volume customers, every shuffle key includes the customer,
rows are pre-aggregated before the shuffle, and window partitions hold one row per week.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks, weeks_between
from regulars.operators.acquisition import with_markers
from regulars.operators.activity import (
    with_segment,
    filter_to_weeks,
    reaggregate_balanced,
)
from regulars.operators.orders import MEASURES, PAIR_KEYS
from regulars.operators.spreading import SkewProfile, spread, profile_key_skew
from regulars.operators.timelines import carry_forward
from regulars.settings import DEFAULT_RULES, Rules

BUYER_LABELS = ("new", "active", "resurrected", "unseen")
LAPSE_LABELS = ("pending", "churned")
LOOKBACK_MEASURES = tuple(f"past_{measure}" for measure in MEASURES)


def buyer_label(
    is_new: Column, has_history: Column, gap_days: Column, rules: Rules
) -> Column:
    """Return the label for a pair that ordered in the report week."""
    return (
        F.when(is_new, "new")
        .when(~has_history, "unseen")
        .when(gap_days <= rules.active_days, "active")
        .when(gap_days > rules.active_days, "resurrected")
        .otherwise("error")
    )


def lapse_label(gap_days: Column, rules: Rules) -> Column:
    """Return the label for a pair with no order in the report week; 'absent' past the lookback."""
    return (
        F.when(gap_days <= rules.active_days, "pending")
        .when(gap_days <= rules.lookback_days, "churned")
        .when(gap_days > rules.lookback_days, "absent")
        .otherwise("error")
    )


def label_buyers(
    activity: DataFrame,
    markers: DataFrame,
    weeks: Weeks,
    segment: str = "brand",
    rules: Rules = DEFAULT_RULES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Label each pair for each of `weeks` in which it ordered, with current and lookback measures.

    History is tracked separately per value of `extra_keys`; first-order markers apply to all values.
    """
    keys = [*extra_keys, "customer_id", segment]
    rows = _select_activity_with_lookback(activity, weeks, segment, rules)
    if len(weeks) == 1:
        buyers_df = _aggregate_for_report_week(rows, keys, weeks.first).filter(
            "ordered"
        )
        buyers_df = with_markers(buyers_df, markers, segment)
    else:
        skew_profile = profile_key_skew(rows, "customer_id")
        partitioned_df = spread(
            _aggregate_pair_weeks(rows, markers, segment, skew_profile, extra_keys),
            keys,
            skew_profile.size,
        )
        buyers_df = _with_lookback_measures(partitioned_df, keys, rules).filter(
            weeks.hold("week")
        )

    has_keys = _has_pair_keys(segment)
    label = buyer_label(
        F.col("is_first").isNotNull(),
        has_keys & F.col("has_history"),
        F.datediff("week", "past_seen"),
        rules,
    )
    lookback_cols = [
        F.when(has_keys, F.col(measure)).alias(measure) for measure in LOOKBACK_MEASURES
    ]
    return buyers_df.select(
        *keys, "week", label.alias("label"), *MEASURES, *lookback_cols
    )


def label_lapsed(
    activity: DataFrame,
    weeks: Weeks,
    segment: str = "brand",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each pair for each of `weeks` with orders in the lookback window but none that week."""
    keys = ["customer_id", segment]
    rows = _select_activity_with_lookback(activity, weeks, segment, rules)
    if len(weeks) == 1:
        aggregated_df = _aggregate_for_report_week(rows, keys, weeks.first)
    else:
        skew_profile = profile_key_skew(rows, "customer_id")
        pair_weeks = reaggregate_balanced(rows, [*keys, "week"], skew_profile)
        aggregated_df = _aggregate_for_report_weeks(
            pair_weeks, skew_profile.size, keys, weeks, rules
        )
    lapsed_df = aggregated_df.filter(
        F.col("has_history") & ~(F.col("ordered") & _has_pair_keys(segment))
    )
    label = lapse_label(F.datediff("week", "past_seen"), rules)
    return lapsed_df.select(*keys, "week", label.alias("label"), *LOOKBACK_MEASURES)


def label_non_null_pairs(
    activity: DataFrame,
    markers: DataFrame,
    weeks: Weeks,
    segment: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label buyers and lapsed pairs in one pass. `orders` falls back to the lookback count.

    Pairs with a null key are excluded because they can be both a buyer and lapsed in one week.
    """
    keys = ["customer_id", segment]
    rows = _select_activity_with_lookback(activity, weeks, segment, rules).filter(
        _has_pair_keys(segment)
    )
    skew_profile = profile_key_skew(rows, "customer_id")
    pair_weeks = _aggregate_pair_weeks(rows, markers, segment, skew_profile)
    is_new = F.max((F.col("ahead") == 0) & F.isnotnull("is_first")).alias("is_new")
    gap_days = F.datediff("week", "past_seen")
    buyer_label_col = buyer_label(
        F.col("is_new"), F.col("has_history"), gap_days, rules
    )
    return _aggregate_for_report_weeks(
        pair_weeks, skew_profile.size, keys, weeks, rules, is_new
    ).select(
        *keys,
        "week",
        F.when(F.col("ordered"), buyer_label_col)
        .otherwise(lapse_label(gap_days, rules))
        .alias("label"),
        F.coalesce("orders", "past_orders").alias("orders"),
    )


def label_order_weeks(pair_weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `gap` and `label` to each pair's order weeks, based on `last_seen` and `is_first`."""
    previous_order_date = F.lag("last_seen").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("week")
    )
    has_history = F.coalesce(F.col("gap") <= rules.lookback_days, F.lit(False))
    label = buyer_label(F.col("is_first").isNotNull(), has_history, F.col("gap"), rules)
    return pair_weeks.withColumn(
        "gap", F.datediff("week", previous_order_date)
    ).withColumn("label", label)


def _select_activity_with_lookback(
    activity: DataFrame, weeks: Weeks, segment: str, rules: Rules
) -> DataFrame:
    return with_segment(
        filter_to_weeks(activity, weeks.extended(before=rules.lookback_weeks)), segment
    )


def _has_pair_keys(segment: str) -> Column:
    return F.col("customer_id").isNotNull() & F.col(segment).isNotNull()


def _aggregate_pair_weeks(
    rows: DataFrame,
    markers: DataFrame,
    segment: str,
    skew_profile: SkewProfile,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per pair and week, and add `is_first`."""
    keys = ["customer_id", segment, "week"]
    pair_weeks = reaggregate_balanced(rows, [*extra_keys, *keys], skew_profile)
    # Co-partition the markers so that the join runs in the tasks that aggregate the pair weeks.
    return with_markers(pair_weeks, spread(markers, keys, skew_profile.size), segment)


def _aggregate_for_report_week(
    rows: DataFrame, keys: list[str], week: date
) -> DataFrame:
    """Aggregate each pair's current and lookback measures for a single report week."""
    offset_df = rows.withColumn("ahead", weeks_between("week", F.lit(week)))
    return (
        offset_df.groupBy(*keys)
        .agg(*_current_and_lookback_aggs())
        .withColumn("week", F.lit(week))
    )


def _aggregate_for_report_weeks(
    pair_weeks: DataFrame,
    max_rows: int,
    keys: list[str],
    weeks: Weeks,
    rules: Rules,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate each pair's current and lookback measures for each of `weeks` that has either.

    `max_rows` bounds the rows in `pair_weeks`. The partition count scales with the exploded size.
    """
    # Shuffle by pair before exploding each row into the report weeks that it contributes to.
    partitioned_df = spread(
        pair_weeks, keys, max_rows * min(rules.lookback_weeks + 1, len(weeks))
    )
    exploded_df = carry_forward(partitioned_df, 0, rules.lookback_weeks, weeks)
    return exploded_df.groupBy(*keys, "week").agg(
        *_current_and_lookback_aggs(), *extra_aggs
    )


def _current_and_lookback_aggs() -> list[Column]:
    """Return conditional aggregates for the report week and its lookback, avoiding a self-join."""
    is_report_week = F.col("ahead") == 0
    return [
        F.max(is_report_week).alias("ordered"),
        F.max(~is_report_week).alias("has_history"),
        F.max(F.when(~is_report_week, F.col("last_seen"))).alias("past_seen"),
        *[F.sum(F.when(is_report_week, F.col(m))).alias(m) for m in MEASURES],
        *[
            F.sum(F.when(~is_report_week, F.col(m))).alias(f"past_{m}")
            for m in MEASURES
        ],
    ]


def _with_lookback_measures(
    pair_weeks: DataFrame, keys: list[str], rules: Rules
) -> DataFrame:
    """Add the same lookback columns as `_aggregate_for_report_weeks`, using a range window.

    Only weeks with orders are covered, so rows do not need to be exploded.
    """
    lookback_window = (
        Window.partitionBy(*keys).orderBy("day").rangeBetween(-rules.lookback_days, -1)
    )
    return pair_weeks.withColumn("day", F.unix_date("week")).select(
        "*",
        (F.count("week").over(lookback_window) > 0).alias("has_history"),
        F.max("last_seen").over(lookback_window).alias("past_seen"),
        *[F.sum(m).over(lookback_window).alias(f"past_{m}") for m in MEASURES],
    )
