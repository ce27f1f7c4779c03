"""Growth accounting, lifecycle label transitions and churn analysis by brand.

Every `orders` input must contain only orders with a non-null customer and brand.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import to_cents, sum_or_zero
from regulars.functions.weeks import Weeks, add_weeks, weeks_between
from regulars.operators.acquisition import with_markers
from regulars.operators.joins import join_totals
from regulars.operators.labels import label_order_weeks, lapse_label
from regulars.operators.orders import (
    PAIR_KEYS,
    filter_known_customers,
    select_orders,
    with_cuisines,
)
from regulars.operators.timelines import carry_forward, build_weekly_timeline
from regulars.settings import DEFAULT_RULES, Rules, Scope
from regulars.sources.scratch import materialize

UNSEEN_REASONS = ("long_lapsed", "first_week", "cross_brand", "no_record")
CHURN_DESTINATIONS = ("other_city", "same_tag", "other_tag", "stopped")


def compute_growth_accounting(
    orders: DataFrame, weeks: Weeks, base_weeks: int
) -> DataFrame:
    """Compute weekly gains and losses in each brand's customer base over the trailing `base_weeks`.

    An order week counts its pair in the opening base until the next order week or until it expires.
    """
    retained_weeks = F.least(weeks_between("week", "next_week"), F.lit(base_weeks + 1))
    is_order_week = F.col("ahead") == 0
    pair_counts_df = (
        build_weekly_timeline(orders.filter(F.col("booked_on") <= weeks.last_day))
        .groupBy(
            "brand",
            "week",
            F.col("previous_week").isNull().alias("is_first"),
            (weeks_between("previous_week", "week") > base_weeks).alias("is_back"),
            retained_weeks.alias("stay"),
        )
        .agg(F.count("*").alias("pairs"))
        .transform(carry_forward, 0, F.least("stay", F.lit(base_weeks)), weeks)
    )
    opening = _sum_pairs_if(~is_order_week)
    first_time = _sum_pairs_if(is_order_week & F.col("is_first"))
    returned = _sum_pairs_if(is_order_week & F.col("is_back"))
    lost = _sum_pairs_if((F.col("ahead") == base_weeks) & (F.col("stay") > base_weeks))
    return pair_counts_df.groupBy("brand", "week").agg(
        opening.alias("opening_customers"),
        first_time.alias("first_time_customers"),
        returned.alias("returned_customers"),
        lost.alias("lost_customers"),
        (opening + first_time + returned - lost).alias("closing_customers"),
        F.try_divide(lost, opening).alias("churn_rate"),
    )


def count_label_transitions(
    orders: DataFrame, markers: DataFrame, weeks: Weeks, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count week-over-week label transitions per brand and week.

    Each order week generates its pair's transitions up to the next order week, or until the pair
    becomes 'absent'.
    """
    horizon_weeks = rules.lookback_weeks + 1
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("week")
    labelled_df = (
        orders.filter(weeks.extended(before=horizon_weeks).hold("booked_on"))
        .groupBy(*PAIR_KEYS, "week")
        .agg(F.max("booked_on").alias("last_seen"))
        .transform(with_markers, markers, "brand")
        .transform(label_order_weeks, rules)
        .select(
            "*",
            F.lead("label").over(pair_window).alias("next_label"),
            weeks_between("week", F.lead("week").over(pair_window)).alias("until_next"),
        )
    )

    def label_at(week_offset: int) -> Column:
        weeks_since_order = F.col("ahead") + week_offset
        return (
            F.when(weeks_since_order < 0, "absent")
            .when(weeks_since_order == 0, F.col("label"))
            .when(weeks_since_order == F.col("until_next"), F.col("next_label"))
            .otherwise(
                lapse_label(
                    F.datediff(add_weeks("week", week_offset), "last_seen"), rules
                )
            )
        )

    # If the previous order week is within the horizon, it already emits the transition into this one.
    start_offset = F.when(F.col("gap") <= 7 * horizon_weeks, 1).otherwise(0)
    from_label_window = Window.partitionBy("brand", "week", "from_label")
    return (
        carry_forward(
            labelled_df,
            start_offset,
            F.least("until_next", F.lit(horizon_weeks)),
            weeks,
        )
        .groupBy(
            "brand",
            "week",
            label_at(-1).alias("from_label"),
            label_at(0).alias("to_label"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share", F.col("customers") / F.sum("customers").over(from_label_window)
        )
    )


def count_unseen_reasons(
    orders: DataFrame, markers: DataFrame, weeks: Weeks, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count unseen buyers per brand and week by reason, based on their full order history."""
    orders = orders.filter(F.col("booked_on") <= weeks.last_day)
    gap_weeks = weeks_between("previous_week", "week")
    no_lookback_df = materialize(
        build_weekly_timeline(orders).filter(
            gap_weeks.isNull() | (gap_weeks > rules.lookback_weeks)
        )
    )
    markers = materialize(markers)
    unseen_df = no_lookback_df.filter(weeks.hold("week")).join(
        markers, [*PAIR_KEYS, "week"], "left_anti"
    )
    # `listed_weeks` is bounded: a customer has at most one entry per week in the range.
    customer_history_df = (
        no_lookback_df.select("customer_id", F.col("week").alias("ordered"))
        .unionByName(markers.select("customer_id", "week"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("ordered").alias("since"), F.collect_set("week").alias("listed_weeks")
        )
    )
    reason = (
        F.when(F.col("previous_week").isNotNull(), "long_lapsed")
        .when(F.array_contains("listed_weeks", F.col("week")), "first_week")
        .when(F.col("since") < F.col("week"), "cross_brand")
        .otherwise("no_record")
    )
    return (
        join_totals(unseen_df, customer_history_df, ["customer_id"])
        .groupBy("brand", "week")
        .agg(
            F.count("*").alias("unseen_customers"),
            *_count_by_category(reason, UNSEEN_REASONS)
        )
    )


def count_churn_destinations(
    bookings: DataFrame,
    merchants: DataFrame,
    week: date,
    scope: Scope,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each brand's churned customers by destination, based on recent orders in any city."""
    weeks = Weeks.only(week).extended(before=rules.lookback_weeks)
    all_city_orders_df = filter_known_customers(
        select_orders(bookings, Scope(state=scope.state), weeks)
    )
    is_recent = F.col("booked_on") >= week - timedelta(days=rules.active_days)
    in_scope = F.coalesce(scope.admits(), F.lit(False))
    activity_df = with_cuisines(
        all_city_orders_df.filter(is_recent | in_scope), merchants
    )
    activity_df = materialize(
        activity_df.select(
            *PAIR_KEYS, "cuisines", is_recent.alias("recent"), in_scope.alias("here")
        ).distinct()
    )

    churned_df = (
        activity_df.filter(F.col("brand").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.when(F.col("here"), F.col("recent"))).alias("recent_here"),
            F.max("recent").alias("moved"),
        )
        .filter(~F.col("recent_here"))
    )
    tags_df = activity_df.withColumn("tag", F.explode("cuisines"))
    recent_tags_df = tags_df.filter("recent").select("customer_id", "tag").distinct()
    same_tag_df = (
        join_totals(
            tags_df.filter(~F.col("recent")), recent_tags_df, ["customer_id", "tag"]
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.lit(True).alias("kept_taste"))
    )
    customer_status_df = activity_df.groupBy("customer_id").agg(
        F.max("recent").alias("still_ordering")
    )
    destination = (
        F.when(F.col("moved"), "other_city")
        .when(F.col("kept_taste"), "same_tag")
        .when(F.col("still_ordering"), "other_tag")
        .otherwise("stopped")
    )
    return (
        join_totals(
            churned_df.join(same_tag_df, list(PAIR_KEYS), "left"),
            customer_status_df,
            ["customer_id"],
        )
        .groupBy("brand")
        .agg(
            F.count("*").alias("churned_customers"),
            *_count_by_category(destination, CHURN_DESTINATIONS)
        )
    )


def get_top_churned_customers(
    orders: DataFrame, week: date, top_n: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each brand's `top_n` churned customers by spend in the lookback window.

    Spark applies the window group limit in each task before the shuffle, so large brands do not
    cause skew.
    """
    weeks = Weeks.only(week).extended(before=rules.lookback_weeks)
    spend_window = Window.partitionBy("brand").orderBy(
        F.desc("past_cents"), "customer_id"
    )
    return (
        orders.filter(weeks.hold("booked_on"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("booked_on").alias("last_seen"),
            F.count("*").alias("past_orders"),
            F.sum(to_cents("gmv_usd")).alias("past_cents"),
        )
        .filter(F.datediff(F.lit(week), "last_seen") > rules.active_days)
        .withColumn("priority", F.row_number().over(spend_window))
        .filter(F.col("priority") <= top_n)
        .select(
            "brand", "priority", "customer_id", "last_seen", "past_orders", "past_cents"
        )
    )


def sweep_churn_thresholds(
    orders: DataFrame, weeks: Weeks, thresholds: Sequence[int], lookback_weeks: int
) -> DataFrame:
    """Count pending and churned pairs for each churn threshold, and how many of each reactivated.

    A pair reactivates if it orders within `lookback_weeks` after the report week.
    """
    extended_weeks = weeks.extended(before=lookback_weeks, after=lookback_weeks)
    inactive_weeks = F.least(
        weeks_between("week", "next_week") - 1, F.lit(lookback_weeks)
    )
    gap_counts_df = (
        build_weekly_timeline(
            orders.filter(extended_weeks.hold("booked_on")),
            F.max("booked_on").alias("last_seen"),
        )
        .transform(carry_forward, 1, inactive_weeks, weeks)
        .groupBy(
            "week",
            F.datediff("week", "last_seen").alias("gap"),
            (weeks_between("week", "next_week") <= lookback_weeks).alias("back"),
        )
        .agg(F.count("*").alias("pairs"))
    )
    is_pending = F.col("gap") <= F.col("active_days")
    is_reactivated = F.col("back")
    return (
        gap_counts_df.withColumn(
            "active_days", F.explode(F.lit(sorted(set(thresholds))))
        )
        .groupBy("week", "active_days")
        .agg(
            _sum_pairs_if(is_pending).alias("pending_pairs"),
            _sum_pairs_if(~is_pending).alias("churned_pairs"),
            _sum_pairs_if(is_pending & is_reactivated).alias("pending_back"),
            _sum_pairs_if(~is_pending & is_reactivated).alias("churned_back"),
        )
        .withColumn("false_churn_rate", F.try_divide("churned_back", "churned_pairs"))
    )


def _sum_pairs_if(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("pairs")))


def _count_by_category(category_col: Column, categories: Sequence[str]) -> list[Column]:
    return [
        F.count_if(category_col == category).alias(category) for category in categories
    ]
