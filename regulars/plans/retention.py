"""Retention and churn analyses that supplement the weekly scorecards."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks
from regulars.operators import cohorts, customers, movements, returns, timelines
from regulars.operators.acquisition import (
    build_first_order_markers,
    get_first_order_bookings,
)
from regulars.operators.orders import select_pair_orders, select_orders
from regulars.settings import (
    ALL_CITIES,
    HOME_CITY,
    REPORT_WEEK,
    REPORT_WEEKS,
    DEFAULT_RULES,
    SEASON,
    Rules,
    Scope,
)
from regulars.sources.inputs import Inputs

# Default ranges are trimmed so that each analysis's lookback or follow-up window fits in SEASON.
GROWTH_WEEKS = SEASON.extended(before=-4)
TRANSITION_WEEKS = REPORT_WEEKS.extended(before=-1)
ENTRY_WEEKS = SEASON.extended(after=-8)
SWEEP_WEEKS = REPORT_WEEKS.extended(after=-8)
RETURN_CUTOFF_DATE = SEASON.last_day - timedelta(days=DEFAULT_RULES.active_days)


def brand_growth_accounting(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = GROWTH_WEEKS,
    scope: Scope = ALL_CITIES,
    base_weeks: int = 4,
) -> DataFrame:
    """Break down the weekly change in each brand's customer base, counting each lapse only once."""
    inputs = Inputs(spark, data_dir)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope)
    return movements.compute_growth_accounting(orders, weeks, base_weeks)


def lifecycle_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = TRANSITION_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count week-over-week lifecycle label transitions for each brand's customers."""
    inputs = Inputs(spark, data_dir)
    history_weeks = weeks.extended(before=rules.lookback_weeks + 1)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, history_weeks)
    markers = build_first_order_markers(
        inputs.bookings, inputs.first_orders, inputs.merchants, weeks.extended(before=1)
    )
    return movements.count_label_transitions(orders, markers, weeks, rules)


def unseen_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = REPORT_WEEKS,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down each brand's unseen buyers by reason, using the full order history."""
    inputs = Inputs(spark, data_dir)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope)
    markers = build_first_order_markers(
        inputs.bookings, inputs.first_orders, inputs.merchants, weeks
    )
    return movements.count_unseen_reasons(orders, markers, weeks, rules)


def lapse_destinations(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count churned customers by destination: another city, a competitor, another cuisine or none."""
    inputs = Inputs(spark, data_dir)
    return movements.count_churn_destinations(
        inputs.bookings, inputs.merchants, week, scope, rules
    )


def winback_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    per_brand: int = 20,
) -> DataFrame:
    """Select each brand's highest-value churned customers for a win-back campaign."""
    inputs = Inputs(spark, data_dir)
    weeks = Weeks.only(week).extended(before=rules.lookback_weeks)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, weeks)
    return movements.get_top_churned_customers(orders, week, per_brand, rules)


def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SWEEP_WEEKS,
    scope: Scope = HOME_CITY,
    thresholds: Sequence[int] = (7, 14, 21, 28, 35, 42, 49),
    lookback_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Compare churn thresholds by how many customers labelled churned later order again."""
    inputs = Inputs(spark, data_dir)
    order_weeks = weeks.extended(before=lookback_weeks, after=lookback_weeks)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, order_weeks)
    return movements.sweep_churn_thresholds(orders, weeks, thresholds, lookback_weeks)


def activity_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    max_gap_days: int = DEFAULT_RULES.active_days,
) -> DataFrame:
    """Sessionize each customer's orders at a brand into spells, split on gaps over `max_gap_days`."""
    inputs = Inputs(spark, data_dir)
    return timelines.spells(
        select_pair_orders(inputs.bookings, inputs.merchants, scope), max_gap_days
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Compute retention, spend and cost curves for each weekly cohort of new customers."""
    inputs = Inputs(spark, data_dir)
    first_order_bookings = get_first_order_bookings(
        inputs.bookings, inputs.first_orders
    )
    return cohorts.compute_cohort_curves(
        first_order_bookings, select_orders(inputs.bookings, scope), weeks
    )


def acquisition_brand_value(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = ENTRY_WEEKS,
    scope: Scope = ALL_CITIES,
    follow_days: int = DEFAULT_RULES.lookback_days,
) -> DataFrame:
    """Compare brands by the subsequent orders of the customers they acquired for the platform."""
    inputs = Inputs(spark, data_dir)
    first_order_bookings = get_first_order_bookings(
        inputs.bookings, inputs.first_orders
    )
    orders = select_orders(inputs.bookings, scope)
    return cohorts.compute_entry_brand_value(
        first_order_bookings, orders, inputs.merchants, weeks, follow_days
    )


def reorder_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Estimate time to second order per brand, treating buyers without one as right-censored."""
    inputs = Inputs(spark, data_dir)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, weeks)
    return returns.compute_second_order_survival(orders, weeks)


def promo_return_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = ALL_CITIES,
    through: date = RETURN_CUTOFF_DATE,
    within_days: int = DEFAULT_RULES.active_days,
) -> DataFrame:
    """Compare how often customers return to a brand after full-price and discounted orders."""
    inputs = Inputs(spark, data_dir)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope)
    return returns.compute_return_rates_by_discount(orders, through, within_days)


def failed_booking_return_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date = RETURN_CUTOFF_DATE,
    within_days: int = DEFAULT_RULES.active_days,
) -> DataFrame:
    """Compare how often customers order again after completed, cancelled and failed bookings."""
    return returns.compute_return_rates_by_state(
        Inputs(spark, data_dir).bookings, through, within_days
    )


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = SEASON.next_monday,
    scope: Scope = ALL_CITIES,
    lookback_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Assign recent customers relative recency, frequency and monetary (RFM) scores from 1 to 5."""
    orders = select_orders(Inputs(spark, data_dir).bookings, scope)
    return customers.compute_rfm(orders, week, lookback_weeks)


def rolling_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Count active customers per city and day over rolling 1, 7, 28 and 56-day windows."""
    orders = select_orders(Inputs(spark, data_dir).bookings, scope)
    active_counts = customers.count_rolling_active_customers(orders, weeks)
    return active_counts.withColumn(
        "stickiness", F.try_divide("active_7d", "active_28d")
    )
