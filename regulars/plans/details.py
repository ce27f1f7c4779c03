"""Customer-level detail behind the scorecards, for campaign targeting and metric drill-down."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.weeks import Weeks
from regulars.operators import acquisition, activity, labels
from regulars.operators.orders import select_orders, with_merchant_attributes
from regulars.settings import HOME_CITY, REPORT_WEEK, DEFAULT_RULES, Rules, Scope
from regulars.sources.inputs import Inputs


def first_order_markers(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the customers whose first-ever order was in `week`, with that order's brand."""
    return _build_first_order_markers(Inputs(spark, data_dir), week, "brand")


def first_order_markers_by_tag(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the first-ever orders in `week`, attributed to each of the merchant's cuisines."""
    return _build_first_order_markers(Inputs(spark, data_dir), week, "tag")


def current_week(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
) -> DataFrame:
    """Return the weekly fact rows for `week`."""
    return _build_weekly_fact(Inputs(spark, data_dir), scope, Weeks.only(week))


def current_week_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
) -> DataFrame:
    """Return the weekly fact rows for `week`, exploded by cuisine tag."""
    return activity.explode_tags(current_week(spark, data_dir, week=week, scope=scope))


def first_order_flag(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
) -> DataFrame:
    """Return the fact rows for `week`, flagging those with the customer's first-order brand."""
    inputs = Inputs(spark, data_dir)
    weekly_fact = _build_weekly_fact(inputs, scope, Weeks.only(week))
    return acquisition.flag_first_orders(
        weekly_fact, _build_first_order_markers(inputs, week, "brand")
    )


def trailing_history(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recency, frequency and value per customer and brand over the lookback window."""
    return _build_trailing_history(Inputs(spark, data_dir), "brand", week, scope, rules)


def trailing_history_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recency, frequency and value per customer and cuisine over the lookback window."""
    return _build_trailing_history(Inputs(spark, data_dir), "tag", week, scope, rules)


def customer_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each brand's buyers in `week` with their lifecycle label, current and past value."""
    return _build_labelled_buyers(Inputs(spark, data_dir), "brand", week, scope, rules)


def customer_lifecycle_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each cuisine's buyers in `week` with their lifecycle label, current and past value."""
    return _build_labelled_buyers(Inputs(spark, data_dir), "tag", week, scope, rules)


def customer_lapse(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = REPORT_WEEK,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each brand's recent buyers who did not order in `week` as pending or churned."""
    weeks = Weeks.only(week)
    fact_rows = _orders(
        Inputs(spark, data_dir), scope, weeks.extended(before=rules.lookback_weeks)
    )
    return labels.label_lapsed(fact_rows, weeks, "brand", rules).drop("week")


def _build_weekly_fact(inputs: Inputs, scope: Scope, weeks: Weeks) -> DataFrame:
    return activity.build_weekly_fact(
        select_orders(inputs.bookings, scope, weeks), inputs.merchants
    )


def _orders(inputs: Inputs, scope: Scope, weeks: Weeks) -> DataFrame:
    orders = select_orders(inputs.bookings, scope, weeks)
    return activity.orders_to_fact_rows(
        with_merchant_attributes(orders, inputs.merchants)
    )


def _build_first_order_markers(inputs: Inputs, week: date, segment: str) -> DataFrame:
    return acquisition.build_first_order_markers(
        inputs.bookings,
        inputs.first_orders,
        inputs.merchants,
        Weeks.only(week),
        segment,
    )


def _build_trailing_history(
    inputs: Inputs, segment: str, week: date, scope: Scope, rules: Rules
) -> DataFrame:
    fact_rows = _orders(inputs, scope, Weeks.before(week, rules.lookback_weeks))
    return activity.compute_trailing_history(fact_rows, week, segment, rules)


def _build_labelled_buyers(
    inputs: Inputs, segment: str, week: date, scope: Scope, rules: Rules
) -> DataFrame:
    weeks = Weeks.only(week)
    fact_rows = _orders(inputs, scope, weeks.extended(before=rules.lookback_weeks))
    return labels.label_buyers(
        fact_rows,
        _build_first_order_markers(inputs, week, segment),
        weeks,
        segment,
        rules,
    )
