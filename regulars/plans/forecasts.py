"""Jobs that fit models to order history. Jobs with a cutoff train only on data before it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks
from regulars.models import demand
from regulars.models.churn_risk import predict_churn_risk
from regulars.models.clusters import cluster_customers
from regulars.models.customer_value import forecast_customer_value
from regulars.models.projection import project_labels
from regulars.models.recommendations import recommend_brands
from regulars.models.repeat_purchase import estimate_alive_probabilities
from regulars.models.snapshots import DEFAULT_FORECAST_WINDOW, ForecastWindow
from regulars.models.tag_suggestions import suggest_tags
from regulars.models.uplift import estimate_promotion_uplift
from regulars.operators.acquisition import build_first_order_markers
from regulars.operators.activity import orders_to_fact_rows
from regulars.operators.labels import label_buyers
from regulars.operators.orders import (
    join_brand,
    filter_known_customers,
    select_pair_orders,
    select_orders,
)
from regulars.settings import (
    ALL_CITIES,
    FORECAST_WEEK,
    REPORT_WEEKS,
    DEFAULT_RULES,
    SEASON,
    Rules,
    Scope,
)
from regulars.sources.inputs import Inputs

PROMOTION_WEEKS = REPORT_WEEKS.extended(after=-4)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    outlook: ForecastWindow = DEFAULT_FORECAST_WINDOW,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Score each brand's recent buyers by the probability of no orders in the forecast horizon."""
    inputs = Inputs(spark, data_dir)
    return predict_churn_risk(
        select_pair_orders(inputs.bookings, inputs.merchants, scope), outlook
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    outlook: ForecastWindow = DEFAULT_FORECAST_WINDOW,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Predict each recent customer's spend over the forecast horizon to quantify revenue at risk."""
    return forecast_customer_value(
        _load_customer_orders(spark, data_dir, scope), outlook
    )


def customer_alive_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
) -> DataFrame:
    """Estimate the probability that each customer is still active from their purchase history."""
    return estimate_alive_probabilities(
        _load_customer_orders(spark, data_dir, scope), weeks
    )


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
    clusters: int = 6,
) -> DataFrame:
    """Cluster customers by recency, frequency and promotion usage."""
    return cluster_customers(
        _load_customer_orders(spark, data_dir, scope), weeks, clusters
    )


def lifecycle_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = SEASON,
    scope: Scope = ALL_CITIES,
    rules: Rules = DEFAULT_RULES,
    weeks_ahead: int = 12,
) -> DataFrame:
    """Project the lifecycle labels of each brand's existing customers from observed transitions."""
    inputs = Inputs(spark, data_dir)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, weeks)
    return project_labels(orders, weeks, weeks_ahead, rules)


def brand_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    week: date = FORECAST_WEEK,
    scope: Scope = ALL_CITIES,
    horizon_weeks: int = 4,
    recent_weeks: int = DEFAULT_RULES.lookback_weeks,
) -> DataFrame:
    """Forecast each brand's orders for the next `horizon_weeks` weeks."""
    inputs = Inputs(spark, data_dir)
    orders = join_brand(select_orders(inputs.bookings, scope), inputs.merchants)
    return demand.forecast_demand(orders, week, horizon_weeks, recent_weeks)


def brand_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = FORECAST_WEEK,
    scope: Scope = ALL_CITIES,
    places: int = 5,
) -> DataFrame:
    """Recommend brands each customer has not ordered from, using all customers' order history."""
    inputs = Inputs(spark, data_dir)
    training_bookings = inputs.bookings.filter(F.col("booked_on") < cutoff)
    return recommend_brands(
        select_pair_orders(training_bookings, inputs.merchants, scope), places
    )


def merchant_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a cuisine tag for every merchant, so untagged ones can appear in cuisine reports."""
    return suggest_tags(Inputs(spark, data_dir).merchants)


def promo_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Weeks = PROMOTION_WEEKS,
    scope: Scope = ALL_CITIES,
    rules: Rules = DEFAULT_RULES,
    follow_weeks: int = 4,
) -> DataFrame:
    """Estimate the uplift in follow-up orders from promotion spend, per brand and lifecycle label."""
    inputs = Inputs(spark, data_dir)
    label_weeks = weeks.extended(after=follow_weeks)
    history_weeks = label_weeks.extended(before=rules.lookback_weeks)
    orders = select_pair_orders(inputs.bookings, inputs.merchants, scope, history_weeks)
    markers = build_first_order_markers(
        inputs.bookings, inputs.first_orders, inputs.merchants, weeks
    )
    buyers = label_buyers(
        orders_to_fact_rows(orders), markers, label_weeks, "brand", rules
    )
    return estimate_promotion_uplift(buyers, weeks, follow_weeks)


def _load_customer_orders(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    return filter_known_customers(
        select_orders(Inputs(spark, data_dir).bookings, scope)
    )
