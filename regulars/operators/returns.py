"""Repeat order metrics: return rates and time to the next order."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import is_finite, sum_or_zero
from regulars.functions.weeks import Weeks
from regulars.operators.orders import filter_known_customers
from regulars.operators.timelines import build_daily_timeline
from regulars.settings import COMPLETED

DISCOUNT_BANDS = ("unknown", "none", "light", "medium", "deep")


def compute_second_order_survival(orders: DataFrame, weeks: Weeks) -> DataFrame:
    """Compute each brand's Kaplan-Meier curve of days from a customer's first to second order date.

    Customer-brand pairs without a second order date are censored at the end of `weeks`.
    """
    end_date = F.coalesce("next_day", F.lit(weeks.last_day))
    durations = (
        build_daily_timeline(orders.filter(weeks.hold("booked_on")))
        .filter(F.col("previous_day").isNull())
        .groupBy("brand", F.datediff(end_date, "booked_on").alias("duration_days"))
        .agg(F.count("*").alias("pairs"), F.count("next_day").alias("reordered"))
    )
    cumulative_window = Window.partitionBy("brand").orderBy("duration_days")
    at_risk_window = Window.partitionBy("brand").orderBy(F.desc("duration_days"))
    hazard = F.col("reordered") / F.col("at_risk")
    # log(1 - hazard) is undefined for a hazard of 1, but that empties the risk set, so it can
    # only occur in a brand's last row.
    survival = F.when(
        hazard < 1, F.exp(F.sum(F.log1p(-hazard)).over(cumulative_window))
    ).otherwise(0.0)
    return durations.withColumn("at_risk", F.sum("pairs").over(at_risk_window)).select(
        "brand",
        "duration_days",
        "at_risk",
        "reordered",
        (F.col("pairs") - F.col("reordered")).alias("censored"),
        survival.alias("survival"),
    )


def discount_band() -> Column:
    """Bucket orders by discount rate: under 25% is 'light', under 50% 'medium', else 'deep'."""
    gross = F.col("gross_value")
    promo = F.zeroifnull("promo_value")
    return (
        F.when(~is_finite(gross) | ~is_finite(promo) | (gross <= 0), "unknown")
        .when(promo <= 0, "none")
        .when(promo < gross / 4, "light")
        .when(promo < gross / 2, "medium")
        .otherwise("deep")
    )


def compute_return_rates_by_discount(
    orders: DataFrame, cutoff_date: date, within_days: int
) -> DataFrame:
    """Compute the return rate per brand and discount band for orders up to `cutoff_date`.

    A return is an order by the same customer at the same brand 1 to `within_days` days later.
    """
    banded_orders = orders.withColumn("band", discount_band())
    band_count_aggs = [
        F.count_if(F.col("band") == band).alias(band) for band in DISCOUNT_BANDS
    ]
    followed_orders = sum_or_zero(F.when(F.col("wait") <= within_days, F.col("orders")))
    return (
        build_daily_timeline(banded_orders, *band_count_aggs)
        .filter(F.col("booked_on") <= cutoff_date)
        .withColumn("wait", F.datediff("next_day", "booked_on"))
        .unpivot(["brand", "wait"], list(DISCOUNT_BANDS), "band", "orders")
        .filter(F.col("orders") > 0)
        .groupBy("brand", "band")
        .agg(F.sum("orders").alias("orders"), followed_orders.alias("followed_orders"))
        .withColumn("return_rate", F.col("followed_orders") / F.col("orders"))
    )


def compute_return_rates_by_state(
    bookings: DataFrame, cutoff_date: date, within_days: int
) -> DataFrame:
    """Compute the return rate per city and booking state for bookings up to `cutoff_date`.

    A return is a completed booking by the same customer 1 to `within_days` days later.
    """
    daily_attempts = (
        filter_known_customers(bookings)
        .filter(F.col("booked_on").isNotNull())
        .groupBy("customer_id", "booked_on", "city_id", "state")
        .agg(F.count("*").alias("attempts"))
        .withColumn("day", F.unix_date("booked_on"))
    )
    # Pre-aggregation bounds each customer's window partition to one row per day, city and state.
    # Sorting descending makes "all later days" an expanding frame, which is evaluated in one pass.
    customer_window = Window.partitionBy("customer_id").orderBy(F.desc("day"))
    completed_day = F.when(F.col("state") == COMPLETED, F.col("day"))
    next_completed_day = F.min(completed_day).over(
        customer_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    followed_attempts = F.when(F.col("wait") <= within_days, F.col("attempts"))
    return (
        daily_attempts.withColumn("wait", next_completed_day - F.col("day"))
        .filter(F.col("booked_on") <= cutoff_date)
        .groupBy("city_id", "state")
        .agg(
            F.sum("attempts").alias("attempts"),
            sum_or_zero(followed_attempts).alias("followed_attempts"),
            (sum_or_zero(followed_attempts) / F.sum("attempts")).alias("return_rate"),
            (F.sum(followed_attempts * F.col("wait")) / F.sum(followed_attempts)).alias(
                "mean_days_to_return"
            ),
        )
    )
