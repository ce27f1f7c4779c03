"""Cohort retention and spend of newly acquired customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import sum_or_zero
from regulars.functions.series import explode_range
from regulars.functions.weeks import Weeks, week_start_col, weeks_between
from regulars.operators.joins import lookup
from regulars.operators.orders import (
    filter_known_customers,
    sum_columns,
    with_merchant_attributes,
)
from regulars.sources.scratch import materialize


def compute_cohort_curves(
    first_bookings: DataFrame, orders: DataFrame, weeks: Weeks
) -> DataFrame:
    """Compute retention and cumulative spend per weekly cohort, at every age up to the last week.

    `first_bookings` are the first-order bookings; a customer's earliest one sets their cohort.
    """
    cohort_members = materialize(
        first_bookings.groupBy("customer_id")
        .agg(week_start_col(F.min("booked_on")).alias("cohort_week"))
        .filter(weeks.hold("cohort_week"))
    )
    cohort_activity = (
        filter_known_customers(orders)
        .filter(weeks.hold("booked_on"))
        .groupBy("customer_id", "week")
        .agg(*sum_columns("gmv_usd", "promo_usd"))
        .join(cohort_members, "customer_id")
        .groupBy("cohort_week", weeks_between("cohort_week", "week").alias("age_weeks"))
        .agg(F.count("*").alias("active"), *sum_columns("gmv_usd", "promo_usd"))
    )
    age_spine = (
        cohort_members.groupBy("cohort_week")
        .agg(F.count("*").alias("cohort_customers"))
        .withColumn(
            "age_weeks",
            explode_range(0, weeks_between("cohort_week", F.lit(weeks.last))),
        )
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("age_weeks")
    return age_spine.join(cohort_activity, ["cohort_week", "age_weeks"], "left").select(
        "cohort_week",
        "age_weeks",
        "cohort_customers",
        F.zeroifnull("active").alias("active_customers"),
        (F.zeroifnull("active") / F.col("cohort_customers")).alias("retention"),
        F.sum(F.zeroifnull("gmv_usd")).over(cumulative_window).alias("gmv_usd_to_date"),
        F.sum(F.zeroifnull("promo_usd"))
        .over(cumulative_window)
        .alias("promo_usd_to_date"),
    )


def compute_entry_brand_value(
    first_bookings: DataFrame,
    orders: DataFrame,
    merchants: DataFrame,
    weeks: Weeks,
    follow_days: int,
) -> DataFrame:
    """Aggregate the next `follow_days` of orders from customers each brand acquired in `weeks`."""
    sort_key = F.struct(
        "booked_on", "booking_code", F.isnull("merchant_id"), "merchant_id"
    )
    first_bookings = materialize(
        first_bookings.select("customer_id", "booked_on", "booking_code", "merchant_id")
    )
    acquisitions = materialize(
        with_merchant_attributes(first_bookings, merchants)
        .groupBy("customer_id")
        .agg(
            F.min("booked_on").alias("entered_on"),
            F.min_by("brand", sort_key).alias("entry"),
        )
        .filter(weeks.hold("entered_on") & F.col("entry").isNotNull())
    )
    scan_weeks = weeks.extended(after=follow_days // 7 + 1)
    candidate_orders = filter_known_customers(orders).filter(
        scan_weeks.hold("booked_on")
    )
    follow_up_orders = lookup(
        candidate_orders, acquisitions, ["customer_id"], "inner"
    ).filter(F.datediff("booked_on", "entered_on").between(1, follow_days))
    follow_up_totals = (
        with_merchant_attributes(follow_up_orders, merchants, scan=candidate_orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("gmv_usd").alias("gmv_usd"),
            F.max(F.col("brand") == F.col("entry")).alias("is_loyal"),
        )
    )
    return (
        acquisitions.join(follow_up_totals, "customer_id", "left")
        .groupBy(F.col("entry").alias("brand"))
        .agg(
            F.count("*").alias("acquired_customers"),
            F.count("orders").alias("returned_customers"),
            F.count_if("is_loyal").alias("loyal_customers"),
            sum_or_zero("orders").alias("later_orders"),
            sum_or_zero("gmv_usd").alias("later_gmv_usd"),
        )
    )
