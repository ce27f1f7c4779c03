"""Drill-down extracts that expose each intermediate step between bookings and scorecards.

Use them to debug a metric by finding the step where rows were dropped, duplicated or relabelled.
They use the same operators as the reports. All order-based extracts are filtered to the home city.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.money import is_finite, to_usd
from regulars.functions.tags import split_tags, trim_tag
from regulars.functions.weeks import Weeks, add_weeks, week_start_col
from regulars.operators import acquisition, activity
from regulars.operators.joins import lookup
from regulars.operators.labels import lapse_label
from regulars.operators.orders import (
    MEASURES,
    PAIR_KEYS,
    select_orders,
    sum_columns,
    with_merchant_attributes,
)
from regulars.operators.scorecards import build_lifecycle_scorecard
from regulars.plans import details
from regulars.plans.reports import ROLLUP_WEEKS
from regulars.plans.warehouse import Warehouse
from regulars.settings import BOOKING_STATES, HOME_CITY, REPORT_WEEK, DEFAULT_RULES
from regulars.sources.inputs import Inputs

# Input tables as read by the jobs


def checked_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings table with its declared schema."""
    return Inputs(spark, data_dir).bookings


def checked_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants table with its declared schema."""
    return Inputs(spark, data_dir).merchants


def checked_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-orders table with its declared schema."""
    return Inputs(spark, data_dir).first_orders


def stored_report_input(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week: date = REPORT_WEEK,
) -> DataFrame:
    """Return the fact rows read by a week's reports, building missing or incomplete weeks first."""
    weeks = Weeks.only(week).extended(before=DEFAULT_RULES.lookback_weeks)
    warehouse = Warehouse(spark, data_dir, out_dir, HOME_CITY)
    warehouse.complete_fact(Weeks.only(week))
    return warehouse.fact.read(weeks)


# Row-level booking and merchant extracts


def booking_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking date and load date of each booking row."""
    loaded_on = F.col("loaded_at").cast("date").alias("loaded_on")
    return Inputs(spark, data_dir).loaded_bookings.select(
        "booking_code", "booked_on", loaded_on
    )


def booking_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week start date of each booking row."""
    bookings = checked_bookings(spark, data_dir)
    return bookings.select(
        "booking_code", "booked_on", week_start_col("booked_on").alias("week")
    )


def booking_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback start date and the exclusive end date of each booking row's week."""
    return booking_weeks(spark, data_dir).select(
        "booking_code",
        add_weeks("week", -DEFAULT_RULES.lookback_weeks).alias("lookback_from"),
        add_weeks("week", 1).alias("closes_on"),
    )


def booking_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking row's FX rate and USD amounts (null if the rate is null or zero)."""
    usd_cols = (
        to_usd("gross_value").alias("gmv_usd"),
        to_usd("promo_value").alias("promo_usd"),
    )
    return checked_bookings(spark, data_dir).select(
        "booking_code", "fx_per_usd", *usd_cols
    )


def booking_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each booking row as 'promoted' if its promotion cost is finite and positive."""
    is_promoted = is_finite("promo_value") & (F.col("promo_value") > 0)
    promotion_flag = F.when(is_promoted, "promoted").alias("promotion")
    return checked_bookings(spark, data_dir).select(
        "booking_code", "promo_value", promotion_flag
    )


def booking_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand and cuisine tags that each booking row is attributed to."""
    inputs = Inputs(spark, data_dir)
    enriched_bookings = with_merchant_attributes(inputs.bookings, inputs.merchants)
    return enriched_bookings.select("booking_code", "merchant_id", "brand", "tags")


def unlinked_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking rows with a null customer or brand, whose buyers are always labelled unseen."""
    inputs = Inputs(spark, data_dir)
    return (
        with_merchant_attributes(inputs.bookings, inputs.merchants)
        .filter(F.isnull("customer_id") | F.isnull("brand"))
        .select(
            "booking_code",
            F.isnotnull("customer_id").alias("has_customer"),
            F.isnotnull("brand").alias("has_brand"),
        )
    )


def first_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking rows that match the first-orders table, with the number of matches."""
    inputs = Inputs(spark, data_dir)
    first_order_counts = inputs.first_orders.groupBy(*acquisition.FIRST_ORDER_KEYS).agg(
        F.count("*").alias("listings")
    )
    matches = lookup(
        inputs.bookings, first_order_counts, acquisition.FIRST_ORDER_KEYS, "inner"
    )
    return matches.select(
        *acquisition.FIRST_ORDER_KEYS, "booked_on", "city_id", "state", "listings"
    )


def outlet_tag_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's tag count (its fan-out in cuisine reports) and first raw tag."""
    return checked_merchants(spark, data_dir).select(
        "merchant_id",
        F.array_size(split_tags()).alias("pieces"),
        F.get(split_tags(), 0).alias("first_piece"),
    )


def outlet_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode merchants to one row per cuisine tag that their orders are attributed to."""
    return activity.explode_tags(checked_merchants(spark, data_dir)).drop(
        "brand", "tags"
    )


def tag_paddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cuisine tag with its trimmed value and occurrence count."""
    raw_tags = checked_merchants(spark, data_dir).select(
        F.explode(split_tags()).alias("piece")
    )
    return raw_tags.groupBy("piece", trim_tag("piece").alias("tag")).agg(
        F.count("*").alias("uses")
    )


# Filtering bookings to orders


def counted_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking rows that qualify as orders."""
    return checked_bookings(spark, data_dir).filter(HOME_CITY.admits())


def valued_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order columns, with the week and USD amounts appended."""
    return select_orders(checked_bookings(spark, data_dir), HOME_CITY)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer, city, week and USD value net of promotion cost."""
    return valued_orders(spark, data_dir).select(
        "booking_code",
        "customer_id",
        F.col("city_name").alias("city"),
        "week",
        (F.col("gmv_usd") - F.zeroifnull("promo_usd")).alias("net_usd"),
    )


def rolled_up_orders(
    spark: SparkSession, data_dir: str, *, weeks: Weeks = ROLLUP_WEEKS
) -> DataFrame:
    """Return the orders read by a rollup of `weeks`, including those of the following Monday."""
    in_range = F.col("booked_on").between(weeks.first, weeks.next_monday)
    return counted_bookings(spark, data_dir).filter(in_range)


def report_week_orders(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the orders placed in the report week."""
    return counted_bookings(spark, data_dir).filter(Weeks.only(week).hold("booked_on"))


def lookback_orders(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the orders placed in the report week's lookback window."""
    lookback = Weeks.before(week, DEFAULT_RULES.lookback_weeks)
    return counted_bookings(spark, data_dir).filter(lookback.hold("booked_on"))


# Control totals for reconciling scorecards


def weekly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per week, including duplicate rows."""
    return (
        valued_orders(spark, data_dir).groupBy("week").agg(F.count("*").alias("orders"))
    )


def weekly_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum GMV and promotion cost per week, converting each order to USD before aggregating."""
    return (
        valued_orders(spark, data_dir)
        .groupBy("week")
        .agg(*sum_columns("gmv_usd", "promo_usd"))
    )


def weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per week; summing the per-brand counts would overcount them."""
    customer_count = F.count_distinct("customer_id").alias("customers")
    return valued_orders(spark, data_dir).groupBy("week").agg(customer_count)


def weekly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking rows per week for each state in `BOOKING_STATES`, across all cities."""
    counts = [
        F.count_if(F.col("state") == s).alias(f"{s.lower()}_rows")
        for s in BOOKING_STATES
    ]
    return _aggregate_by_booking_week(spark, data_dir, counts)


def weekly_state_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross USD value per week for each state in `BOOKING_STATES`, across all cities."""
    usd_by_state = {
        s: F.when(F.col("state") == s, to_usd("gross_value")) for s in BOOKING_STATES
    }
    sums = [
        F.sum(value.otherwise(0)).alias(f"{s.lower()}_usd")
        for s, value in usd_by_state.items()
    ]
    return _aggregate_by_booking_week(spark, data_dir, sums)


def outlet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly orders by merchant and recorded city name instead of customer and brand."""
    return activity.aggregate_orders(
        valued_orders(spark, data_dir), ["merchant_id", "city_name", "week"]
    )


def outlet_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order date of each merchant."""
    date_bounds = (
        F.min("booked_on").alias("first_seen"),
        F.max("booked_on").alias("last_seen"),
    )
    return valued_orders(spark, data_dir).groupBy("merchant_id").agg(*date_bounds)


def week_settling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load date per booking week; reports run before that date are stale."""
    last_loaded_on = F.max("loaded_at").cast("date").alias("last_loaded_on")
    bookings = Inputs(spark, data_dir).loaded_bookings
    return bookings.groupBy(week_start_col("booked_on").alias("week")).agg(
        last_loaded_on
    )


def brand_history_totals(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Aggregate the report week's trailing customer history by brand."""
    return activity.reaggregate(
        details.trailing_history(spark, data_dir, week=week), ["brand"]
    )


def tag_list_scorecard(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Build the lifecycle scorecard per unexploded tag list, so each order is counted once."""
    inputs = Inputs(spark, data_dir)
    weeks = Weeks.only(week)
    orders = select_orders(
        inputs.bookings, HOME_CITY, weeks.extended(before=DEFAULT_RULES.lookback_weeks)
    )
    fact = activity.build_weekly_fact(orders, inputs.merchants)
    markers = acquisition.build_first_order_markers(
        inputs.bookings, inputs.first_orders, inputs.merchants, weeks, "tags"
    )
    return build_lifecycle_scorecard(fact, markers, weeks, "tags")


# Inputs to lifecycle and lapse labels


def pair_gaps(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the days from each customer-brand pair's last lookback order to the report week."""
    gap_days = F.datediff(F.lit(week), "last_seen").alias("gap_days")
    return details.trailing_history(spark, data_dir, week=week).select(
        *PAIR_KEYS, "last_seen", gap_days
    )


def labels_if_silent(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the lapse label each pair with history would get if inactive in the report week."""
    label = lapse_label(F.col("gap_days"), DEFAULT_RULES)
    return pair_gaps(spark, data_dir, week=week).withColumn("label", label)


def pairs_by_silent_weeks(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Count customer-brand pairs by brand and consecutive inactive weeks before the report week."""
    inactive_weeks = F.floor((F.col("gap_days") - 1) / 7).alias("silent_weeks")
    gaps = pair_gaps(spark, data_dir, week=week)
    return gaps.groupBy("brand", inactive_weeks).agg(F.count("*").alias("pairs"))


def pairs_by_frequency(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Count customer-brand pairs and sum their GMV by order count in the lookback window."""
    history = details.trailing_history(spark, data_dir, week=week)
    return history.groupBy("orders").agg(
        F.count("*").alias("pairs"), *sum_columns("gmv_usd")
    )


def week_buyers(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the pairs that ordered in the report week, with their measures and a week column."""
    pairs = activity.reaggregate(
        details.current_week(spark, data_dir, week=week), PAIR_KEYS
    )
    return pairs.select(*PAIR_KEYS, *MEASURES, F.lit(week).alias("week"))


def buyers_last_seen(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Join the week's buyers to their last order date at the brand in the lookback, if any."""
    gaps = pair_gaps(spark, data_dir, week=week)
    return week_buyers(spark, data_dir, week=week).join(gaps, list(PAIR_KEYS), "left")


def buyers_acquired(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Flag whether each of the week's buyers placed their first-ever order at the brand."""
    markers = details.first_order_markers(spark, data_dir, week=week).drop("week")
    buyers = week_buyers(spark, data_dir, week=week).join(
        markers, list(PAIR_KEYS), "left"
    )
    return buyers.select(*PAIR_KEYS, F.isnotnull("is_first").alias("is_new"))


def tag_first_order_flag(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the week's fact rows per cuisine, flagged if a first-ever order had that cuisine."""
    tag_activity = details.current_week_by_tag(spark, data_dir, week=week)
    markers = details.first_order_markers_by_tag(spark, data_dir, week=week)
    return acquisition.flag_first_orders(tag_activity, markers, "tag")


def missing_buyers(
    spark: SparkSession, data_dir: str, *, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the trailing history of customer-brand pairs with no order in the report week."""
    history = details.trailing_history(spark, data_dir, week=week)
    return history.join(
        week_buyers(spark, data_dir, week=week), list(PAIR_KEYS), "left_anti"
    )


def _aggregate_by_booking_week(
    spark: SparkSession, data_dir: str, totals: list[Column]
) -> DataFrame:
    bookings = checked_bookings(spark, data_dir)
    return bookings.groupBy(week_start_col("booked_on").alias("week")).agg(*totals)
