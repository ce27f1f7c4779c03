"""Identify customers' first orders on the platform and the outlets that acquired them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.weeks import Weeks, week_start_col
from regulars.operators.activity import with_segment
from regulars.operators.joins import matching
from regulars.operators.orders import filter_known_customers, with_merchant_attributes

FIRST_ORDER_KEYS = ("customer_id", "booking_code")


def get_first_order_bookings(
    bookings: DataFrame, first_orders: DataFrame, weeks: Weeks | None = None
) -> DataFrame:
    """Return the dated bookings that match `first_orders` on customer and booking code.

    City and state are ignored: a cancelled booking in another city still counts as the first order.
    """
    dated_bookings = bookings.filter(
        weeks.hold("booked_on") if weeks else F.col("booked_on").isNotNull()
    )
    return matching(
        filter_known_customers(dated_bookings),
        first_orders.select(*FIRST_ORDER_KEYS).dropna(),
        FIRST_ORDER_KEYS,
    )


def get_first_orders_with_outlets(
    bookings: DataFrame,
    first_orders: DataFrame,
    merchants: DataFrame,
    weeks: Weeks | None = None,
) -> DataFrame:
    """Return the first-order bookings with their outlet's `brand` and `tags`."""
    scan = bookings.filter(weeks.hold("booked_on")) if weeks else bookings
    return with_merchant_attributes(
        get_first_order_bookings(bookings, first_orders, weeks), merchants, scan
    )


def build_markers(first_bookings: DataFrame, segment: str) -> DataFrame:
    """Build one marker per distinct customer, segment and week in `first_bookings`."""
    return (
        with_segment(first_bookings, segment)
        .select("customer_id", segment, week_start_col("booked_on").alias("week"))
        .distinct()
        .withColumn("is_first", F.lit(1))
    )


def build_first_order_markers(
    bookings: DataFrame,
    first_orders: DataFrame,
    merchants: DataFrame,
    weeks: Weeks | None = None,
    segment: str = "brand",
) -> DataFrame:
    """Build markers for the brand, or every tag, of each first order placed in `weeks`."""
    return build_markers(
        get_first_orders_with_outlets(bookings, first_orders, merchants, weeks), segment
    )


def with_markers(rows: DataFrame, markers: DataFrame, segment: str) -> DataFrame:
    """Add `is_first`, null if no marker matches. Markers are unique, so the join cannot fan out."""
    return rows.join(markers, ["customer_id", segment, "week"], "left")


def flag_first_orders(
    activity: DataFrame, markers: DataFrame, segment: str = "brand"
) -> DataFrame:
    """Add `first_order_flag`, set on fact rows that match a first order's segment and week."""
    flag = F.when(F.col("is_first").isNotNull(), "first order").alias(
        "first_order_flag"
    )
    return with_markers(activity, markers, segment).select(*activity.columns, flag)


def get_first_and_last_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's earliest and latest order, breaking same-day ties by booking code."""
    sort_key = F.struct("booked_on", "booking_code")
    return (
        filter_known_customers(orders)
        .groupBy("customer_id")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .select(
            "customer_id",
            "first.booking_code",
            F.col("first.booked_on").alias("first_booked_on"),
            F.col("last.booking_code").alias("last_booking_code"),
            F.col("last.booked_on").alias("last_booked_on"),
        )
    )


def deduplicate_first_orders(first_orders: DataFrame) -> DataFrame:
    """Return one row per customer with their smallest booking code, or null if they have none."""
    return first_orders.groupBy("customer_id").agg(
        F.min("booking_code").alias("booking_code")
    )


def coalesce_first_orders(supplied: DataFrame, derived: DataFrame) -> DataFrame:
    """Return the customers of both inputs, preferring the supplied code over the derived one."""
    fallback = derived.select(
        "customer_id", F.col("booking_code").alias("derived_code")
    )
    booking_code = F.coalesce("booking_code", "derived_code").alias("booking_code")
    return supplied.join(fallback, "customer_id", "full").select(
        "customer_id", booking_code
    )


def get_first_order_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `incoming` rows that add a customer to `stored` or fill in a null booking code."""
    stored_flags = stored.select(
        "customer_id", F.col("booking_code").isNotNull().alias("has_code")
    )
    fills_missing_code = ~F.col("has_code") & F.col("booking_code").isNotNull()
    joined = incoming.join(stored_flags, "customer_id", "left")
    return joined.filter(F.col("has_code").isNull() | fills_missing_code).select(
        *FIRST_ORDER_KEYS
    )


def with_upsert_outcome(merged: DataFrame, supplied: DataFrame) -> DataFrame:
    """Add the `outcome` for each customer's code: 'kept', 'inserted', 'filled' or still 'empty'."""
    supplied_flags = supplied.select(
        "customer_id", F.col("booking_code").isNotNull().alias("had_code")
    )
    outcome = (
        F.when(F.col("had_code"), "kept")
        .when(F.col("had_code").isNull(), "inserted")
        .when(F.col("booking_code").isNotNull(), "filled")
        .otherwise("empty")
    )
    joined = merged.join(supplied_flags, "customer_id", "left")
    return joined.select(*FIRST_ORDER_KEYS, outcome.alias("outcome"))
