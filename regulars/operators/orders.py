"""Build orders from raw bookings: filter by scope, add week and USD amounts, and join merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import to_usd
from regulars.functions.tags import distinct_tags
from regulars.functions.weeks import Weeks, week_start_col
from regulars.operators.joins import lookup
from regulars.settings import ALL_CITIES, Scope

MEASURES = ("orders", "gmv_usd", "promo_usd")
PAIR_KEYS = ("customer_id", "brand")


def select_orders(
    bookings: DataFrame, scope: Scope = ALL_CITIES, weeks: Weeks | None = None
) -> DataFrame:
    """Return in-scope bookings with `week`, `gmv_usd` and `promo_usd`. Duplicates are kept."""
    orders = bookings.filter(scope.admits())
    if weeks:
        orders = orders.filter(weeks.hold("booked_on"))
    return orders.withColumns(
        {
            "week": week_start_col("booked_on"),
            "gmv_usd": to_usd("gross_value"),
            "promo_usd": to_usd("promo_value"),
        }
    )


def order_measure_aggs() -> list[Column]:
    """Return aggregate expressions for order count, GMV and promo spend."""
    return [
        F.count("*").alias("orders"),
        F.sum("gmv_usd").alias("gmv_usd"),
        F.sum("promo_usd").alias("promo_usd"),
    ]


def sum_columns(*measures: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def filter_known_customers(rows: DataFrame) -> DataFrame:
    """Drop guest rows, which have a null `customer_id`."""
    return rows.filter(F.col("customer_id").isNotNull())


def with_merchant_attributes(
    rows: DataFrame, merchants: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Add the merchant's `brand` and `tags`, null for unknown merchants. See `lookup` for `scan`."""
    attributes_df = merchants.select("merchant_id", "brand", "tags")
    return lookup(rows, attributes_df, ["merchant_id"], scan=scan)


def join_brand(
    rows: DataFrame, merchants: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Add the merchant's `brand`, dropping rows whose merchant is unknown or has no brand."""
    brands_df = merchants.filter(F.col("brand").isNotNull()).select(
        "merchant_id", "brand"
    )
    return lookup(rows, brands_df, ["merchant_id"], "inner", scan)


def select_pair_orders(
    bookings: DataFrame,
    merchants: DataFrame,
    scope: Scope = ALL_CITIES,
    weeks: Weeks | None = None,
) -> DataFrame:
    """Return orders with a non-null customer and brand."""
    return join_brand(
        filter_known_customers(select_orders(bookings, scope, weeks)), merchants
    )


def with_cuisines(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant's `brand` and its distinct, non-empty tags as the array `cuisines`."""
    cuisines_df = merchants.select(
        "merchant_id", "brand", distinct_tags().alias("cuisines")
    )
    return lookup(rows, cuisines_df, ["merchant_id"])


def explode_cuisines(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct merchant `tag`, and add the merchant's `brand`."""
    return (
        with_cuisines(rows, merchants)
        .withColumn("tag", F.explode("cuisines"))
        .drop("cuisines")
    )
