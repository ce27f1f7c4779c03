"""Backfill USD values for bookings that arrived without a valid exchange rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import is_finite, to_usd
from regulars.functions.series import explode_range
from regulars.operators.joins import lookup
from regulars.operators.ordering import get_latest_records


def build_daily_rates(fx_rates: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill rates to one row per currency and `booked_on` date, to allow an equi-join."""
    valid_rates = fx_rates.filter(is_finite("fx_per_usd") & (F.col("fx_per_usd") > 0))
    candidate_rates = valid_rates.withColumn(
        "age", explode_range(0, max_age_days)
    ).withColumn("booked_on", F.date_add("rate_date", "age"))
    latest_rates = get_latest_records(
        candidate_rates,
        ["currency", "booked_on"],
        ["rate_date", "published_at", "fx_per_usd"],
    )
    return latest_rates.select("currency", "booked_on", "rate_date", "fx_per_usd")


def fill_missing_fx_rates(
    bookings: DataFrame, cities: DataFrame, fx_rates: DataFrame, max_age_days: int
) -> DataFrame:
    """Return bookings with a null or zero rate, converted at the latest published rate, if any."""
    missing_rate = bookings.filter(
        F.col("fx_per_usd").isNull() | (F.col("fx_per_usd") == 0)
    )
    with_currency = lookup(
        missing_rate.drop("fx_per_usd"),
        cities.select("city_id", "currency"),
        ["city_id"],
    )
    return lookup(
        with_currency,
        build_daily_rates(fx_rates, max_age_days),
        ["currency", "booked_on"],
    ).select(
        "booking_code",
        "booked_on",
        "currency",
        "rate_date",
        "fx_per_usd",
        to_usd("gross_value").alias("gmv_usd"),
        to_usd("promo_value").alias("promo_usd"),
    )
