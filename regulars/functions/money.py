"""Column expressions for amounts in US dollars."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CENTS = 1e15


def to_usd(amount_col: str) -> Column:
    """Convert a local amount to USD at `fx_per_usd`; null if either is null or the rate is zero."""
    return F.try_divide(amount_col, "fx_per_usd")


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def to_cents(usd_col: str) -> Column:
    """Round dollars to integer cents, so that sums are exact and can be ranked reliably.

    Null, NaN and out-of-range amounts become 0.
    """
    scaled = F.col(usd_col) * 100 + 0.5
    in_range = (scaled >= -MAX_CENTS) & (scaled < MAX_CENTS + 1)
    return F.when(in_range, F.floor(scaled)).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
