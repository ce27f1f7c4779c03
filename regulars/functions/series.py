"""Column expressions that generate a series of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from `first` to `last` inclusive, or none if `last < first`."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))
