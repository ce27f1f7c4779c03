"""Parse an outlet's cuisine tags, which are stored as one comma-separated string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","
TRIM_CHARS = " \t\r\n"


def split_tags(tags: Column | str = "tags") -> Column:
    """Split the string into raw tags, including empty and duplicate ones."""
    return F.split(tags, SEPARATOR)


def trim_tag(piece: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from a tag."""
    return F.btrim(piece, F.lit(TRIM_CHARS))


def distinct_tags(tags: Column | str = "tags") -> Column:
    """Return the distinct, non-empty trimmed tags, or null if the input is null."""
    return F.array_remove(F.array_distinct(F.transform(split_tags(tags), trim_tag)), "")
