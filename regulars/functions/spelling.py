"""Normalised keys for matching different spellings of the same name."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from regulars.functions.tags import TRIM_CHARS


def normalise_match_key(name: Column | str) -> Column:
    """Apply Unicode NFKC normalisation, convert to lower case, and collapse and trim whitespace."""

    # Spark has no Unicode normalisation. The UDF is nested so that executors need not import it.
    @F.pandas_udf("string")
    def normalise_text(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC").str.lower()

    return F.trim(F.regexp_replace(normalise_text(name), f"[{TRIM_CHARS}]+", " "))
