"""Input tables, validated against their declared schemas on read."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regulars.sources import schemas

CATALOG_PREFIX = "catalog:"


class Inputs:
    """Reads input tables from a directory (`<name>.parquet`) or a database (`catalog:<database>`).

    Amounts are read as doubles, unless they are decimals and `keep_decimals` is set.
    """

    def __init__(self, spark: SparkSession, location: str, keep_decimals: bool = False):
        self.spark = spark
        self.location = str(location)
        self.keep_decimals = keep_decimals

    def require(self, *table_names: str) -> None:
        """Validate the given tables eagerly, so a job fails before it writes any output."""
        for table_name in table_names:
            getattr(self, table_name)

    @cached_property
    def bookings(self) -> DataFrame:
        return self.read("bookings", schemas.BOOKINGS)

    @cached_property
    def loaded_bookings(self) -> DataFrame:
        """Bookings with `loaded_at`, required only by jobs that handle late or duplicate loads."""
        return self.read("bookings", schemas.LOADED_BOOKINGS)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.read("merchants", schemas.MERCHANTS)

    @cached_property
    def first_orders(self) -> DataFrame:
        return self.read("first_orders", schemas.FIRST_ORDERS)

    @cached_property
    def booking_changes(self) -> DataFrame:
        return self.read("booking_changes", schemas.BOOKING_CHANGES)

    @cached_property
    def merchant_edits(self) -> DataFrame:
        return self.read("merchant_edits", schemas.MERCHANT_EDITS)

    @cached_property
    def booking_feed(self) -> DataFrame:
        return self.read("booking_feed", schemas.BOOKING_FEED)

    @cached_property
    def cities(self) -> DataFrame:
        return self.read("cities", schemas.CITIES)

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.read("fx_rates", schemas.FX_RATES)

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        if self.location.startswith(CATALOG_PREFIX):
            raise ValueError(
                f"{self.location} is a database, but this job needs a folder"
            )
        return f"{self.location}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table and enforce `schema`, keeping only the declared columns."""
        if self.location.startswith(CATALOG_PREFIX):
            df = self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        else:
            df = self.spark.read.parquet(self.path(name))
        return schemas.enforce_schema(df, schema, name, self.keep_decimals)
