"""Table schemas and schema validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
AMOUNT = DoubleType()
# Type of USD totals aggregated from decimal amounts and rates.
DECIMAL_AMOUNT = DecimalType(38, 12)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# For each declared type, the source types that can be cast to it without changing their meaning.
_COMPATIBLE_TYPES = {
    TEXT: (StringType,),
    LONG: (IntegralType,),
    AMOUNT: (NumericType,),
    DATE: (DateType, TimestampNTZType, TimestampType, StringType),
    TIMESTAMP_NTZ: (TimestampNTZType, TimestampType),
}


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


BOOKINGS = StructType(
    _build_fields(
        booking_code=TEXT,
        customer_id=LONG,
        merchant_id=LONG,
        booked_on=DATE,
        city_id=LONG,
        city_name=TEXT,
        state=TEXT,
        gross_value=AMOUNT,
        promo_value=AMOUNT,
        fx_per_usd=AMOUNT,
    )
)
LOADED_BOOKINGS = StructType(BOOKINGS.fields + _build_fields(loaded_at=TIMESTAMP_NTZ))
BOOKING_CHANGES = StructType(
    _build_fields(change_id=LONG, change_kind=TEXT, changed_at=TIMESTAMP_NTZ)
    + BOOKINGS.fields
)
BOOKING_FEED = StructType(
    _build_fields(message_id=LONG, received_at=TIMESTAMP_NTZ, payload=TEXT)
)
MERCHANTS = StructType(_build_fields(merchant_id=LONG, brand=TEXT, tags=TEXT))
MERCHANT_EDITS = StructType(
    _build_fields(
        edit_id=LONG, merchant_id=LONG, effective_on=DATE, brand=TEXT, tags=TEXT
    )
)
FIRST_ORDERS = StructType(_build_fields(customer_id=LONG, booking_code=TEXT))
CITIES = StructType(
    _build_fields(city_id=LONG, city_name=TEXT, country=TEXT, currency=TEXT)
)
FX_RATES = StructType(
    _build_fields(
        currency=TEXT, rate_date=DATE, fx_per_usd=AMOUNT, published_at=TIMESTAMP_NTZ
    )
)
WEEKLY_ACTIVITY = StructType(
    _build_fields(
        customer_id=LONG,
        city_name=TEXT,
        brand=TEXT,
        tags=TEXT,
        week=DATE,
        orders=LONG,
        gmv_usd=AMOUNT,
        promo_usd=AMOUNT,
        first_seen=DATE,
        last_seen=DATE,
        partition_date=DATE,
    )
)
LOADED_ACTIVITY = StructType(
    WEEKLY_ACTIVITY.fields
    + _build_fields(loads=LONG, last_loaded_at=TIMESTAMP_NTZ, checksum=LONG)
)


def build_scorecard_schema(segment: str, labels: Sequence[str]) -> StructType:
    """Build a scorecard schema with customer, order, GMV and promo cost columns for each label."""
    measures = {
        "customers": LONG,
        "orders": LONG,
        "gmv_usd": AMOUNT,
        "promo_usd": AMOUNT,
    }
    measure_columns = {
        f"{label}_{name}": data_type
        for name, data_type in measures.items()
        for label in labels
    }
    return StructType(
        _build_fields(
            **{segment: TEXT},
            week=DATE,
            customers=LONG,
            **measure_columns,
            partition_date=DATE,
        )
    )


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def with_amount_type(schema: StructType, amount_type: DataType) -> StructType:
    """Return a copy of `schema` with its amount columns changed to `amount_type`."""
    column_types = {
        field.name: amount_type if field.dataType == AMOUNT else field.dataType
        for field in schema
    }
    return StructType(_build_fields(**column_types))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema` and cast them to their declared types."""
    cast_exprs = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return rows.selectExpr(*cast_exprs)


def enforce_schema(
    rows: DataFrame, schema: StructType, table_name: str, keep_decimals: bool = False
) -> DataFrame:
    """Validate `rows` and cast it to `schema`. Raises one SchemaError listing every mismatch."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} ({expected_type}) is missing")
        elif not isinstance(
            actual_types[field.name], _COMPATIBLE_TYPES[field.dataType]
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    target_types = {field.name: field.dataType for field in schema}
    if keep_decimals:
        target_types |= {
            name: actual_types[name]
            for name in target_types
            if isinstance(actual_types[name], DecimalType)
        }
    return cast_to_schema(rows, StructType(_build_fields(**target_types)))
