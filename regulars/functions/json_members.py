"""Strict JSON parsing that distinguishes missing fields from fields of the wrong type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_with_envelope(json_col: str, field_names: Sequence[str]) -> Column:
    """Parse `json_col` inside an envelope that ends with a checksum, for `extract_single_object`.

    Spark's parser ignores anything after the first JSON value. The checksum exposes such trailing
    content, because the parser only reaches it when there is none.
    """
    checksum = F.xxhash64(json_col).cast("string")
    envelope = F.concat(
        F.lit('{"content":'), json_col, F.lit(',"checksum":'), checksum, F.lit("}")
    )
    content_fields = ", ".join(f"{name}: variant" for name in field_names)
    schema = f"content struct<{content_fields}>, checksum bigint, corrupt string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_single_object(json_col: str, envelope_col: str) -> Column:
    """Return the parsed fields as a struct of variants, with null for missing fields.

    The result is null unless `json_col` contains exactly one JSON object.
    """
    parsed = F.col(envelope_col)
    is_valid = parsed["corrupt"].isNull() & (parsed["checksum"] == F.xxhash64(json_col))
    return F.when(is_valid, parsed["content"])


def is_present(value: Column) -> Column:
    """Return whether the field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Extract a JSON string, or return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract an integer literal that fits a bigint, or return null (e.g. for 1.0 or "1")."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, or return null for any other type."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_day(value: Column) -> Column:
    """Parse a valid yyyy-MM-dd date from the start of a JSON string, ignoring time and offset."""
    return F.regexp_extract(as_text(value), _ISO_DATE_PATTERN, 1).try_cast("date")
