"""Parse, validate and merge bookings that arrive as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions import json_members as members
from regulars.sources.schemas import AMOUNT, BOOKINGS, DATE, TEXT, LONG

ACCEPTED = "accepted"

_PARSERS_BY_TYPE = {
    TEXT: members.as_text,
    LONG: members.as_integer,
    AMOUNT: members.as_number,
    DATE: members.as_day,
}


def parse_messages(
    feed: DataFrame, fields: Sequence[str] = tuple(BOOKINGS.names)
) -> DataFrame:
    """Parse the booking `fields` from each message where possible, and add a validation `outcome`.

    The outcome is the first error among 'malformed', 'no_code', 'bad_date' and 'bad_number', or
    else 'accepted'. `fields` must include `booking_code`; omitted fields are not validated.
    """
    data_types = {name: BOOKINGS[name].dataType for name in fields}
    raw_values = {name: F.col("document")[name] for name in fields}
    outcome = F.when(F.isnull("document"), "malformed")
    outcome = outcome.when(F.coalesce("booking_code", F.lit("")) == "", "no_code")
    if "booked_on" in fields:
        outcome = outcome.when(F.isnull("booked_on"), "bad_date")
    for name in fields:
        if data_types[name] in (LONG, AMOUNT):
            outcome = outcome.when(
                F.isnull(name) & members.is_present(raw_values[name]), "bad_number"
            )
    return (
        feed.withColumn("envelope", members.parse_with_envelope("payload", fields))
        .withColumn("document", members.extract_single_object("payload", "envelope"))
        .withColumns(
            {
                name: _PARSERS_BY_TYPE[data_types[name]](raw_values[name])
                for name in fields
            }
        )
        .select(*feed.columns, outcome.otherwise(ACCEPTED).alias("outcome"), *fields)
    )


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def drop_accepted_payloads(messages: DataFrame) -> DataFrame:
    """Null out the payloads of accepted messages, keeping only those to be quarantined."""
    return messages.withColumn("payload", F.when(~is_accepted(), F.col("payload")))


def to_booking_records(messages: DataFrame) -> DataFrame:
    """Convert each accepted message to a booking record."""
    return messages.filter(is_accepted()).select(
        "booking_code",
        "message_id",
        "received_at",
        "state",
        F.lit(1).cast("bigint").alias("messages"),
        F.col("received_at").alias("first_received_at"),
    )


def merge_records(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge to one record per booking: its latest message, message count and first receipt time."""
    return (
        records.groupBy("booking_code")
        .agg(
            F.max(F.struct("received_at", "message_id", "state")).alias("last"),
            F.sum("messages").alias("messages"),
            F.min("first_received_at").alias("first_received_at"),
            *extra_aggs,
        )
        .select("*", "last.*")
        .drop("last")
    )
