"""Sinks that deduplicate JSON messages to one record per booking and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.functions.weeks import week_start_col
from regulars.operators import feed
from regulars.sources.scratch import materialize
from regulars.sources.stored import StoredTable, open_weekly_table, with_week_partition


class FeedUpsertSink:
    """Upsert the latest record for each booking, handling late and duplicate messages.

    Records are partitioned by the week of their first message. New bookings therefore land in
    recent partitions, and an old one is read and rewritten only when one of its bookings is resent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.records = open_weekly_table(
            spark,
            f"{folder}/records",
            "booking_code string, message_id bigint, received_at timestamp_ntz, state string,"
            " messages bigint, first_received_at timestamp_ntz",
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        records_df = feed.to_booking_records(
            feed.parse_messages(stream_df, ["booking_code", "state"])
        )
        received_weeks = F.collect_set(
            week_start_col(F.col("received_at").cast("date"))
        )
        return feed.merge_records(records_df, received_weeks.alias("was_in"))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(with_week_partition(batch_df, "first_received_at"))
        self.records.swap(records_df, ["booking_code"], f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.records.read().drop("partition_date")


class QuarantineSink:
    """Store invalid messages partitioned by batch ID, so a retry overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str):
        columns_ddl = "message_id bigint, received_at timestamp_ntz, payload string, outcome string"
        schema = StructType.fromDDL(f"{columns_ddl}, batch_id bigint")
        self.messages = StoredTable(spark, f"{folder}/quarantine", schema, "batch_id")

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        # The generator blocks predicate pushdown, which would repeat the JSON parsing many times.
        parsed_df = feed.parse_messages(stream_df, ["booking_code"])
        return parsed_df.select(F.inline(F.array(F.struct("*")))).filter(
            ~feed.is_accepted()
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.replace(
            batch_df.withColumn("batch_id", F.lit(batch_id)), [batch_id]
        )

    def read(self) -> DataFrame:
        return self.messages.read()
