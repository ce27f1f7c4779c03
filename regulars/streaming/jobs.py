"""Entry points for the streaming jobs.

Each job processes the data that arrived since its last run with the same `out_dir`, then returns
its stored result. The result is independent of batch boundaries, arrival order and restarts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regulars.settings import ALL_CITIES, HOME_CITY, DEFAULT_RULES, SEASON, Rules, Scope
from regulars.sources import schemas
from regulars.sources.inputs import Inputs
from regulars.sources.progress import pin_settings
from regulars.sources.stored import resolve_output_dir
from regulars.sources.streams import open_stream
from regulars.streaming.feed import FeedUpsertSink, QuarantineSink
from regulars.streaming.lifecycle import (
    BrandLifecycleSink,
    ChurnAlertsSink,
    FirstOrderMarkersSink,
)
from regulars.streaming.runner import Sink, drain
from regulars.streaming.sales import (
    CorrectedSalesSink,
    TrailingTagSalesSink,
    WeeklyActivitySink,
)

DEFAULT_NUM_BATCHES = 3
# Session config key and default value for the maximum input bytes per micro-batch.
BATCH_BYTES_CONF = "spark.regulars.streaming.maxBytesPerTrigger", str(64 << 30)


class _JobContext:
    """A job's inputs and its output directory, which holds both its tables and its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        name: str,
        *settings: object,
    ):
        self.inputs = Inputs(spark, data_dir)
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{name}"
        pin_settings(spark, self.folder, *settings)

    def stream(self, table_name: str, schema: StructType, batches: int) -> DataFrame:
        max_batch_bytes = int(self.inputs.spark.conf.get(*BATCH_BYTES_CONF))
        return open_stream(
            self.inputs, table_name, schema, self.folder, batches, max_batch_bytes
        )

    def bookings(self, batches: int) -> DataFrame:
        return self.stream("bookings", schemas.BOOKINGS, batches)

    def drain(self, stream_df: DataFrame, sink: Sink) -> DataFrame:
        return drain(stream_df, sink, f"{self.folder}/checkpoint")


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = HOME_CITY,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the weekly fact table from bookings, including late arrivals."""
    ctx = _JobContext(spark, data_dir, out_dir, "stream_weekly_activity", scope)
    return ctx.drain(
        ctx.bookings(batches),
        WeeklyActivitySink(ctx.folder, ctx.inputs.merchants, scope),
    )


def stream_brand_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = HOME_CITY,
    rules: Rules = DEFAULT_RULES,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain weekly lifecycle counts per brand, recomputing labels when bookings arrive late."""
    ctx = _JobContext(spark, data_dir, out_dir, "stream_brand_lifecycle", scope, rules)
    sink = BrandLifecycleSink(
        ctx.folder, ctx.inputs.merchants, ctx.inputs.first_orders, scope, rules
    )
    return ctx.drain(ctx.bookings(batches), sink)


def stream_feed_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the latest record per booking from duplicate and out-of-order JSON messages."""
    ctx = _JobContext(spark, data_dir, out_dir, "stream_feed_dedup")
    messages_df = ctx.stream("booking_feed", schemas.BOOKING_FEED, batches)
    drain(
        messages_df,
        QuarantineSink(spark, ctx.folder),
        f"{ctx.folder}/quarantine_checkpoint",
    )
    return ctx.drain(messages_df, FeedUpsertSink(spark, ctx.folder))


def stream_first_order_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Mark first-ever orders once both the booking and its `first_orders` record have arrived."""
    ctx = _JobContext(spark, data_dir, out_dir, "stream_first_order_markers")
    sink = FirstOrderMarkersSink(ctx.folder, ctx.inputs.merchants)
    first_orders_df = ctx.stream("first_orders", schemas.FIRST_ORDERS, batches)
    return ctx.drain(sink.unite(ctx.bookings(batches), first_orders_df), sink)


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = SEASON.last_day,
    scope: Scope = HOME_CITY,
    active_days: int = DEFAULT_RULES.active_days,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Alert when a customer becomes inactive at a brand; retract alerts invalidated by late data."""
    ctx = _JobContext(
        spark, data_dir, out_dir, "stream_churn_alerts", scope, active_days
    )
    sink = ChurnAlertsSink(
        ctx.folder, ctx.inputs.merchants, scope, active_days, run_date
    )
    ctx.drain(ctx.bookings(batches), sink)
    # A later run date can advance the event-time clock even without new data.
    sink.publish()
    return sink.read()


def stream_corrected_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = ALL_CITIES,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain weekly brand sales as CDC events move, update and delete bookings."""
    ctx = _JobContext(spark, data_dir, out_dir, "stream_corrected_sales", scope)
    changes_df = ctx.stream("booking_changes", schemas.BOOKING_CHANGES, batches)
    sink = CorrectedSalesSink(
        ctx.folder, ctx.inputs.bookings, ctx.inputs.merchants, scope
    )
    return ctx.drain(changes_df, sink)


def stream_trailing_tag_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope: Scope = ALL_CITIES,
    window_weeks: int = DEFAULT_RULES.lookback_weeks,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain each cuisine's orders, sales and promotion cost over a window that slides weekly."""
    ctx = _JobContext(
        spark, data_dir, out_dir, "stream_trailing_tag_sales", scope, window_weeks
    )
    sink = TrailingTagSalesSink(ctx.folder, ctx.inputs.merchants, scope, window_weeks)
    return ctx.drain(ctx.bookings(batches), sink)
