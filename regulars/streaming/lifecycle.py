"""Sinks that incrementally maintain lifecycle labels, first-order markers and churn alerts."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.weeks import week_start_col
from regulars.operators.acquisition import (
    FIRST_ORDER_KEYS,
    build_first_order_markers,
    build_markers,
)
from regulars.operators.joins import salted_stream_join
from regulars.operators.labels import BUYER_LABELS, label_order_weeks
from regulars.operators.orders import (
    PAIR_KEYS,
    join_brand,
    filter_known_customers,
    select_orders,
    with_merchant_attributes,
)
from regulars.operators.scorecards import build_label_scorecard
from regulars.operators.timelines import merge_intervals
from regulars.settings import Rules, Scope
from regulars.sources import files
from regulars.sources.scratch import materialize
from regulars.sources.stored import Partitions, open_weekly_table, with_week_partition


class BrandLifecycleSink:
    """Maintain weekly buyer counts by brand and label. A late booking relabels subsequent weeks."""

    def __init__(
        self,
        folder: str,
        merchants: DataFrame,
        first_orders: DataFrame,
        scope: Scope,
        rules: Rules,
    ):
        spark = merchants.sparkSession
        self.merchants = merchants
        self.first_orders = first_orders
        self.scope, self.rules = scope, rules
        counts_ddl = ", ".join(f"{label}_customers bigint" for label in BUYER_LABELS)
        self.counts = open_weekly_table(
            spark,
            f"{folder}/counts",
            f"brand string, week date, customers bigint, {counts_ddl}",
        )
        self.pair_weeks = open_weekly_table(
            spark,
            f"{folder}/pair_weeks",
            "customer_id bigint, brand string, week date, last_seen date, is_first int",
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_known_customers(stream_df).select(
            *FIRST_ORDER_KEYS, "merchant_id", "booked_on", "city_id", "state"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = join_brand(
            batch_df.filter(self.scope.admits()), self.merchants
        ).select(
            *PAIR_KEYS,
            week_start_col("booked_on").alias("week"),
            F.col("booked_on").alias("last_seen"),
        )
        # A marker can come from an out-of-scope booking, so it may arrive before a matching order.
        markers_df = build_first_order_markers(
            batch_df, self.first_orders, self.merchants
        ).dropna()
        updates_df = materialize(
            self._merge(orders_df.unionByName(markers_df, allowMissingColumns=True))
        )
        affected_weeks = self.pair_weeks.fold(
            updates_df, self._merge, f"batch-{batch_id}"
        )

        stored_weeks = self.pair_weeks.partitions()
        lookback_days = self.rules.lookback_days
        restated_weeks = _filter_weeks_by_offset(
            stored_weeks, affected_weeks, 0, lookback_days
        )
        history_df = self.pair_weeks.read(
            _filter_weeks_by_offset(stored_weeks, restated_weeks, -lookback_days, 0)
        )
        labelled_df = label_order_weeks(
            history_df.dropna(subset=["last_seen"]), self.rules
        )
        counts_df = build_label_scorecard(
            labelled_df, ["brand", "week"], BUYER_LABELS, measures=()
        )
        self.counts.replace(with_week_partition(counts_df), restated_weeks)

    def read(self) -> DataFrame:
        return self.counts.read().drop("partition_date")

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        merged_df = rows.groupBy(*PAIR_KEYS, "week").agg(
            F.max("last_seen").alias("last_seen"), F.max("is_first").alias("is_first")
        )
        return with_week_partition(merged_df)


class FirstOrderMarkersSink:
    """Build markers by matching the booking and first-order streams, either of which may lag.

    Lag is unbounded. For each customer and booking code, the state holds whether it appears in
    `first_orders`, along with the merchants and dates of its bookings.
    """

    def __init__(self, folder: str, merchants: DataFrame):
        spark = merchants.sparkSession
        self.merchants = merchants
        self.markers = open_weekly_table(
            spark,
            f"{folder}/markers",
            "customer_id bigint, brand string, week date, is_first int",
        )

    @staticmethod
    def unite(bookings: DataFrame, first_orders: DataFrame) -> DataFrame:
        """Union the two streams into this sink's input, so that they share a checkpoint."""
        bookings_df = bookings.select(*FIRST_ORDER_KEYS, "merchant_id", "booked_on")
        first_orders_df = first_orders.withColumn("is_listing", F.lit(True))
        return bookings_df.unionByName(first_orders_df, allowMissingColumns=True)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        booking_struct = F.when(
            F.col("booked_on").isNotNull(), F.struct("merchant_id", "booked_on")
        )
        return (
            stream_df.dropna(subset=FIRST_ORDER_KEYS)
            .groupBy(*FIRST_ORDER_KEYS)
            .agg(
                F.max("is_listing").alias("is_listed"),
                F.collect_set(booking_struct).alias("bookings"),
            )
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_df = materialize(
            batch_df.filter("is_listed").select("customer_id", F.inline("bookings"))
        )
        # A stateful batch's session ignores rebalance hints, so each task would write every week.
        markers_df = materialize(
            build_markers(
                with_merchant_attributes(matched_df, self.merchants), "brand"
            ),
            self.markers.spark,
        )
        self.markers.add_missing(with_week_partition(markers_df), [*PAIR_KEYS, "week"])

    def read(self) -> DataFrame:
        return self.markers.read().drop("partition_date")


class ChurnAlertsSink:
    """Alert whenever a customer-brand pair is inactive for more than `active_days` in event time.

    The state is each pair's distinct order dates, so it grows by at most one entry per day. These
    are merged into activity intervals (`spells`), and an alert marks the end of an interval. A late
    booking extends or merges intervals, retracting the alerts it invalidates. The event-time clock
    is the latest order date, capped at `run_date` so that one future-dated booking cannot trigger
    alerts for every customer.
    """

    def __init__(
        self,
        folder: str,
        merchants: DataFrame,
        scope: Scope,
        active_days: int,
        run_date: date,
    ):
        spark = merchants.sparkSession
        self.merchants, self.scope = merchants, scope
        self.active_days = active_days
        self.run_date = run_date
        pair_ddl = "customer_id bigint, brand string"
        self.spells = open_weekly_table(
            spark,
            f"{folder}/spells",
            f"{pair_ddl}, started_on date, ended_on date, returned_on date",
        )
        self.alerts = open_weekly_table(
            spark,
            f"{folder}/alerts",
            f"{pair_ddl}, last_seen date, churned_on date, returned_on date",
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        orders_df = filter_known_customers(select_orders(stream_df, self.scope))
        orders_df = orders_df.select("customer_id", "merchant_id", "booked_on")
        brands_df = self.merchants.select("merchant_id", "brand").dropna()
        order_dates = F.collect_set("booked_on").alias("days")
        return (
            salted_stream_join(orders_df, brands_df, "merchant_id")
            .groupBy(*PAIR_KEYS)
            .agg(order_dates)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = materialize(self._spells(batch_df))
        self.publish(self.spells.swap(intervals_df, PAIR_KEYS, f"batch-{batch_id}"))

    def publish(self, restated_weeks: Iterable[str] = ()) -> None:
        """Write alerts for `restated_weeks` and for weeks that became due as the clock advanced."""
        spark = self.alerts.spark
        clock_dir = f"{self.alerts.path}/_clock"
        if not (stored_weeks := self.spells.partitions()):
            return
        # Interval end dates only move forward, so the latest partition is never empty.
        latest_order_date = (
            self.spells.read([max(stored_weeks)]).agg(F.max("ended_on")).first()[0]
        )
        as_of = min(latest_order_date, self.run_date)
        previous_as_of = max(
            map(date.fromisoformat, files.list_directory(spark, clock_dir)),
            default=date.min,
        )
        if as_of < previous_as_of:
            raise ValueError(
                f"alerts were raised up to {previous_as_of}, after the run date {as_of}"
            )

        days_to_churn = self.active_days + 1
        due_range = range(
            previous_as_of.toordinal() - days_to_churn - 5,
            as_of.toordinal() - days_to_churn + 1,
        )
        due_weeks = {
            week
            for week in stored_weeks
            if as_of > previous_as_of and _week_to_ordinal(week) in due_range
        }
        if weeks := due_weeks.union(restated_weeks):
            intervals_df = self.spells.read(weeks).withColumnRenamed(
                "ended_on", "last_seen"
            )
            alerts_df = intervals_df.withColumn(
                "churned_on", F.date_add("last_seen", days_to_churn)
            )
            self.alerts.replace(alerts_df.filter(F.col("churned_on") <= as_of), weeks)
        if as_of > previous_as_of:
            files.write_metadata(spark, f"{clock_dir}/{as_of}", {})

    def read(self) -> DataFrame:
        return self.alerts.read().drop("partition_date")

    def _spells(self, pairs_df: DataFrame) -> DataFrame:
        order_dates_df = pairs_df.select(
            *PAIR_KEYS, F.explode("days").alias("started_on")
        )
        day_intervals_df = order_dates_df.withColumn("ended_on", F.col("started_on"))
        order_weeks = F.collect_set(week_start_col("ended_on")).alias("was_in")
        next_start = F.lead("started_on").over(
            Window.partitionBy(*PAIR_KEYS).orderBy("started_on")
        )
        intervals_df = merge_intervals(
            day_intervals_df, self.active_days, order_weeks
        ).withColumn("returned_on", next_start)
        return with_week_partition(intervals_df, "ended_on")


def _week_to_ordinal(week: str) -> int:
    return date.fromisoformat(week).toordinal()


def _filter_weeks_by_offset(
    weeks: Partitions, anchor_weeks: Partitions, min_days: int, max_days: int
) -> Partitions:
    """Return the `weeks` that start `min_days` to `max_days` (inclusive) after any anchor week."""
    ordinals = {
        _week_to_ordinal(anchor) + offset
        for anchor in anchor_weeks
        for offset in range(min_days, max_days + 1)
    }
    return {week for week in weeks if _week_to_ordinal(week) in ordinals}
