"""Sinks that incrementally maintain weekly totals."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.functions.weeks import week_start_col
from regulars.operators import corrections
from regulars.operators.activity import merge_facts, build_weekly_fact
from regulars.operators.joins import HotKeyPredicate, build_hot_key_predicate
from regulars.operators.orders import (
    MEASURES,
    order_measure_aggs,
    select_orders,
    sum_columns,
    with_merchant_attributes,
)
from regulars.operators.sales import aggregate_trailing_tag_sales
from regulars.settings import Scope
from regulars.sources import schemas
from regulars.sources.scratch import materialize
from regulars.sources.stored import (
    Partitions,
    StoredTable,
    collect_partitions,
    resolve_num_buckets,
    open_weekly_table,
    with_bucket,
    with_week_partition,
)

_ORDER_COLUMNS = ("merchant_id", "booked_on", "week", "gmv_usd", "promo_usd")
_TOTALS_DDL = "orders bigint, gmv_usd double, promo_usd double"


class WeeklyActivitySink:
    """Maintain the weekly fact table from a stream of bookings."""

    def __init__(self, folder: str, merchants: DataFrame, scope: Scope):
        self.merchants, self.scope = merchants, scope
        self.fact = StoredTable(
            merchants.sparkSession, f"{folder}/fact", schemas.WEEKLY_ACTIVITY
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return select_orders(stream_df, self.scope).select(
            "customer_id", "city_name", *_ORDER_COLUMNS
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_df = materialize(build_weekly_fact(batch_df, self.merchants))
        self.fact.fold(fact_df, merge_facts, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.fact.read()


class TrailingTagSalesSink:
    """Maintain each cuisine's sales over a trailing window of whole weeks that slides weekly."""

    def __init__(
        self, folder: str, merchants: DataFrame, scope: Scope, window_weeks: int
    ):
        self.merchants = merchants
        self.scope = scope
        self.window_weeks = window_weeks
        columns_ddl = f"tag string, report_week date, {_TOTALS_DDL}"
        self.totals = open_weekly_table(
            merchants.sparkSession, f"{folder}/totals", columns_ddl
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return select_orders(stream_df, self.scope).select(*_ORDER_COLUMNS)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = aggregate_trailing_tag_sales(
            batch_df, self.merchants, self.window_weeks
        )
        sales_df = materialize(with_week_partition(sales_df, "report_week"))
        self.totals.fold(sales_df, self._add_up, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.totals.read().drop("partition_date")

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("tag", "report_week", "partition_date").agg(
            *sum_columns(*MEASURES)
        )


class CorrectedSalesSink:
    """Maintain weekly brand sales by applying a CDC stream to stored bookings.

    The initial order snapshot is written once, partitioned by week, along with an index from
    booking code to weeks that is bucketed by code. The state is the latest change per code.
    `overrides` has a tombstone for each changed code in every week it has appeared in, plus an
    order row in its current week if it still counts as an order.

    Each batch reads and recomputes only the weeks of its own booking codes. Subtracting the old
    amounts instead could never reverse a NaN or an infinity.
    """

    def __init__(
        self, folder: str, bookings: DataFrame, merchants: DataFrame, scope: Scope
    ):
        spark = bookings.sparkSession
        self.merchants, self.scope = merchants, scope
        order_ddl = "booking_code string, brand string, week date, gmv_usd double, promo_usd double"
        self.orders = open_weekly_table(
            spark, f"{folder}/starting_orders", order_ddl, codec="zstd"
        )
        self.overrides = open_weekly_table(spark, f"{folder}/overrides", order_ddl)
        brand_totals_ddl = f"brand string, week date, {_TOTALS_DDL}"
        self.totals = open_weekly_table(
            spark, f"{folder}/totals", brand_totals_ddl, codec="zstd"
        )
        index_schema = StructType.fromDDL("booking_code string, week date, bucket int")
        self.index = StoredTable(
            spark, f"{folder}/starting_weeks", index_schema, "bucket", codec="zstd"
        )
        self.buckets = resolve_num_buckets(
            bookings.select("booking_code"), self.index.path
        )
        self.orders.seed(lambda: self._orders(bookings))
        self.index.seed(
            lambda: self._bucketed(self.orders.read()).select(index_schema.names)
        )
        self.totals.seed(lambda: self._totals(self.orders.read()))
        # The initial snapshot is immutable, so hot keys only need to be detected once per run.
        self.hot_codes = cache(
            lambda: build_hot_key_predicate(self.index.read(), ["booking_code"])
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        latest_change = F.max_by(F.struct("*"), F.struct("changed_at", "change_id"))
        order_weeks = F.collect_set(
            F.when(self.scope.admits(), week_start_col("booked_on"))
        )
        return stream_df.groupBy("booking_code").agg(
            latest_change.alias("latest"), order_weeks.alias("weeks")
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        buckets = collect_partitions(self._bucketed(changes_df), "bucket")
        # A batch that needs only part of the index detects hot keys in just the rows it reads.
        hot_key_predicate = self.hot_codes if len(buckets) == self.buckets else None
        overrides_df = materialize(
            self._overrides(changes_df, buckets, hot_key_predicate)
        )
        affected_weeks = self.overrides.swap(
            overrides_df, ["booking_code"], f"batch-{batch_id}"
        )
        overrides_df = self.overrides.read(affected_weeks)
        unchanged_df = corrections.filter_unchanged(
            self.orders.read(affected_weeks), overrides_df, hot_key_predicate
        )
        self.totals.replace(
            self._totals(unchanged_df.unionByName(overrides_df.dropna(subset="week"))),
            affected_weeks,
        )

    def read(self) -> DataFrame:
        return self.totals.read().drop("partition_date")

    def _overrides(
        self,
        changes_df: DataFrame,
        buckets: Partitions,
        hot_key_predicate: HotKeyPredicate | None,
    ) -> DataFrame:
        index_df = self.index.read(buckets)
        snapshot_weeks_df = (
            corrections.filter_changed(index_df, changes_df, hot_key_predicate)
            .drop("bucket")
            .distinct()
        )
        change_weeks_df = changes_df.select(
            "booking_code", F.explode("weeks").alias("partition_date")
        )
        upserts_df = changes_df.select("latest.*").filter(
            F.col("change_kind") != corrections.DELETE
        )
        return (
            self._orders(upserts_df)
            .unionByName(
                change_weeks_df.union(snapshot_weeks_df), allowMissingColumns=True
            )
            .withColumn("was_in", F.array("partition_date"))
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return with_bucket(rows, "booking_code", self.buckets)

    def _orders(self, bookings: DataFrame) -> DataFrame:
        orders_df = with_merchant_attributes(
            select_orders(bookings, self.scope), self.merchants
        )
        projected_df = orders_df.select(
            "booking_code", "brand", "week", "gmv_usd", "promo_usd"
        )
        return with_week_partition(projected_df)

    @staticmethod
    def _totals(orders_df: DataFrame) -> DataFrame:
        return orders_df.groupBy("brand", "week", "partition_date").agg(
            *order_measure_aggs()
        )
