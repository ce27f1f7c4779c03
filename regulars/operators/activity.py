"""The weekly fact table: orders and spend per customer, brand, cuisine list and week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.tags import split_tags, trim_tag
from regulars.functions.weeks import Weeks
from regulars.operators.joins import split_by_bloom_filter
from regulars.operators.orders import (
    MEASURES,
    order_measure_aggs,
    sum_columns,
    with_merchant_attributes,
)
from regulars.operators.spreading import SkewProfile, spread, get_num_tasks
from regulars.settings import DEFAULT_RULES, Rules
from regulars.sources.scratch import materialize

FACT_KEYS = ("customer_id", "city_name", "brand", "tags", "week")


def aggregate_orders(
    orders: DataFrame, keys: Sequence[str], *more: Column
) -> DataFrame:
    """Aggregate order count, USD amounts and first/last date by `keys`, which must include `week`."""
    return (
        orders.groupBy(*keys)
        .agg(
            *order_measure_aggs(),
            F.min("booked_on").alias("first_seen"),
            F.max("booked_on").alias("last_seen"),
            *more,
        )
        .withColumn("partition_date", F.col("week"))
    )


def orders_to_fact_rows(orders: DataFrame) -> DataFrame:
    """Convert each order to its own fact row, saving a shuffle when rows are reaggregated next."""
    order_date = F.col("booked_on")
    return orders.withColumns(
        {
            "orders": F.lit(1),
            "first_seen": order_date,
            "last_seen": order_date,
            "partition_date": F.col("week"),
        }
    )


def build_weekly_fact(
    orders: DataFrame,
    merchants: DataFrame,
    scan: DataFrame | None = None,
    census: SkewProfile | None = None,
) -> DataFrame:
    """Build the weekly fact from `orders`. Guests and unknown outlets are kept, with null keys.

    Given `census`, a skew profile of the customers, the task count scales with the order count.
    """
    orders = with_merchant_attributes(orders, merchants, scan)
    if census is None:
        return aggregate_orders(orders, FACT_KEYS)
    fact = reaggregate_balanced(orders_to_fact_rows(orders), FACT_KEYS, census)
    return fact.withColumn("partition_date", F.col("week"))


def reaggregate(activity: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Roll up fact rows by `keys`, equivalent to aggregating the underlying orders directly."""
    return activity.groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns(*MEASURES),
        *more,
    )


def reaggregate_balanced(
    activity: DataFrame, keys: Sequence[str], census: SkewProfile
) -> DataFrame:
    """Run `reaggregate` on high-cardinality keys, scaling the task count with the row count.

    Map-side aggregation of such keys would fill memory and save little. Only hot keys, such as
    guests or a heavy buyer, are pre-aggregated, so that no single task has to read all their rows.
    """
    if census.crowded is not None:
        preaggregated = reaggregate(activity.filter(census.crowded), keys)
        activity = (
            activity.filter(~census.crowded)
            .select(preaggregated.columns)
            .unionByName(preaggregated)
        )
    return reaggregate(spread(activity, keys, census.size), keys)


def merge_facts(activity: DataFrame, *more: Column) -> DataFrame:
    """Reaggregate a union of weekly facts into a single weekly fact."""
    return reaggregate(activity, FACT_KEYS, *more).withColumn(
        "partition_date", F.col("week")
    )


def count_orders_per_load(orders: DataFrame) -> DataFrame:
    """Count orders, as `size`, per `load` and `week`. The date range bounds the result size."""
    grouped = orders.groupBy(_load_month("loaded_at").alias("load"), "week")
    return materialize(grouped.agg(F.count("*").alias("size")))


def build_facts_per_load(
    orders: DataFrame, merchants: DataFrame, order_counts: DataFrame
) -> DataFrame:
    """Build a weekly fact per calendar month of `loaded_at`, keyed by its first day as `load`.

    Rows are sorted by load, week and brand, so they can be stored compactly without a shuffle.
    `order_counts` is the result of `count_orders_per_load` for the same orders.
    """
    sort_columns = ["load", "week", "brand", "tags", "customer_id"]
    enriched_orders = with_merchant_attributes(orders, merchants).withColumn(
        "load", _load_month("loaded_at")
    )
    audit_aggs = F.max("loaded_at").alias("last_loaded_at"), _checksum().alias(
        "checksum"
    )
    facts = aggregate_orders(
        _repartition_evenly(enriched_orders, order_counts),
        [*FACT_KEYS, "load", "task"],
        *audit_aggs,
    )
    return (
        facts.drop("task")
        .withColumn("loads", F.lit(1))
        .sortWithinPartitions(*sort_columns)
    )


def find_changed_weeks(fact: DataFrame, merged_orders: DataFrame) -> DataFrame:
    """Find weeks of `merged_orders` that differ from the fact; `grown` flags a higher order count."""
    current_totals = merged_orders.groupBy("week").agg(
        F.count("*").alias("n"), _checksum().alias("sum")
    )
    stored_totals = fact.groupBy("week").agg(*sum_columns("orders", "checksum"))
    return (
        current_totals.join(stored_totals, "week", "left")
        .filter(
            ~(
                F.col("n").eqNullSafe(F.col("orders"))
                & (F.col("sum") == F.col("checksum"))
            )
        )
        .select("week", (F.col("n") > F.zeroifnull("orders")).alias("grown"))
    )


def merge_loads(facts: DataFrame, double_counted_loads: Column | int = 0) -> DataFrame:
    """Merge the facts of several loads into one."""
    return merge_facts(
        facts,
        (F.sum("loads") - double_counted_loads).alias("loads"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        *sum_columns("checksum"),
    )


def merge_load(stored_and_new: DataFrame) -> DataFrame:
    """Merge one load into a stored fact. More rows for its last load do not increment `loads`."""
    load_month = _load_month("last_loaded_at")
    is_same_load = (F.count("*") > 1) & (F.min(load_month) == F.max(load_month))
    return merge_loads(stored_and_new, is_same_load.cast("int"))


def merge_overlapping_load(stored_overlap: DataFrame, load: DataFrame) -> DataFrame:
    """Run `merge_load` on the stored rows a load may match. Its other rows skip the shuffle."""
    possible_matches, inserts = split_by_bloom_filter(load, stored_overlap, FACT_KEYS)
    merged = merge_load(stored_overlap.unionByName(possible_matches)).hint(
        "rebalance", "partition_date"
    )
    return inserts.unionByName(merged)


def filter_to_weeks(activity: DataFrame, weeks: Weeks) -> DataFrame:
    """Filter fact rows to `weeks`. On a stored fact, this prunes all other partitions."""
    return activity.filter(weeks.hold("partition_date"))


def explode_tags(rows: DataFrame) -> DataFrame:
    """Explode `tags` into one full row per tag, including empty and duplicate tags."""
    exploded = rows.select("*", F.posexplode(split_tags()).alias("tag_position", "tag"))
    return exploded.withColumns(
        {"tag_position": F.col("tag_position") + 1, "tag": trim_tag("tag")}
    )


def with_segment(rows: DataFrame, segment: str) -> DataFrame:
    """Return `rows` with the `segment` column: 'tag' is derived from `tags`, others must exist."""
    return explode_tags(rows) if segment == "tag" else rows


def compute_trailing_history(
    activity: DataFrame,
    week: date,
    segment: str = "brand",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recency, frequency and value by customer and segment in the lookback before `week`."""
    history = filter_to_weeks(activity, Weeks.before(week, rules.lookback_weeks))
    return reaggregate(with_segment(history, segment), ["customer_id", segment])


def _repartition_evenly(orders: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Repartition `orders` by a new `task` column into equal-sized ranges of loads and weeks.

    A week that spans several tasks is split by the hash of the fact key. Range partitioning would
    compute `orders`, joins included, a second time in order to sample it.
    """
    total_rows = sum(row.size for row in order_counts.collect())
    rows_per_task = total_rows // get_num_tasks(orders.sparkSession, total_rows) + 1
    start_offset = F.sum("size").over(Window.orderBy("load", "week")) - F.col("size")
    # Integer keys keep the broadcast small. Day -1 is no month's start, so it encodes a null load.
    join_keys = {
        "load_day": F.ifnull(F.unix_date("load"), F.lit(-1)),
        "week_day": F.unix_date("week"),
    }
    offsets = order_counts.withColumns(join_keys).select(
        *join_keys, start_offset.alias("before"), "size"
    )
    with_offsets = orders.withColumns(join_keys).join(
        F.broadcast(offsets), list(join_keys), "left"
    )
    position = F.zeroifnull(F.col("before") + F.pmod(F.xxhash64(*FACT_KEYS), "size"))
    with_task_ids = with_offsets.select(
        *orders.columns, (position / rows_per_task).cast("int").alias("task")
    )
    return with_task_ids.repartitionById(total_rows // rows_per_task + 1, "task")


def _checksum() -> Column:
    """Return an additive checksum that tracks which orders a fact includes, under any grouping."""
    return F.sum(
        F.hash("customer_id", "merchant_id", "booked_on", "gmv_usd", "loaded_at")
    )


def _load_month(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "month")
