"""Skew-resistant deduplication, lag, prefix sum and rank for groups too large for one task.

A standard window function sends a whole group to one task. Here large groups are range-partitioned
(the partition ID is the `slice` column), the window is evaluated within each partition, and one
summary row per partition carries the result across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regulars.operators.joins import build_hot_key_predicate
from regulars.sources.scratch import materialize


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order`. Nulls sort first."""
    value_cols = [column for column in rows.columns if column not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("row"))
        .select(*keys, "row.*")
        .select(rows.columns)
    )


def with_previous(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return each non-null key's distinct `order` values, with the prior one as struct `previous`.

    `rows` is read three times, so materialize it first if it comes from a join.
    """
    rows = rows.select(key, *order)
    sort_key = F.struct(*order)
    is_hot_key = build_hot_key_predicate(rows, [key])
    hot_df = _range_partition(rows.filter(is_hot_key).distinct(), [key, *order])
    carryover_df = (
        hot_df.groupBy(key, "slice")
        .agg(F.max(sort_key).alias("last"))
        .select(
            key,
            "slice",
            F.lag("last").over(_cross_partition_window(key)).alias("carried"),
        )
        .filter(F.col("carried").isNotNull())
    )
    return (
        rows.filter(~is_hot_key)
        .withColumn("slice", F.lit(0))
        .unionByName(hot_df)
        .withColumn(
            "within",
            F.lag(sort_key).over(Window.partitionBy(key, "slice").orderBy(*order)),
        )
        .filter(~sort_key.eqNullSafe(F.col("within")))
        .transform(_join_partition_carryover, carryover_df, key)
        .select(key, *order, F.coalesce("within", "carried").alias("previous"))
    )


def with_prefix_sum(
    rows: DataFrame, key: str, order: Sequence[str], weight: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `weight` per key. `order` must have no ties."""
    partitioned_df = _range_partition(rows, [key, *order])
    preceding_frame = (Window.unboundedPreceding, -1)
    carryover_df = (
        partitioned_df.groupBy(key, "slice")
        .agg(F.sum(weight).alias("carried"))
        .withColumn(
            "carried",
            F.sum("carried").over(
                _cross_partition_window(key).rowsBetween(*preceding_frame)
            ),
        )
        .filter(F.col("carried").isNotNull())
    )
    partition_window = (
        Window.partitionBy(key, "slice").orderBy(*order).rowsBetween(*preceding_frame)
    )
    return (
        partitioned_df.withColumn("within", F.sum(weight).over(partition_window))
        .transform(_join_partition_carryover, carryover_df, key)
        .select(
            *rows.columns,
            (F.zeroifnull("within") + F.zeroifnull("carried")).alias("before")
        )
    )


def with_global_rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `rank`, each row's 1-based position among all rows. `order` must have no ties."""
    prefix_sum_df = with_prefix_sum(
        rows.withColumn("one", F.lit(1)), "one", order, weight="one"
    )
    return prefix_sum_df.select(*rows.columns, (F.col("before") + 1).alias("rank"))


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` and add the partition ID as `slice`.

    The boundaries depend on sampling, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def _cross_partition_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("slice")


def _join_partition_carryover(
    rows: DataFrame, carried: DataFrame, key: str
) -> DataFrame:
    """Broadcast join the values carried over from earlier partitions.

    Only one key can span each boundary, so `carried` has at most one row per shuffle partition.
    """
    return rows.join(F.broadcast(carried), [key, "slice"], "left")
