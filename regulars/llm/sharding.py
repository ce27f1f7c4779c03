"""Weighted rendezvous hashing of records to shards, using only built-in Spark functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.joins import lookup
from regulars.sources.scratch import materialize

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the index in `weights` of the shard with the highest rendezvous score for `key`.

    A shard's score depends only on the key and the shard's own index and weight. Keys are therefore
    distributed in proportion to the weights, adding a shard only moves keys to that shard, and
    setting a weight to 0 only moves that shard's keys. Keys are hashed as strings, so widening
    their type does not reassign them. Null is treated like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            f"weights must be finite, not negative and not all 0, got {weights}"
        )

    def score_shard(shard: int, weight: float) -> Column:
        hashed = F.xxhash64(key.cast("string"), F.lit(shard))
        uniform = (
            F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return F.struct(
            (F.log(uniform) / weight).alias("bid"), F.lit(shard).alias("shard")
        )

    scores = [
        score_shard(shard, weight) for shard, weight in enumerate(weights) if weight
    ]
    return F.array_max(F.array(*scores))["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    stripes: int = 1024,
    copy_limit: int = 100_000,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by row hash, giving each shard a pseudo-random but deterministic order. No
    task sorts a whole shard: each is split into `stripes` partitions, which are numbered separately
    and offset by their cumulative sizes.

    Rows with equal or null keys share a shard but get distinct slots. Their other columns spread
    them across stripes, and a row with more than `copy_limit` copies is salted by input partition
    to avoid skew. Empty input gives empty output.
    """
    hashable_cols = [
        f.name for f in rows.schema if "map<" not in f.dataType.simpleString()
    ]
    row_hash = F.xxhash64(*(F.col("row")[name] for name in hashable_cols))
    striped_df = (
        rows.select(F.struct("*").alias("row"))
        .withColumns(
            {"shard": rendezvous_shard(F.col("row")[key], weights), "draw": row_hash}
        )
        .withColumn("stripe", F.pmod("draw", F.lit(stripes)))
    )
    striped_df = _salt_hot_rows(striped_df, copy_limit)
    partition_cols = ["shard", "stripe", "copy_of", "lane"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(partition_cols)
    )
    first_slot = (running_count - F.col("count")).alias("first_slot")
    offsets_df = (
        striped_df.groupBy(partition_cols).count().select(*partition_cols, first_slot)
    )
    slot_window = Window.partitionBy(partition_cols).orderBy("draw", F.col("row")[key])
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return lookup(striped_df, materialize(offsets_df), partition_cols).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (F.col("first_slot") + F.row_number().over(slot_window) - 1).alias("slot"),
    )


def _salt_hot_rows(striped_df: DataFrame, copy_limit: int) -> DataFrame:
    """Add a `lane` salt: the input partition id for heavily duplicated rows, and -1 for the rest.

    A hot row's salted partitions share a `copy_of` value and are numbered consecutively, so slots
    do not depend on the number of input partitions.
    """
    hot_hashes = materialize(
        striped_df.groupBy("draw").count().filter(F.col("count") > copy_limit)
    )
    default_salt = {"copy_of": F.lit(0).cast("bigint"), "lane": F.lit(-1)}
    if hot_hashes.isEmpty():
        return striped_df.withColumns(default_salt)
    regular_df, hot_df = (
        lookup(striped_df, hot_hashes, ["draw"], how)
        for how in ("left_anti", "left_semi")
    )
    # Materialize the salts, since partitioning may differ between the counting and numbering passes.
    salted_df = hot_df.withColumns(
        {"copy_of": F.col("draw"), "lane": F.spark_partition_id()}
    )
    return regular_df.withColumns(default_salt).unionByName(materialize(salted_df))


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write Parquet to a new directory as `shard=S/part=P`, with one task per sorted slot range."""
    (
        sharded.withColumn("part", F.floor(F.col("slot") / rows_per_part))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )
