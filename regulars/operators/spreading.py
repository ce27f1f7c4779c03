"""Skew profiling and repartitioning based on a target row count per task.

Adaptive query execution sizes partitions by compressed shuffle bytes and never adds partitions to
an aggregation. This overloads tasks when rows compress well or fan out after the shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key and default value for the target number of rows aggregated per task.
ROWS_PER_TASK_CONF = "spark.regulars.rowsPerTask", "500000"
# Skew profiling hashes keys into this many buckets, which bounds the data collected to the driver.
NUM_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class SkewProfile:
    """A total row count and a predicate for rows with potentially skewed keys (None if no skew)."""

    size: int
    crowded: Column | None


def profile_key_skew(rows: DataFrame, key: str) -> SkewProfile:
    """Count `rows` and detect skewed hash buckets of `key` in a single pass.

    A bucket is skewed if its row count exceeds the mean by more than the rows-per-task target.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    row_count = sum(bucket_counts.values())
    skew_threshold = row_count / NUM_HASH_BUCKETS + int(
        rows.sparkSession.conf.get(*ROWS_PER_TASK_CONF)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    return SkewProfile(
        row_count, bucket.isin(skewed_buckets) if skewed_buckets else None
    )


def get_num_tasks(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed for `size` rows, with a minimum of one per core."""
    required_tasks = math.ceil(size / int(spark.conf.get(*ROWS_PER_TASK_CONF)))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by `keys`, sized for `size` rows. Grouping by `keys` then needs no shuffle."""
    return rows.repartition(get_num_tasks(rows.sparkSession, size), *keys)
