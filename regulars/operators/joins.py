"""Skew-resistant many-to-one joins using broadcasting, key salting and Bloom filters."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.sources.files import estimate_size_bytes

# A key with more than this share of the rows is hot, so at most 500 keys are ever collected.
HOT_KEY_SHARE = 0.002
# Keys per 64-bit Bloom filter word, which gives a false positive rate of about 2%.
KEYS_PER_WORD = 6
# Caps the filter's broadcast size. More keys add false positives, but never false negatives.
MOST_WORDS = 1 << 21

# Lazily supplies the result of `build_hot_key_predicate`. Called only when a join needs salting.
HotKeyPredicate = Callable[[], Column]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scan: DataFrame | None = None,
    hot: HotKeyPredicate | None = None,
) -> DataFrame:
    """Join `rows` to a materialized lookup `table` with one or a few rows per join key.

    The table is broadcast if it is within the session's broadcast threshold. Otherwise both sides
    are shuffled and the hot keys are salted, which costs an extra pass to detect them. If `rows`
    comes from a join, pass its source as `scan` so that detection does not recompute that join.
    Pass `hot` to share one detection pass across several joins of the same rows.
    Filter `rows` first: Spark does not push later filters down past the salt column.
    """
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)

    is_hot_key = (
        hot() if hot else build_hot_key_predicate(rows if scan is None else scan, keys)
    )
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by input partition ID distributes even identical rows and is stable on task retry.
    salted_df = rows.withColumn(
        "salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
    replicated_df = table.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against the keys of `table`.

    Probes a null-safe Bloom filter without shuffling `rows`. Both inputs are read twice, so they
    should be materialized. If `rows` is small enough to broadcast, all rows are possible matches.
    """
    if _fits_broadcast(rows):
        return rows, rows.limit(0)
    flagged_df = with_bloom_filter_flag(rows, table, keys)
    may_match = F.col("may_match")
    return flagged_df.filter(may_match).select(rows.columns), flagged_df.filter(
        ~may_match
    ).select(rows.columns)


def with_bloom_filter_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the Bloom filter result as `may_match`, so callers can handle both cases in one pass."""
    if _fits_broadcast(rows):
        return rows.withColumn("may_match", F.lit(True))

    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    num_words = min(table.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    bit_positions = [
        F.shiftright("hashed", 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        for bit in bit_positions
    ]
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
    word_index = F.shiftrightunsigned("hashed", 6 * len(bit_positions)) % num_words

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("hashed", key_hash).withColumn("word", word_index)

    bloom_filter_df = (
        with_hash_columns(table).groupBy("word").agg(F.bit_or(mask).alias("taken"))
    )
    probed_df = with_hash_columns(rows).join(
        F.broadcast(bloom_filter_df), "word", "left"
    )
    may_match = F.zeroifnull("taken").bitwiseAND(mask) == mask
    return probed_df.select(*rows.columns, may_match.alias("may_match"))


def matching(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeyPredicate | None = None,
) -> DataFrame:
    """Left semi join materialized `rows` to `table`. Most unmatched rows skip the shuffle."""
    candidates_df, _ = _split_join_candidates(rows, table, keys)
    return lookup(
        candidates_df,
        table.select(*keys).distinct(),
        keys,
        "left_semi",
        scan=rows,
        hot=hot,
    )


def anti_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: HotKeyPredicate | None = None,
) -> DataFrame:
    """Left anti join materialized `rows` to `table`. Most unmatched rows skip the shuffle."""
    candidates_df, non_candidates_df = _split_join_candidates(rows, table, keys)
    unmatched_df = lookup(
        candidates_df,
        table.select(*keys).distinct(),
        keys,
        "left_anti",
        scan=rows,
        hot=hot,
    )
    return unmatched_df.unionByName(non_candidates_df)


def salted_stream_join(
    stream_df: DataFrame, table: DataFrame, key: str, num_salts: int = 32
) -> DataFrame:
    """Inner join a stream to a lookup table, broadcasting the table if it is small enough.

    Otherwise every key is salted, since a stream's hot keys cannot be known in advance.
    """
    if _fits_broadcast(table):
        return stream_df.join(F.broadcast(table), key)
    salted_df = stream_df.withColumn("salt", F.pmod(F.xxhash64("*"), F.lit(num_salts)))
    replicated_df = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `totals` that were just aggregated by `keys`.

    Adaptive query execution broadcasts the totals if they are small at runtime, and otherwise
    splits skewed partitions, but only if both sides come directly from a shuffle. Rebalancing the
    totals forces that shuffle; without it, the join would reuse the aggregation's partitioning.
    They are rebalanced on a hash of the key so that partitioning is deterministic on task retry.
    """
    if not _fits_broadcast(rows):
        rebalanced_df = totals.withColumn("scatter", F.xxhash64(*keys)).hint(
            "rebalance", "scatter"
        )
        totals = rebalanced_df.drop("scatter")
    return rows.join(totals, list(keys), how)


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every key, including null, with over HOT_KEY_SHARE of the rows.

    Detection is approximate and may include false positives.
    """
    # Cast so that equal keys hash the same in a table with other types, e.g. narrower integers.
    cast_exprs = [
        f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    ]
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    hot_hashes = (
        rows.selectExpr(f"{hash_expr} AS key")
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    return (
        F.expr(f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else F.lit(False)
    )


def _split_join_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` with a Bloom filter, unless the distinct keys of `table` can be broadcast."""
    if _fits_broadcast(table.select(*keys).distinct()):
        return rows, rows.limit(0)
    return split_by_bloom_filter(rows, table, keys)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold
