"""Customer overlap analysis: brand similarity, competitor groups and cuisine affinity."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.series import explode_range
from regulars.operators.graphs import connected_components
from regulars.operators.joins import join_totals, lookup
from regulars.operators.ordering import with_prefix_sum
from regulars.operators.orders import PAIR_KEYS
from regulars.sources.scratch import materialize

# Customers with more brands than this are "broad", the rest "narrow". Affects performance only.
MOST_NARROW_BRANDS = 24
# Block size for splitting one customer's brand self-join across tasks.
BRANDS_PER_BLOCK = 256
# Brands whose customer counts are within about this factor share a size band.
BAND_RATIO = 1.25


@dataclass(frozen=True)
class _MatchThresholds:
    """Minimum Jaccard similarity and shared customer count for a match, held as exact numbers."""

    similarity: Fraction
    shared: int

    def holds(
        self, shared_count: Column, partner_size_col: str = "other_size"
    ) -> Column:
        return (F.col(partner_size_col) <= self.largest_partner(shared_count)) & (
            shared_count >= self.shared
        )

    def largest_partner(self, shared_count: Column) -> Column:
        """Return the largest partner size that meets the similarity threshold at `shared_count`."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return F.floor(shared_count * (numerator + denominator) / numerator) - F.col(
            "size"
        )


def find_similar_brands(
    orders: DataFrame,
    min_similarity: float,
    min_shared: int = 1,
    min_customers: int = 1,
) -> DataFrame:
    """Return all brand pairs whose customer sets have exact Jaccard similarity >= `min_similarity`.

    Narrow customers have few brands and are counted with a self-join. A broad customer, such as an
    office account, would pair every brand, so it only generates pairs that could match through it
    and even broader customers (positional prefix filtering, Xiao et al. 2008). Broad customers are
    then counted only for candidate pairs that could still reach the threshold.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    match = _MatchThresholds(
        Fraction(min_similarity).limit_denominator(10**6), min_shared
    )
    brands_df, memberships_df = _build_brand_memberships(
        orders, max(min_customers, min_shared)
    )
    is_broad = F.col("breadth") > MOST_NARROW_BRANDS
    broad_df = _with_breadth_rank(memberships_df.filter(is_broad))
    narrow_df = memberships_df.filter(~is_broad & (F.col("breadth") > 1))

    brand_pairs_df = _meetings(narrow_df, narrow_df, ["customer_id"]).withColumn(
        "seen", F.lit(1)
    )
    brand_pairs_df = brand_pairs_df.union(
        _find_broad_candidate_pairs(broad_df, match).withColumn("seen", F.lit(0))
    )
    candidates_df = materialize(
        brand_pairs_df.filter(match.holds(F.col("size")))
        .groupBy(*brand_pairs_df.drop("seen").columns)
        .agg(F.sum("seen").alias("seen"))
        .filter(match.holds(F.col("seen") + F.least("broad", "other_broad")))
    )
    matches_df = (
        candidates_df.join(
            _count_shared_broad_customers(candidates_df, broad_df),
            ["id", "other_id"],
            "left",
        )
        .withColumn("shared", F.col("seen") + F.zeroifnull("count"))
        .filter(match.holds(F.col("shared")))
    )
    return _join_brand_names(matches_df, brands_df)


def _build_brand_memberships(
    orders: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return brands with at least `min_size` customers, and their customer-brand memberships.

    Each brand has a surrogate `id`, a customer count `size` and a broad customer count `broad`.
    `breadth` is the number of brands that a customer ordered from.
    """
    pairs_df = materialize(orders.select(*PAIR_KEYS).distinct())
    brand_counts_df = pairs_df.groupBy("customer_id").agg(F.count("*").alias("breadth"))
    pairs_df = materialize(join_totals(pairs_df, brand_counts_df, ["customer_id"]))
    broad_count = F.count_if(F.col("breadth") > MOST_NARROW_BRANDS)
    brands_df = materialize(
        pairs_df.groupBy("brand")
        .agg(F.count("*").alias("size"), broad_count.alias("broad"))
        .filter(F.col("size") >= min_size)
        .withColumn("id", F.monotonically_increasing_id())
    )
    return brands_df, materialize(
        lookup(pairs_df, brands_df, ["brand"], "inner").drop("brand")
    )


def _with_breadth_rank(broad_df: DataFrame) -> DataFrame:
    """Add `place`, the 1-based rank within a brand by descending breadth, then customer ID."""
    rank_input_df = broad_df.withColumns(
        {"narrowness": -F.col("breadth"), "one": F.lit(1)}
    )
    prefix_sum_df = with_prefix_sum(
        rank_input_df, "id", ["narrowness", "customer_id"], "one"
    )
    return materialize(
        prefix_sum_df.select(*broad_df.columns, (F.col("before") + 1).alias("place"))
    )


def _find_broad_candidate_pairs(
    broad_df: DataFrame, match: _MatchThresholds
) -> DataFrame:
    """Return candidate brand pairs that could match through broad customers alone.

    The overlap of two brands is at most the rank of their narrowest shared customer. This prunes
    the smaller brand's first ranks and limits the size bands that the larger brand's rows join to.
    """

    def size_band(size: Column) -> Column:
        return F.floor(F.log(BAND_RATIO, size))

    size, rank = F.col("size"), F.col("place")
    num_blocks = F.ceil(F.col("breadth") / BRANDS_PER_BLOCK)
    smaller = broad_df.filter(match.holds(rank, "size")).select(
        "*",
        size_band(size).alias("band"),
        explode_range(0, num_blocks - 1).alias("block"),
    )
    min_partner_size = F.greatest(F.floor(size * float(match.similarity)), F.lit(1))
    max_partner_size = F.least(size, match.largest_partner(rank))
    larger = broad_df.filter(
        (rank >= match.shared) & (max_partner_size >= min_partner_size)
    ).select(
        "*",
        explode_range(size_band(min_partner_size), size_band(max_partner_size)).alias(
            "band"
        ),
        F.pmod(F.xxhash64("id"), num_blocks).alias("block"),
    )
    return _meetings(smaller, larger, ["customer_id", "band", "block"])


def _meetings(smaller: DataFrame, larger: DataFrame, keys: list[str]) -> DataFrame:
    """Join memberships on `keys` into brand pairs, with the larger brand in the `other_*` columns."""
    brand_cols = ["size", "id", "broad"]
    other_cols = [f"other_{column}" for column in brand_cols]
    joined_df = smaller.select(*keys, *brand_cols).join(
        larger.select(*keys, *brand_cols).toDF(*keys, *other_cols), keys
    )
    return joined_df.filter(F.array(*brand_cols) < F.array(*other_cols)).drop(*keys)


def _count_shared_broad_customers(
    candidates_df: DataFrame, broad_df: DataFrame
) -> DataFrame:
    """Count shared broad customers per brand pair. Joining on brand and rank avoids brand skew."""
    return (
        candidates_df.select(
            "id", "other_id", explode_range(1, F.col("broad")).alias("place")
        )
        .join(broad_df.select("id", "place", "customer_id"), ["id", "place"])
        .join(
            broad_df.selectExpr("id AS other_id", "customer_id"),
            ["other_id", "customer_id"],
        )
        .groupBy("id", "other_id")
        .count()
    )


def _join_brand_names(matches_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    names_df = brands_df.select("id", F.struct("brand", "size").alias("one"))
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return (
        matches_df.join(names_df, "id")
        .join(names_df.toDF("other_id", "other"), "other_id")
        .select(
            first["brand"].alias("brand"),
            second["brand"].alias("other_brand"),
            first["size"].alias("customers"),
            second["size"].alias("other_customers"),
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def find_competitor_groups(
    orders: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return each brand's degree and connected component in the brand similarity graph."""
    edges_df = materialize(
        find_similar_brands(orders, min_similarity, min_shared).select(
            "brand", "other_brand"
        )
    )
    edges_by_brand = edges_df.select(
        F.explode(F.array(*edges_df.columns)).alias("brand")
    ).groupBy("brand")
    components_df = materialize(
        orders.select("brand")
        .distinct()
        .join(edges_by_brand.count(), "brand", "left")
        .join(
            connected_components(edges_df).withColumnRenamed("node", "brand"),
            "brand",
            "left",
        )
        .select(
            "brand",
            F.zeroifnull("count").alias("links"),
            F.coalesce("root", "brand").alias("group_brand"),
        )
    )
    group_sizes_df = components_df.groupBy("group_brand").agg(
        F.count("*").alias("group_size")
    )
    return join_totals(components_df, group_sizes_df, ["group_brand"]).select(
        *components_df.columns, "group_size"
    )


def compute_tag_affinities(tagged_orders: DataFrame) -> DataFrame:
    """Compute shared customers, confidence and lift for each ordered pair of co-occurring tags."""
    # Each customer's set is bounded by the number of cuisines, not by their number of orders.
    tag_sets_df = materialize(
        tagged_orders.groupBy("customer_id")
        .agg(F.collect_set("tag").alias("tags"))
        .select("tags")
    )
    cooccurrences_df = materialize(_count_tag_cooccurrences(tag_sets_df))
    is_same_tag = F.col("tag") == F.col("other_tag")
    buyer_counts_df = cooccurrences_df.filter(is_same_tag).select(
        "tag", F.col("shared_customers").alias("buyers")
    )
    tag_pairs_df = lookup(
        cooccurrences_df.filter(~is_same_tag), buyer_counts_df, ["tag"]
    )
    tag_pairs_df = lookup(
        tag_pairs_df, buyer_counts_df.toDF("other_tag", "other_buyers"), ["other_tag"]
    )
    confidence = F.col("shared_customers") / F.col("buyers")
    return tag_pairs_df.select(
        "tag",
        "other_tag",
        "shared_customers",
        confidence.alias("confidence"),
        (confidence * tag_sets_df.count() / F.col("other_buyers")).alias("lift"),
    )


def _count_tag_cooccurrences(tag_sets_df: DataFrame) -> DataFrame:
    """Count the rows containing each pair of `tags`, including each tag paired with itself.

    To avoid exploding rows into pairs, each Arrow batch is encoded as one row bitmap per tag, and
    only the sizes of the bitmap intersections are emitted.
    """

    def count_intersections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch["tags"].flatten().dictionary_encode()
            row_indices = (
                batch["tags"].value_parent_indices().to_numpy().astype(np.uint64)
            )
            bitmaps = np.zeros(
                (len(tags.dictionary), batch.num_rows // 64 + 1), np.uint64
            )
            np.bitwise_or.at(
                bitmaps,
                (tags.indices.to_numpy(), row_indices // 64),
                1 << row_indices % 64,
            )
            for tag_index, bitmap in enumerate(bitmaps):
                word_indices = np.flatnonzero(bitmap)
                counts = np.bitwise_count(
                    bitmaps[:, word_indices] & bitmap[word_indices]
                ).sum(1, dtype=np.int64)
                other_indices = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "tag": tags.dictionary.take(
                            np.full(len(other_indices), tag_index)
                        ),
                        "other_tag": tags.dictionary.take(other_indices),
                        "rows": counts[other_indices],
                    }
                )

    return (
        tag_sets_df.mapInArrow(
            count_intersections, "tag string, other_tag string, rows bigint"
        )
        .groupBy("tag", "other_tag")
        .agg(F.sum("rows").alias("shared_customers"))
    )
