"""Near-duplicate detection using connected components of similar SimHash fingerprints."""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    TokenizedTexts,
    map_whole_groups,
    concat_ranges,
    make_text_udf,
)
from regulars.llm.columns import with_row_key, row_key, text_or_empty
from regulars.operators.graphs import connected_components
from regulars.operators.joins import join_totals, lookup
from regulars.sources.scratch import materialize

SEED = 42

# Number of bit blocks that must match for two fingerprints to share a bucket. At distance 3 this
# gives 20 keys of about 32 bits, so random collisions stay rare among billions of documents.
SHARED_BLOCKS = 3


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text, the bitwise majority of its shingle hashes.

    Only A-Z are lowercased. A text with fewer than `shingle_words` words forms a single shingle,
    and a text with no words hashes to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `fingerprint`, `group` and `component_id`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    `group` is the component's lowest fingerprint, and `component_id` is its smallest non-null id.
    `bucket_limit` caps the work per bucket and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with null or
    duplicate ids are kept and grouped by their own text. Other columns are ignored. Empty input
    gives empty output.
    """
    simhash = fingerprint(text_or_empty(), shingle_words)
    hashed_df = materialize(
        docs.select(row_key().alias("key"), simhash.alias("fingerprint"))
    )
    # Deduplicate by fingerprint, so any number of exact copies becomes a single node.
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_similarity_edges(distinct_df, max_distance, bucket_limit)
    )
    grouped_df = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    component_ids = grouped_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = materialize(
        join_totals(grouped_df.drop("first_id"), component_ids, ["group"])
    )
    return lookup(hashed_df, components_df, ["fingerprint"]).select(
        "key", "key.doc_id", "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", "key")
        .count()
    )
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    canonical_keys = members.groupBy("group").agg(min_key.alias("keeper"))
    # Most documents have no duplicate, so listing only affected keys keeps the join with the texts small.
    affected_keys = materialize(
        join_totals(members, canonical_keys, ["group"])
        .select("key", "count", (F.col("key") == F.col("keeper")).alias("stays"))
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_df = with_row_key(docs)
    deduplicated_df = lookup(
        keyed_df, affected_keys.select("key"), ["key"], "left_anti"
    )
    duplicated_canonical_keys = affected_keys.filter("stays").select("key")
    if not duplicated_canonical_keys.isEmpty():
        duplicates_df = lookup(
            keyed_df, duplicated_canonical_keys, ["key"], "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicates_df.dropDuplicates(["key"])
        )
    return deduplicated_df.select("doc.*")


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges between distinct fingerprints that connect every pair within `max_distance`.

    The edges give the same connected components as an all-pairs comparison. By the pigeonhole
    principle, a similar pair differs in at most `max_distance` bit blocks, so it shares a bucket
    for some combination of blocks. The same holds for the remaining bits, so buckets larger than
    `bucket_limit` are split recursively without missing a pair.
    """
    if not 0 <= max_distance <= 16 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 16, and bucket_limit at least 2**max_distance"
        )
    masks = _build_block_masks(0, max_distance, SHARED_BLOCKS)
    entries = fingerprints.select(
        "fingerprint", F.explode(_bigint_array(masks)).alias("mask")
    )
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    edge_dfs = []
    while True:
        shared_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        entries = entries.withColumn("group", F.xxhash64("mask", shared_bits))
        bucket_sizes = entries.groupBy("group").count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > bucket_limit).select("group")
        )
        within_limit = lookup(entries, oversized, ["group"], "left_anti").select(
            "group", "fingerprint"
        )
        edge_dfs.append(
            map_whole_groups(
                within_limit, verify_pairs, "a bigint, b bigint", bucket_limit
            )
        )
        if oversized.isEmpty():
            return materialize(reduce(DataFrame.union, edge_dfs).distinct())
        entries = _split_oversized_buckets(
            lookup(entries, oversized, ["group"], "left_semi"), max_distance
        )


def _split_oversized_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refinements = [
            _build_block_masks(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refinements, pa.list_(pa.int64())).take(encoded.indices)

    refined_masks = F.arrow_udf(refine_masks, "array<bigint>")("mask")
    split_entries = entries.select(
        "fingerprint", F.explode(refined_masks).alias("mask")
    )
    return materialize(split_entries.distinct())


def _build_block_masks(
    base_mask: int, max_distance: int, shared_blocks: int
) -> list[int]:
    """Return signed masks extending `base_mask` by every choice of `shared_blocks` free bit blocks."""
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    masks = (
        base_mask | sum(selected) for selected in combinations(blocks, shared_blocks)
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _bigint_array(values: list[int]) -> Column:
    return F.array(*(F.lit(value).cast("bigint") for value in values))


def _verify_candidate_pairs(
    buckets: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Self-join each bucket on Hamming distance, emitting at most one edge per fingerprint."""
    groups = buckets["group"].to_numpy()
    fingerprints = buckets["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left, offset = np.arange(len(groups) - 1), 1
    while len(left := left[groups[left] == groups[left + offset]]):
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distance <= max_distance]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
        left = left[left + offset < len(groups)]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each node pair in place, using union-find with full path compression."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = np.searchsorted(text_indices, non_empty)
    for bit in range(64 if len(non_empty) else 0):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
