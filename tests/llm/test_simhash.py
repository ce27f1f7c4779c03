"""Test SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from regulars.llm import jobs
from regulars.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )

    def get_component_id(fingerprint):
        doc_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(doc_ids - {None}, default=None)

    return [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture
def rows():
    return make_edge_case_rows() + [
        (n, f"{generate_text(7, 300, 10**6)} {generate_text(n, n % 5)}")
        for n in range(20, 50)
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(
    spark, rows, small_batches
):
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert_same_rows(unsigned_rows, brute_force(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 20}) > 3


def test_keeps_exactly_one_row_per_group(spark, rows, as_if_large):
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(rows, brute_force(rows))
        if doc_id == component_id
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, list(expected))
    )


@pytest.mark.parametrize("distance, limit", [(3, 24), (1, 4)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, limit
):
    rng = random.Random(distance)
    bit_flips = (
        rng.sample(range(64), rng.randrange(1, 4 + distance)) for _ in range(400)
    )
    fingerprints = {sum(1 << bit for bit in bits) - 2**63 for bits in bit_flips}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_similarity_edges(df, distance, limit).collect()
    expected_edges = find_near_duplicate_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_job_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = load_sample_rows(data_dir)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force(rows)
    ]
    assert_same_rows(jobs.near_duplicates(spark, data_dir), expected)
