"""Test the Hamming index and window fingerprints against brute force, and benchmark leak detection."""

import numpy as np
import pandas as pd
import pytest

from regulars.llm import jobs
from regulars.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    window_fingerprints,
    with_leaks,
)
from regulars.llm.hamming_index import HammingIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def make_benchmark_text(item_id: int, num_words: int) -> str:
    return " ".join(f"q{item_id}w{position}" for position in range(num_words))


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    codes = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(codes, 3000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ codes) <= radius)
    assert set(zip(*HammingIndex(codes, radius).search(queries))) == set(zip(*expected))


@pytest.mark.parametrize("sizes", [[1, 6, 255], [40, 700, 6000]])
def test_window_fingerprints_match_brute_force_simhash(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, codes in zip(sizes, window_fingerprints(hashes, sizes)):
        assert len(codes) == max(5001 - size, 0)
        for start in range(0, len(codes), 97):
            majority = 2 * bits[start : start + size].sum(axis=0) > size
            assert codes[start] == np.packbits(majority).view(np.uint64)[0]


def test_finds_exact_copies_of_any_length_across_blocks(spark):
    items = [make_benchmark_text(size, size) for size in (5, 6, 9, 15, 31, 59, 300)]
    rows = [
        (n, f"{generate_text(n, 7 * n)} {text} {generate_text(n, n % 2)}")
        for n, text in enumerate(items)
    ]
    rows.append((7, f"{generate_text(7, 131_060)} {items[4]}"))
    benchmark = make_benchmark_df(spark, items)
    leak_rows = find_leaks(documents(spark, rows), benchmark, block_words=200).collect()
    leaks = {row.key.doc_id: list(map(tuple, row.leaks)) for row in leak_rows}
    assert leaks == {n: [(n, 1.0)] for n in range(7)} | {7: [(4, 1.0)]}


def test_drops_reformatted_and_edited_copies_but_keeps_fragments_and_templates(spark):
    words = make_benchmark_text(0, 60).split()
    template = make_benchmark_text(9, 44)
    items = [make_benchmark_text(0, 60), None, "", "one", "漢字の問題です"]
    items += [f"{template} {make_benchmark_text(n, 4)}" for n in range(1, 9)]
    contaminated_texts = [
        ",\n".join(words).upper(),
        f"Question:“{' '.join(words)}”",
        " ".join(words[:30] + ["changed"] + words[31:]),
        " ".join(words[:20] + ["inserted"] + words[20:]),
        " ".join(words[3:]),
        f"私は{items[4]}か",
    ]
    clean_texts = [
        " ".join(words[:25]),
        " ".join(reversed(words)),
        f"{template} {generate_text(1, 4)}",
    ]
    clean_rows = make_edge_case_rows() + [(9, text) for text in clean_texts]
    docs = documents(spark, clean_rows + [(9, text) for text in contaminated_texts])
    actual = drop_contaminated(
        docs, make_benchmark_df(spark, items), MatchConfig(radius=11)
    )
    assert_same_rows(actual, documents(spark, clean_rows))


def test_truncated_copies_match_only_at_or_above_threshold(spark):
    sizes = range(6, 90, 3)
    spans = [
        (size, start, length)
        for size in sizes
        for length in range(max(5, size * 3 // 4), size)
        for start in {0, (size - length) // 2, size - length}
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 20),
                    *make_benchmark_text(size, size).split()[start:][:length],
                    generate_text(n, 20),
                ]
            ),
        )
        for n, (size, start, length) in enumerate(spans)
    ]
    benchmark = make_benchmark_df(
        spark, [make_benchmark_text(size, size) for size in sizes]
    )
    flagged_ids = {
        row.key.doc_id
        for row in find_leaks(documents(spark, rows), benchmark).collect()
    }
    assert flagged_ids == {
        n
        for n, (size, _, length) in enumerate(spans)
        if (length - 4) / (size - 4) >= 0.8
    }


def test_empty_documents_or_benchmark(spark, odd_docs, no_docs):
    assert (
        with_leaks(
            no_docs, make_benchmark_df(spark, [make_benchmark_text(0, 9)])
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(odd_docs, make_benchmark_df(spark, [])), odd_docs
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "benchmark")
    )
    texts, passages = (
        df.text.str.lower().str.findall(r"\w+").str.join(" ") for df in (docs, items)
    )
    expected = [any(passage in text for passage in passages) for text in texts]
    actual = jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated")
    assert any(expected)
    assert_same_rows(actual, zip(docs.doc_id, expected))
