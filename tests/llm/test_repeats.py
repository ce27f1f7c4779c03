"""Test substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from regulars.definitions import read_job_sql
from regulars.llm import jobs
from regulars.llm.repeats import assign_prefix_groups, remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        passage for _, text in rows for passage in sliding_windows(split_words(text))
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i for i, passage in enumerate(sliding_windows(words)) if counts[passage] > 1
        ]
        removed_positions = {start + i for start in starts for i in range(window)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


def test_edge_case_rows_and_window_size_boundaries(spark):
    short_passage = generate_text(10, 34, 10**9)
    exact_passage = generate_text(11, 35, 10**9)
    rows = make_edge_case_rows() + [
        (20, f"a {short_passage} b {exact_passage} c"),
        (21, f"{exact_passage.replace(' ', '\n ')} d {short_passage}"),
        (22, exact_passage.upper()),
        (23, "la " * 35),
        (24, "lo " * 36),
    ]
    deduped_rows = remove_repeated_spans(documents(spark, rows)).collect()
    assert_same_rows([row[:4] for row in deduped_rows], brute_force(rows, 35))
    spans = {row.doc_id: list(map(tuple, row.removed)) for row in deduped_rows}
    assert [spans[n] for n in range(20, 25)] == [
        [(36, 71)],
        [(0, 35)],
        [],
        [],
        [(0, 36)],
    ]


@pytest.mark.parametrize("window, group_limit", [(1, 5), (9, 3), (12, 40)])
def test_dense_repeats_match_brute_force_for_any_group_limit(
    spark, small_batches, as_if_large, window, group_limit
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randrange(30)))) for n in range(40)]
    rows += [(n, f"x{n} {generate_text(1, 16)} y{n % 7}") for n in range(40, 70)]
    deduped_df = remove_repeated_spans(documents(spark, rows), window, group_limit)
    assert_same_rows(deduped_df.drop("removed"), brute_force(rows, window))


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    docs = documents(spark, [(n, generate_text(n // 2, 600)) for n in range(40)])
    group_sizes = assign_prefix_groups(docs, 35, 20).groupBy("group").count()
    max_group_size, null_group_count = group_sizes.agg(
        F.max("count"), F.count_if(F.isnull("group"))
    ).first()
    assert 1 < max_group_size <= 10 and not null_group_count


def test_empty_input(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.execute(read_job_sql(jobs.repeated_passages)).fetchall()
    assert_same_rows(jobs.repeated_passages(spark, str(data_dir)), expected)
