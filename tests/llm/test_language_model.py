"""Test the Bloom filter language model against exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.bloom import LEVEL_STARTS, build_filter, probe_levels
from regulars.llm.language_model import fit_language_model, score_texts
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    split_words,
)


def tokenize(text: str | None) -> list[str]:
    return split_words(ascii_lower(text)) + ["the end"]


def reference_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.5, 50_000)
    bloom_filter = build_filter(keys, counts, bits_per_entry=12)
    levels = probe_levels(bloom_filter, keys)
    assert (LEVEL_STARTS[levels + 1] > counts).all()
    assert (LEVEL_STARTS[levels] > counts).mean() < 0.02
    assert (probe_levels(bloom_filter, absent_keys) > 0).mean() < 0.02


def test_scores_approximate_exact_trigram_model(spark):
    rows = [(n, generate_text(n, 200, vocabulary=30)) for n in range(60)]

    def extract_ngrams(text):
        tokens = ["a start"] * 3 + tokenize(text)
        return [
            [tuple(tokens[i - n : i]) for n in (1, 2, 3)]
            for i in range(3, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for _, text in rows[:50]
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    model = fit_language_model(documents(spark, rows[:50]), order=3, smoothing=2)
    smoothed_total = model.shape.tokens + 0.5 * (model.shape.distinct_tokens + 1)

    def interpolate_prob(ngrams):
        prob = (counts[ngrams[0]] + 0.5) / smoothed_total
        for ngram in ngrams[1:]:
            weight = 2 * math.sqrt(counts[ngram[:-1]] + 1)
            prob = (counts[ngram] + weight * prob) / (counts[ngram[:-1]] + weight)
        return prob

    expected = {
        n: sum(
            math.log10(interpolate_prob(ngrams)) for ngrams in extract_ngrams(text)[1:]
        )
        for n, text in rows
    }
    scored = score_texts(documents(spark, rows), model).select("doc_id", "score")
    assert dict(scored.collect()) == pytest.approx(expected, rel=0.04)


def test_edge_case_scores_match_with_and_without_broadcast(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr("regulars.llm.language_model.BUNDLE_BYTES", 50_000)
    train_rows = make_edge_case_rows()[:7] + make_edge_case_rows()[8:10]
    model = fit_language_model(documents(spark, train_rows), slice_bytes=100)
    broadcast_scores = score_texts(odd_docs, model).collect()
    assert_same_rows(
        [row[:4] for row in broadcast_scores],
        reference_scores(train_rows, make_edge_case_rows()),
    )
    assert_same_rows(score_texts(odd_docs, model, broadcast_bytes=0), broadcast_scores)


def test_empty_input(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert score_texts(no_docs, model).collect() == []
    assert {row[2:] for row in score_texts(odd_docs, model).collect()} == {
        (0, 0.0, 0.0)
    }


def test_job_beats_exact_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = load_sample_rows(sample_dir)
    train_rows = [(n, text) for n, text in rows if zlib.crc32(b"%d" % n) % 5 != 1]
    scored = jobs.language_model_scores(spark, sample_dir).collect()
    actual = [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored]
    assert_same_rows(actual, reference_scores(train_rows, rows))
    assert {r.train_tokens for r in scored} == {
        sum(r.n_tokens for r in scored if not r.held_out)
    }
    assert np.mean([r.score > r.base_score for r in scored if r.held_out]) > 0.9
