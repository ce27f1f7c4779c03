"""Test text statistics against a Python reference, and decision lists on known and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regulars.llm import jobs
from regulars.llm.inputs import read_table
from regulars.llm.rules import (
    Rule,
    Threshold,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b\n", "\n", "\r\n", "#", "<é> "]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(60)
    ]
    actual = apply_rules(documents(spark, rows), []).select(
        "doc.doc_id", *COUNT_COLUMNS, "rejected_by"
    )
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text), None) for doc_id, text in rows]
    )


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "xyzw"}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (
        features["z"] <= 0.05
    )
    rules = fit_sequential_covering(
        features, true_labels ^ (rng.random(6000) < 0.02), min_support=2
    )
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert sum(len(rule.thresholds) for rule in rules) <= 6


def test_rejected_by_reports_first_matching_rule(spark):
    mostly_uppercase = Threshold("capital_share", ">", 0.5)
    has_symbols = Threshold("symbols_per_word", ">", 0)
    docs = documents(spark, [(1, "AB# CD"), (2, "ab# cd"), (3, "AB CD")])
    result_df = apply_rules(
        docs, [Rule((mostly_uppercase, has_symbols)), Rule((has_symbols,))]
    )
    assert dict(result_df.select("doc.doc_id", "rejected_by").collect()) == {
        1: "capital_share > 0.5 and symbols_per_word > 0",
        2: "symbols_per_word > 0",
        3: None,
    }


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.where("doc_id % 3 > 0"))
    result_df = apply_rules(docs, rules).select(
        "doc.doc_id", F.isnull("rejected_by").alias("kept")
    )
    held_out_df = result_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    pass_rate = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.2


def test_learns_no_rules_without_usable_labels(spark, odd_docs, no_docs):
    label_rows = [(1, None), (None, 0), (9, 0), (9, 1), (4, 1)]
    labels = spark.createDataFrame(label_rows, ["doc_id", "quality"])
    assert learn_rules(odd_docs, labels) == learn_rules(no_docs, labels) == []
    assert apply_rules(no_docs, []).collect() == []


def test_job_applies_fixed_and_learned_rules_without_udfs_or_shuffles(
    spark, data_root, capsys
):
    data_dir = str(data_root / "sf0.001")
    result_df = jobs.rule_verdicts(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = dict(load_sample_rows(data_dir))
    for row in result_df.collect():
        assert row[1:6] == reference_counts(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rejected_by is None)
    assert not texts
