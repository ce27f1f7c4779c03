"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from regulars.llm import jobs
from regulars.llm.batches import TokenizedTexts
from regulars.llm.labelled import SampleLimit, sample_labelled_docs
from regulars.llm.learning import softmax
from regulars.llm.quality import fit_temperature, fit_mlp, fit_quality, score_quality
from regulars.llm.toxicity import fit_toxicity, score_toxicity
from regulars.llm.word_vectors import hashes_to_row_indices, fit_word_vectors
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, verdict int")


@pytest.mark.parametrize(
    "job, label, fold, folds",
    [(jobs.toxicity_scores, "toxic", 2, 4), (jobs.quality_scores, "quality", 0, 5)],
)
def test_accuracy_on_held_out_labels(spark, data_root, job, label, fold, folds):
    data_dir = data_root / "sf0.1"
    scored = job(spark, str(data_dir)).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    positive_rate = held_out.groupby(label).predicted.mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.06
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.015)


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, job):
    data_dir = data_root / "sf0.001"
    scored = job(spark, str(data_dir)).collect()
    labels = pd.read_parquet(data_dir / "labels.parquet")
    is_held_out = labels.doc_id.isin([row.doc_id for row in scored if row.held_out])
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scored)


def test_toxicity_generalizes_to_unseen_misspellings(spark):
    # The toxic word and its misspellings are synthetic.
    rows = [
        (n, generate_text(n, 40) + " gorblewhack" * (n % 4 == 0)) for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    model = fit_toxicity(documents(spark, rows), labels, "verdict")
    unseen_texts = [
        f"{generate_text(999, 40)} {word}"
        for word in ("", "GORBLEWHAKK", "g0rblewhack!")
    ]
    scored = score_toxicity(
        documents(spark, list(enumerate(unseen_texts))), model
    ).orderBy("doc_id")
    assert [row.score > 0.5 for row in scored.collect()] == [False, True, True]


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_scores_all_edge_case_rows_and_preserves_columns(spark, odd_docs, fit, score):
    labels = make_labels_df(
        spark, [(1, 0), (2, 0), (4, None), (None, 1), (8, 1), (9, 1), (9, 1)]
    )
    scored = score(odd_docs, fit(odd_docs, labels, "verdict"))
    assert_same_rows(scored.drop("score"), odd_docs.drop("score"))
    rows = scored.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.ptp([row.score for row in rows if row.doc_id in (1, 2, 3)]) < 1e-12


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_empty_training_set_gives_neutral_scores(spark, no_docs, odd_docs, fit, score):
    model = fit(no_docs, make_labels_df(spark, []), "verdict")
    assert score(no_docs, model).collect() == []
    assert {row.score for row in score(odd_docs, model).collect()} == {0.5}


def test_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(50)] + [(50, "x" * 5000)])
    labels = make_labels_df(spark, [(n, 1) for n in range(51)])
    assert (
        sample_labelled_docs(docs, labels, "verdict", SampleLimit(7, 10**6)).count()
        == 7
    )
    assert (
        sample_labelled_docs(docs, labels, "verdict", SampleLimit(40, 1050)).count()
        == 10
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"{context} {word} end" for context, word in ["ax", "ay", "bz"]] * 5
    texts += [generate_text(n, 50) for n in range(20)]
    vectors = fit_word_vectors(documents(spark, list(enumerate(texts))))
    x, y, z = vectors[
        hashes_to_row_indices(
            TokenizedTexts(pa.array(["x y z"])).hashes(), len(vectors)
        )
    ]
    assert x @ y == pytest.approx(1, abs=1e-5) and x @ z < 0.8


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_mlp(features[:2000], labels[:2000], hidden_units=16)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(20_000) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
