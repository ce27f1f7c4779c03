"""End-to-end tests of the five-stage pipeline on a synthetic corpus with one test case per stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.faults import stopped_at
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

JUNK, COPY, LEAK, PERSONAL = range(300, 304)
CLEAN_DOC_IDS = set(range(100, 220))
EMAIL_ADDRESS = "jo.7@example.org"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    rows = [(n, generate_text(n, 150 + n)) for n in CLEAN_DOC_IDS]
    rows += [(n, f"{generate_text(n, 2)} " * n) for n in range(220, 260)]
    labels = [(n, int(n in CLEAN_DOC_IDS)) for n, _ in rows]
    rows += make_edge_case_rows() + [
        (JUNK, "de ki " * 200),
        (COPY, generate_text(100, 250).replace(" ", "\n")),
        (LEAK, f"{generate_text(LEAK, 250)} {benchmark_text}"),
        (PERSONAL, f"{generate_text(PERSONAL, 250)} {EMAIL_ADDRESS}"),
    ]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        df.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    return str(tmp_path)


def test_resumed_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    with stopped_at(corpus_pipeline, "anonymise"):
        corpus_pipeline.run(spark, folder, f"{folder}/out")
    completed_files = set(Path(folder, "out").rglob("*.parquet"))
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out")
    assert completed_files and all(file.exists() for file in completed_files)

    input_dtypes = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    remaining_ids = {JUNK, COPY, LEAK, PERSONAL}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{JUNK}, {COPY}, {LEAK}, set()]
    ):
        docs = spark.read.parquet(f"{folder}/out/{name}")
        texts = dict(docs.select("doc_id", "text").collect())
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_dtypes
        assert CLEAN_DOC_IDS | remaining_ids <= texts.keys() and dropped_ids.isdisjoint(
            texts
        )
    assert EMAIL_ADDRESS not in texts[PERSONAL] and "@" in texts[PERSONAL]
    assert_same_rows(pieces.filter("start = 0").select("doc_id"), docs.select("doc_id"))


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").collect() == []
