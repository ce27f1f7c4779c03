"""Test Karmarkar-Karp differencing against a reference, and sequence packing by exact round trip."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regulars.llm import jobs
from regulars.llm.differencing import partition_balanced, pack_windows
from regulars.llm.inputs import get_default_tokenizer_path
from regulars.llm.packing import pack_documents, assemble_sequences
from regulars.llm.tokens import Encoder
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def encode_texts(
    path: str, texts: list[str | None], suffix_ids: list[int]
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(path))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array(encoding.ids + suffix_ids, "<u4").tobytes() for encoding in encodings
    ]


def reference_karmarkar_karp(lengths: list[int], num_windows: int) -> list[int]:
    partials = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partials) > 1:
        *partials, second, first = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return [load for load in partials[0] if load]


@pytest.mark.parametrize("count", [2, 3, 7, 30, 80])
def test_partition_balanced_matches_reference_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**12), 60)
    loads = sorted(load for load, _ in partition_balanced(lengths, range(60), count))
    assert loads == reference_karmarkar_karp(lengths, count)


@pytest.mark.parametrize(
    "lengths, windows",
    [([], 0), ([10], 1), ([5] * 6, 3), ([6] * 5, 5), ([7, 3, 6, 4], 2)],
)
def test_adds_windows_only_when_capacity_is_exceeded(lengths, windows):
    packed_windows = pack_windows(lengths, 10)
    assert len(packed_windows) == windows
    assert sorted(sum(packed_windows, [])) == list(range(len(lengths)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("regulars.llm.tokens.REMEMBERED_WORDS", 200)
    path = Path(get_default_tokenizer_path()).with_name(name)
    encoder = Encoder(path.read_text("utf-8"))
    rng = random.Random(1)
    fragments = [*" \n\t'.,!~sAe1́Σ \x85\x1f", "'ll", "<|endoftext|>"]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(40)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(
            path, texts, []
        )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, small_batches):
    rows = make_edge_case_rows() + [(n, generate_text(n, n)) for n in range(20, 90)]
    settings = {"capacity": 256, "pool_bytes": 50_000}
    pieces = pack_documents(
        documents(spark, rows), get_default_tokenizer_path(), 1, **settings
    )
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(pieces).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.doc_tokens,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in pieces.collect()
    )
    encoded_docs = encode_texts(
        get_default_tokenizer_path(), [text for _, text in rows], [1]
    )
    assert actual == Counter(
        (doc_id, len(token_bytes) // 4, start // 4, token_bytes[start : start + 1024])
        for (doc_id, _), token_bytes in zip(rows, encoded_docs)
        for start in range(0, len(token_bytes), 1024)
    )
    assert max(map(len, sequences.values())) == 1024
    assert sum(map(len, sequences.values())) == sum(map(len, encoded_docs))


def test_packing_is_independent_of_input_order_and_partitioning(spark, small_batches):
    rows = [(n, generate_text(n % 9, 20 + n % 9)) for n in range(200)]
    original_df = documents(spark, rows)
    reordered_df = documents(spark, rows[::-1]).repartition(5)
    assert_same_rows(
        *(
            pack_documents(docs, get_default_tokenizer_path(), 1, 256, 9000)
            for docs in (original_df, reordered_df)
        )
    )


def test_empty_input(no_docs):
    assert pack_documents(no_docs, get_default_tokenizer_path(), 1).collect() == []


def test_job_output_has_low_padding_and_correct_checksums(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").toPandas()
    encoded_docs = dict(
        zip(
            docs.doc_id,
            encode_texts(get_default_tokenizer_path(), list(docs.text), [1]),
        )
    )
    sequence_lengths = Counter()
    for p in sorted(
        jobs.packed_pieces(spark, sample_dir).collect(), key=lambda p: p.offset
    ):
        assert p.ids_crc32 == zlib.crc32(
            encoded_docs[p.doc_id][4 * p.start :][: 4 * p.length]
        )
        assert p.offset == sequence_lengths[p.sequence_id]
        sequence_lengths[p.sequence_id] += p.length
    assert 4 * sequence_lengths.total() == sum(map(len, encoded_docs.values()))
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
