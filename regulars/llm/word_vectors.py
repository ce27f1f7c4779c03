"""Word vectors by random indexing (Sahlgren, 2005), in one pass over the corpus.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours, so words that occur in similar contexts get similar vectors.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import TokenizedTexts, iter_text_slices
from regulars.llm.columns import text_or_empty

DIMENSIONS = 64

# Non-zero entries per index vector. Each is derived from one byte of the word's hash.
_NON_ZEROS = 2
_BLOCK_ROWS = 512
_TASKS_PER_STRIPE = 1000
_BLOCK_SCHEMA = "block bigint, sums binary, kind string"


def fit_word_vectors(docs: DataFrame, row_bits: int = 16) -> np.ndarray:
    """Fit unit vectors for 2**row_bits hash buckets of words, a fixed size for any corpus.

    Left and right neighbours use different index vectors. The component common to all words,
    which comes from the most frequent neighbours, is removed.
    """
    texts = docs.select(text_or_empty().alias("text"))
    sums = texts.mapInArrow(
        partial(_accumulate_context_sums, rows=1 << row_bits), _BLOCK_SCHEMA
    )
    # Two-stage aggregation keeps each task's input small, however many input partitions there are.
    sums = sums.withColumn(
        "stripe", F.floor(F.spark_partition_id() / _TASKS_PER_STRIPE)
    )
    for keys in (["block", "stripe"], ["block"]):
        sums = sums.groupBy(*keys).applyInArrow(_merge_block_sums, _BLOCK_SCHEMA)
    vectors = np.zeros((1 << row_bits, DIMENSIONS), np.float32)
    for start_row, data, dtype in sums.collect():
        vectors[start_row : start_row + _BLOCK_ROWS].flat = np.frombuffer(data, dtype)
    mean_direction = _l2_normalise(vectors.sum(axis=0))
    return _l2_normalise(vectors - np.outer(vectors @ mean_direction, mean_direction))


def hashes_to_row_indices(hashes: np.ndarray, rows: int) -> np.ndarray:
    """Map word hashes to row indices in the embedding table."""
    return ((hashes >> 32) & (rows - 1)).astype(np.int64)


def _accumulate_context_sums(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Sum context vectors per partition and yield them in blocks, to avoid shuffling words."""
    sums = np.zeros((rows, DIMENSIONS), np.int32)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][text_slice])
            hashes = words.hashes()
            bigram_starts = words.run_starts(2)
            bigrams = hashes[bigram_starts], hashes[bigram_starts + 1]
            for side, (targets, neighbours) in enumerate([bigrams, bigrams[::-1]]):
                row_offsets = hashes_to_row_indices(targets, rows) * DIMENSIONS
                for byte_index in range(side * _NON_ZEROS, (side + 1) * _NON_ZEROS):
                    hash_bytes = (neighbours >> 8 * byte_index).astype(np.uint8)
                    signs = (hash_bytes >> 7).astype(np.int32) * 2 - 1
                    np.add.at(
                        sums.ravel(), row_offsets + hash_bytes % DIMENSIONS, signs
                    )
    for start_row in range(0, rows, _BLOCK_ROWS):
        if (block := sums[start_row : start_row + _BLOCK_ROWS]).any():
            yield _build_block_batch(start_row, block)


def _merge_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.int64(0)
    for batch in batches:
        for row in batch.to_pylist():
            total = total + np.frombuffer(row["sums"], row["kind"])
    yield _build_block_batch(row["block"], total)


def _build_block_batch(start_row: int, sums: np.ndarray) -> pa.RecordBatch:
    columns = {"block": [start_row], "sums": [sums.tobytes()], "kind": [sums.dtype.str]}
    return pa.record_batch(columns)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)
