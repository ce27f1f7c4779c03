"""Pack tokenized documents into fixed-capacity training sequences."""

from collections.abc import Iterable, Iterator
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.llm.batches import release_memory, iter_text_slices
from regulars.llm.columns import select_id_and_text, estimate_num_partitions
from regulars.llm.differencing import pack_windows
from regulars.llm.tokens import TOKEN_ID_DTYPE, Encoder

# Each task packs about this many pools sequentially, reusing the encoder's word cache across them.
POOLS_PER_TASK = 24

_ENCODE_BATCH_BYTES = 2 << 20

_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    pool_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and pack every token into exactly one sequence.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `ids` (little-endian
    uint32), `doc_tokens`, `sequence_id` and `offset` within the sequence. Sequence ids are unique
    but not consecutive. Only documents longer than `capacity` are split, at multiples of `capacity`.

    Documents are hash-partitioned into pools of about `pool_bytes`, and each pool is bin-packed
    with Karmarkar-Karp differencing. This mixes sources, spreads duplicates across pools, and is
    deterministic across clusters and retries. Pools skewed by duplicate rows are packed in chunks.

    Null or empty texts become a single EOS token. Null ids and duplicate rows are packed normally,
    extra columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))
    # Each task gets its own copy of this list and lazily initialises it on its first pool.
    encoder_cache = []

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_broadcast.value))
        first_batch = next(batches)
        sequence_ids = count(first_batch["pool"][0].as_py() << 36)
        pieces = _split_into_pieces(
            chain([first_batch], batches), encoder_cache[0], eos_token_id, capacity
        )
        for chunk in _batch_by_token_count(pieces, most_tokens=pool_bytes):
            yield _pack_pool(chunk, capacity, sequence_ids)

    num_pools = estimate_num_partitions(docs, pool_bytes)
    num_tasks = max(num_pools // POOLS_PER_TASK, min(num_pools, sc.defaultParallelism))
    return (
        select_id_and_text(docs)
        .withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn("pool", F.pmod("draw", F.lit(num_pools)).cast("int"))
        .repartitionById(num_tasks, "pool")
        .sortWithinPartitions("pool", "draw", "doc_id")
        .groupBy("pool")
        .applyInArrow(pack_pool, from_arrow_schema(_PACKED_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded `ids` and the start `offsets` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_token_id: int,
    capacity: int,
) -> Iterator[_Piece]:
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
            encoded = encoder.encode(batch["text"][row_slice]).to_pylist()
            for doc_id, token_bytes in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                token_ids = np.frombuffer(token_bytes + eos_bytes, TOKEN_ID_DTYPE)
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity]
                    yield _Piece(
                        doc_id, start, len(piece), piece.tobytes(), len(token_ids)
                    )


def _batch_by_token_count(
    pieces: Iterable[_Piece], most_tokens: int
) -> Iterator[list[_Piece]]:
    # Approximate fixed memory overhead per piece, measured in token ids.
    overhead = 64
    buffer, buffer_size = [], 0
    for piece in pieces:
        buffer.append(piece)
        buffer_size += piece.length + overhead
        if buffer_size >= most_tokens:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def _pack_pool(
    pool: list[_Piece], capacity: int, sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    full_sequences = [[piece] for piece in pool if piece.length == capacity]
    short_pieces = [piece for piece in pool if piece.length < capacity]
    windows = pack_windows([piece.length for piece in short_pieces], capacity)
    rows = []
    for pieces in full_sequences + [
        [short_pieces[i] for i in window] for window in windows
    ]:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PACKED_SCHEMA)
