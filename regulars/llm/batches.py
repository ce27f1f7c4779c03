"""Vectorised operations on Arrow batches, processed in slices to bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE_PADDING = np.full(8, 32, np.uint8)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each at most `slice_bytes` plus the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    split_indices = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1))
    return (slice(a, b) for a, b in pairwise([*split_indices.tolist(), len(texts)]))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `kernel` to slices of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply, return_type)


def map_slices(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each slice of `rows`, which must have a `text` column, to any number of output rows."""

    def apply(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield kernel(batch[row_slice])

    return rows.mapInArrow(apply, schema)


def map_whole_groups(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_group_size: int,
) -> DataFrame:
    """Apply `kernel` to sorted batches that never split a `group` of up to `max_group_size` rows.

    Larger groups may be split into chunks of at least two rows. Unlike `applyInArrow`, this
    processes thousands of small groups in a single vectorised call.
    """

    def apply(batches):
        return map(kernel, _rebatch_by_group(batches, max_group_size))

    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(apply, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], max_group_size: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy()
        split_idx = int(np.searchsorted(groups, groups[-1]))
        if len(rows) - split_idx > max_group_size + 2:
            split_idx = len(rows) - 2
        if split_idx:
            yield rows[:split_idx]
        pending = [rows[split_idx:]]
    yield from pending


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into one flat sequence of words.

    Text `i` has `counts[i]` words, starting at index `bounds[i]`. `sizes` holds the length of each
    word in bytes.
    """

    def __init__(self, texts: pa.Array):
        text_buffer = join_words(texts, np.array([0, len(texts)]))[0].as_buffer()
        self._bytes = np.concatenate(
            [np.frombuffer(text_buffer, np.uint8), _SPACE_PADDING]
        )
        self._in_word = (self._bytes != 32) & (self._bytes - np.uint8(9) > 4)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = word_boundaries[::2].copy()
        self.sizes = word_boundaries[1::2] - self._starts
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = lengths_to_offsets(self.sizes).astype(np.int32)
        data = self._bytes[self._in_word]
        return pa.StringArray.from_buffers(
            len(self.sizes), *map(pa.py_buffer, (offsets, data))
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        hashes = uint64_view[self._starts] & _LOW_BYTE_MASKS.take(
            self.sizes, mode="clip"
        )
        hashes = mix64(hashes + self.sizes.astype(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.sizes > 8)
        for offset in range(8, 64, 8):
            remaining = self.sizes[long_words] - offset
            chunks = uint64_view[
                self._starts[long_words] + offset
            ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[long_words] = mix64(hashes[long_words] ^ chunks)
            long_words = long_words[remaining > 8]
        for word_idx in long_words:
            start = self._starts[word_idx]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._bytes[start : start + self.sizes[word_idx]]
            )
        return hashes

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined words of each `[start, end)` range, which must be non-empty."""
        keep_mask = self._in_word.copy()
        keep_mask[self._starts + self.sizes] = True
        offsets = lengths_to_offsets(self.sizes + 1)
        data = self._bytes[keep_mask]
        data[offsets[1:] - 1] = 32
        joined = data.tobytes()
        return (
            joined[a:b]
            for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        )


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join the `words` between each pair of consecutive `bounds` with single spaces."""
    return pc.binary_join(to_list_array(words, bounds), pa.scalar(" ", words.type))


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of `values` as binary, which Spark transfers far faster than an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column produced by `to_binary_array` into one flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, ngram_size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-gram at each of `starts`, by default at every position where a full one fits."""
    positions = (
        slice(max(len(hashes) - ngram_size + 1, 0)) if starts is None else starts
    )
    combined = hashes[positions].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset:][positions]
    return mix64(combined)
