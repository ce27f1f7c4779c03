"""Detect benchmark items in documents, even with changed case or punctuation or light edits.

Each document is scanned with sliding windows of roughly each item's size. Windows whose SimHash is
within a Hamming radius of an item's become candidates, verified by exact shingle comparison.
"""

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regulars.llm.batches import TokenizedTexts, map_slices, concat_ranges, hash_ngrams
from regulars.llm.columns import ROW_KEY_TYPE, with_row_key, row_key, text_or_empty
from regulars.llm.hamming_index import HammingIndex
from regulars.operators.joins import join_totals, lookup
from regulars.sources.scratch import materialize

_WINDOW_BATCH_SIZE = 1 << 17
_VOTE_CHUNK_SIZE = 4096
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting benchmark leaks.

    A window is compared with an item if their fingerprints differ in at most `radius` bits. It is
    a leak if it contains at least `min_similarity` of the item's shingles by weight, each shingle
    being `shingle_words` long. Items shorter than one shingle are too short to indicate a leak
    and are never matched.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        # The index grows roughly 8x for every four bits of radius.
        if not (
            0 <= self.radius <= 11
            and self.shingle_words > 0
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"radius must be 0 to 11 and min_similarity up to 1, got {self}"
            )

    def window_size(self, item_words: int) -> int:
        """Return the word count that covers `min_similarity` of an item's shingles, rounded down.

        Any contiguous excerpt of that length therefore shares a full window with the item. The
        size is truncated to three significant bits, so items within about 20% of each other in
        length share a scan.
        """
        overlap = self.shingle_words - 1
        num_words = max(int(self.min_similarity * (item_words - overlap)), 1) + overlap
        dropped_bits = max(num_words.bit_length() - 3, 0)
        return num_words >> dropped_bits << dropped_bits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 10**6,
) -> DataFrame:
    """Return each contaminated document's `key` and `leaks` (`item_id` and best `similarity`).

    Shingles are weighted by inverse item frequency, so a shared question template alone is not a
    leak. The benchmark is broadcast in blocks of about `block_words` words. Each block requires
    one scan of the documents, without shuffling them.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    items_df = benchmark.select("item_id", text_or_empty().alias("text"))
    items_df = items_df.withColumn("item", F.xxhash64("text"))
    schema = f"key {ROW_KEY_TYPE}, item bigint, similarity double"
    match_dfs = []
    for block in _iter_item_blocks(
        _with_shingle_weights(items_df, config.shingle_words).toLocalIterator(),
        block_words,
    ):
        broadcast_index = sc.broadcast(_PickleByValue(_BenchmarkIndex(block, config)))
        match_dfs.append(
            materialize(
                map_slices(texts_df, partial(_search_index, broadcast_index), schema)
            )
        )
        broadcast_index.destroy()
    return (
        lookup(
            reduce(DataFrame.union, match_dfs),
            items_df.select("item", "item_id"),
            ["item"],
            "inner",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_id", "similarity"))).alias(
                "leaks"
            )
        )
    )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row as a `doc` struct with its `leaks`, which is null for clean documents.

    Null and empty texts never match, either as documents or as benchmark items. Rows with null or
    duplicate ids are kept and evaluated on their own text. If the benchmark is empty, every row is
    clean.
    """
    leaks_df = materialize(find_leaks(docs, benchmark, config))
    return lookup(with_row_key(docs), leaks_df, ["key"]).select("doc", "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `with_leaks` flags as contaminated, preserving all columns."""
    contaminated_keys_df = materialize(
        find_leaks(docs, benchmark, config).select("key")
    )
    return lookup(
        with_row_key(docs), contaminated_keys_df, ["key"], "left_anti"
    ).select("doc.*")


def window_fingerprints(
    hashes: np.ndarray, window_sizes: list[int]
) -> Iterator[np.ndarray]:
    """For each size, yield the SimHash of every window of word hashes, using bit prefix sums."""
    counter_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.zeros((len(hashes) + 1, 64), counter_dtype)
    bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Sum several packed counters per uint64. Carries between them cancel in the window difference.
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in window_sizes:
        fingerprints = np.empty(max(len(prefix_sums) - size, 0), np.uint64)
        for start in range(0, len(fingerprints), _VOTE_CHUNK_SIZE):
            chunk = slice(start, start + _VOTE_CHUNK_SIZE)
            votes = (prefix_sums[size:][chunk] - prefix_sums[:-size][chunk]).view(
                counter_dtype
            )
            fingerprints[chunk] = np.packbits(votes > size // 2).view(np.uint64)
        yield fingerprints


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Split into lower-case alphanumeric tokens, or single characters in scripts without spaces."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    _, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
    )
    return TokenizedTexts(
        pa.StringArray.from_buffers(len(texts), offsets, cleaned_data)
    )


class _BenchmarkIndex:
    """Indexes every window of a block of benchmark items, in one Hamming index per window size."""

    def __init__(self, items: list[Row], config: MatchConfig):
        self.matching = config
        self.names = [item["item"] for item in items]
        word_hashes = [np.frombuffer(item.words, np.uint64) for item in items]
        self._shingles = [
            hash_ngrams(hashes, config.shingle_words) for hashes in word_hashes
        ]
        self._weights = [np.array(item.weights) for item in items]
        self._by_size = {}
        sizes = np.array([config.window_size(len(hashes)) for hashes in word_hashes])
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            fingerprints = [
                next(window_fingerprints(word_hashes[item_idx], [size]))
                for item_idx in item_indices
            ]
            counts = np.array(
                [len(item_fingerprints) for item_fingerprints in fingerprints]
            )
            index = HammingIndex(np.concatenate(fingerprints), config.radius)
            self._by_size[size] = (
                index,
                np.repeat(item_indices, counts),
                concat_ranges(0 * counts, counts),
            )

    def candidates(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for windows within the radius."""
        sizes = list(self._by_size)
        for batch_start in range(0, len(hashes) if sizes else 0, _WINDOW_BATCH_SIZE):
            batch_hashes = hashes[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + max(sizes) - 1
            ]
            for size, fingerprints in zip(
                sizes, window_fingerprints(batch_hashes, sizes)
            ):
                index, item_indices, offsets = self._by_size[size]
                positions, matches = index.search(fingerprints[:_WINDOW_BATCH_SIZE])
                positions += batch_start
                rows = np.stack(
                    [
                        text_indices[positions],
                        item_indices[matches],
                        positions - offsets[matches],
                    ],
                    axis=1,
                )
                in_one_text = (
                    text_indices[positions] == text_indices[positions + size - 1]
                )
                yield from sorted(set(map(tuple, rows[in_one_text].tolist())))

    def similarity(self, item_idx: int, text_shingles: np.ndarray, start: int) -> float:
        """Return the weighted fraction of the item's shingles found in the window at `start`.

        The window is padded by one shingle length on each side to tolerate a few inserted words.
        """
        item_shingles = self._shingles[item_idx]
        weights = self._weights[item_idx]
        padding = self.matching.shingle_words
        window = text_shingles[
            max(start - padding, 0) : start + len(item_shingles) + padding
        ].tolist()
        if set(window).isdisjoint(item_shingles.tolist()):
            return 0.0
        remaining_counts, match_mask = Counter(window), []
        for shingle in item_shingles.tolist():
            match_mask.append(remaining_counts[shingle] > 0)
            remaining_counts[shingle] -= 1
        return float(weights[match_mask].sum() / weights.sum())


@dataclass
class _PickleByValue:
    """A wrapper that serialises `value` with cloudpickle and unpickles as `value` itself.

    A plain broadcast pickles classes by reference, and executors may be unable to import them.
    """

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _search_index(shared_index: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    index = shared_index.value
    words = tokenize_normalised(batch["text"])
    hashes = words.hashes()
    bounds = words.bounds.tolist()
    best_scores = {}
    shingle_words = index.matching.shingle_words
    threshold = index.matching.min_similarity
    shingles = hash_ngrams(hashes, shingle_words)
    for text_idx, item_idx, start in index.candidates(hashes, words.owners()):
        if best_scores.get((text_idx, item_idx)) != 1:
            text_shingles = shingles[
                bounds[text_idx] : max(bounds[text_idx + 1] - shingle_words + 1, 0)
            ]
            similarity = index.similarity(
                item_idx, text_shingles, start - bounds[text_idx]
            )
            if similarity >= best_scores.get((text_idx, item_idx), threshold):
                best_scores[text_idx, item_idx] = similarity
    return pa.record_batch(
        {
            "key": batch["key"].take(
                pa.array([text_idx for text_idx, _ in best_scores], pa.int64())
            ),
            "item": pa.array(
                [index.names[item_idx] for _, item_idx in best_scores], pa.int64()
            ),
            "similarity": pa.array(best_scores.values(), pa.float64()),
        }
    )


def _with_shingle_weights(items_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item's hashed `words` and shingle `weights` (inverse item frequency)."""

    def hash_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalised(batch["text"])
        word_hashes = np.split(words.hashes(), words.bounds[1:-1])
        shingles = [
            hash_ngrams(hashes, shingle_words).view(np.int64) for hashes in word_hashes
        ]
        columns = {
            "words": [hashes.tobytes() for hashes in word_hashes],
            "shingles": shingles,
        }
        return pa.record_batch({"item": batch["item"], **columns})

    distinct_df = items_df.select("item", "text").distinct()
    schema = "item bigint, words binary, shingles array<bigint>"
    items_df = materialize(map_slices(distinct_df, hash_items, schema))
    shingles_df = items_df.select(
        "item", F.posexplode("shingles").alias("place", "shingle")
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        (1 / F.count_distinct("item")).alias("weight")
    )
    ordered_weights = F.sort_array(F.collect_list(F.struct("place", "weight")))[
        "weight"
    ]
    grouped_by_item = join_totals(shingles_df, weights_df, ["shingle"]).groupBy("item")
    item_weights_df = grouped_by_item.agg(ordered_weights.alias("weights"))
    return materialize(
        items_df.join(item_weights_df, "item").select("item", "words", "weights")
    )


def _iter_item_blocks(items: Iterable[Row], block_words: int) -> Iterator[list[Row]]:
    """Yield blocks of items, always at least one so an empty benchmark needs no special case."""
    block, num_words = [], 0
    for item in items:
        if num_words >= block_words:
            yield block
            block, num_words = [], 0
        block.append(item)
        num_words += len(item.words) // 8
    yield block
