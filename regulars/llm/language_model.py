"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

The filter is hash-partitioned into slices of bounded size, so it scales with the corpus. A model
within the size limit is broadcast and texts are scored without a shuffle. For larger models, texts
are batched into bundles and each bundle's distinct n-grams are shuffled to the matching slices.
Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    hash_ngrams,
    iter_text_slices,
)
from regulars.llm.bloom import LEVEL_COUNTS, build_filter, probe_levels
from regulars.llm.columns import select_id_and_text, estimate_num_partitions
from regulars.sources.scratch import materialize, create_scratch_dir

# Bytes of text per bundle. N-grams are deduplicated within a bundle before the shuffle.
BUNDLE_BYTES = 8 << 20

_START, _END = np.uint64(1), np.uint64(2)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_KEYS_SCHEMA = "slice long, tokens binary, phrases binary"
_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, token_counts binary, phrase_counts binary"
_RESPONSE_FIELDS = {
    "token_levels": pa.binary(),
    "phrase_levels": pa.binary(),
    "exact": pa.binary(),
}
_SLICE_SCHEMA = "slice long, filter binary, tokens binary, counts binary, n_tokens long, n_distinct long"
_EMPTY_SLICE = {"slice": None, "filter": bytes(8), "tokens": b"", "counts": b""}

# Parquet readers load a whole row group, which by default has at least 100 rows of any size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class ModelMetadata:
    """Model parameters and corpus statistics that tasks need in addition to the slices."""

    order: int
    smoothing: float
    slices: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `slices` holds the filter, plus exact counts for the unigram baseline only."""

    shape: ModelMetadata
    slices: DataFrame
    size_bytes: int


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    smoothing: float = 100.0,
    bits_per_entry: int = 12,
    slice_bytes: int = 32 << 20,
) -> LanguageModel:
    """Count all n-grams up to `order`, with no frequency cutoff, and store the quantised counts.

    Tokens are the ASCII-lowercased words plus an end-of-text token. The model has one slice per
    `slice_bytes // order` bytes of text. A model fitted on an empty corpus scores every text as 0.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    num_slices = estimate_num_partitions(docs, slice_bytes // order)
    slices = materialize(
        select_id_and_text(docs)
        .mapInArrow(
            partial(_count_ngrams, order=order, slices=num_slices), _COUNTS_SCHEMA
        )
        .groupBy("slice")
        .applyInArrow(lambda table: _build_slice(table, bits_per_entry), _SLICE_SCHEMA)
    )
    row_bytes = sum(F.length(column) for column in ("filter", "tokens", "counts"))
    totals = slices.agg(
        F.sum("n_tokens"), F.sum("n_distinct"), F.sum(row_bytes)
    ).first()
    num_tokens, vocab_size, size_bytes = (total or 0 for total in totals)
    return LanguageModel(
        ModelMetadata(order, smoothing, num_slices, num_tokens, vocab_size),
        slices,
        size_bytes,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each text.

    `base_score` uses exact unigram counts with add-half smoothing. `score` uses the Bloom filter
    and interpolates each order with the next lower one. The lower order is weighted by `smoothing`
    times the square root of the context count, which approximates the number of distinct
    successors in Witten-Bell smoothing.

    Null or empty texts are scored as a single end token. Rows with null or duplicate ids are scored
    normally, extra columns are ignored, and empty input produces empty output.
    """
    if model.size_bytes <= broadcast_bytes:
        return _score_by_broadcast(select_id_and_text(docs), model.slices, model.shape)
    return _score_by_shuffle(select_id_and_text(docs), model.slices, model.shape)


class _HashedNgrams:
    """Hashed n-grams for a batch of texts: one row per order, one column per text start or token.

    Unigram token keys are odd and all other keys are even.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        self.n_tokens = words.counts + 1
        offsets = lengths_to_offsets(order + self.n_tokens)
        padded_hashes = np.full(offsets[-1], _START)
        padded_hashes[concat_ranges(offsets[:-1] + order, words.counts)] = (
            words.hashes()
        )
        padded_hashes[offsets[1:] - 1] = _END
        ends = concat_ranges(offsets[:-1] + order, self.n_tokens + 1)
        self.starts = lengths_to_offsets(self.n_tokens + 1)[:-1]
        self.is_token = np.ones(len(ends), bool)
        self.is_token[self.starts] = False
        self.keys = np.stack(
            [hash_ngrams(padded_hashes, n)[ends - n] << 1 for n in range(1, order + 1)]
        )
        self.keys[0] |= self.is_token

    def scores(
        self, levels: np.ndarray, exact_counts: np.ndarray, metadata: ModelMetadata
    ) -> dict[str, np.ndarray]:
        """Score each text from the filter `levels` of `keys` and the `exact_counts` of `keys[0]`."""
        smoothed_total = metadata.tokens + 0.5 * (metadata.distinct_tokens + 1)
        counts = LEVEL_COUNTS[levels[0]]
        probs = (counts + 0.5) / smoothed_total
        for ngram_levels in levels[1:]:
            context_counts = np.roll(counts, 1)
            # An n-gram's count cannot exceed its prefix's or suffix's, ruling out many false positives.
            counts = np.minimum(
                LEVEL_COUNTS[ngram_levels], np.minimum(counts, context_counts)
            )
            lower_order_weight = metadata.smoothing * np.sqrt(context_counts + 1)
            probs = (counts + lower_order_weight * probs) / (
                context_counts + lower_order_weight
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(self.is_token, values, 0), self.starts)

        return {
            "n_tokens": self.n_tokens,
            "n_known": sum_per_text(exact_counts > 0),
            "base_score": sum_per_text(np.log10((exact_counts + 0.5) / smoothed_total)),
            "score": sum_per_text(np.log10(np.minimum(probs, 1))),
        }


class _PartitionedKeys:
    """Sorted, distinct keys partitioned by slice, with one row per non-empty slice.

    Unigrams (`tokens`) keep their full keys because their counts must be exact. All other n-grams
    (`phrases`) are truncated to 32 bits, since the collision rate within a slice is lower than the
    filter's false positive rate.
    """

    def __init__(self, keys: np.ndarray, slices: int):
        slice_ids = ((keys >> 32) * np.uint64(slices) >> 32).view(np.int64)
        offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=slices))
        self._single = (keys & 1).astype(bool)
        self._token_bounds = lengths_to_offsets(self._single)[offsets]
        self._phrase_bounds = offsets - self._token_bounds
        self.columns = {
            "slice": slice_ids[offsets[:-1]],
            "tokens": self.of_tokens(keys),
            "phrases": self.of_phrases((keys >> 1).astype(np.uint32)),
        }

    def of_tokens(self, values: np.ndarray) -> pa.Array:
        return to_binary_array(values[self._single], self._token_bounds)

    def of_phrases(self, values: np.ndarray) -> pa.Array:
        return to_binary_array(values[~self._single], self._phrase_bounds)

    def merged(
        self, token_values: np.ndarray, phrase_values: np.ndarray | int
    ) -> np.ndarray:
        """Merge token and phrase values back into the original key order."""
        values = np.empty(len(self._single), token_values.dtype)
        values[self._single], values[~self._single] = token_values, phrase_values
        return values


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, slices: int
) -> Iterator[pa.RecordBatch]:
    for bundle in _iter_bundles(batches, BUNDLE_BYTES):
        keys, counts = np.unique_counts(_HashedNgrams(bundle["text"], order).keys)
        partitioned = _PartitionedKeys(keys, slices)
        counts = counts.astype(np.uint32)
        yield pa.record_batch(
            partitioned.columns
            | {
                "token_counts": partitioned.of_tokens(counts),
                "phrase_counts": partitioned.of_phrases(counts),
            }
        )


def _iter_bundles(
    batches: Iterable[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], bundle_bytes)
    )


def _totals(keys: np.ndarray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sum `counts` by key and return the sorted distinct keys with their totals."""
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    counts = from_binary_array(counts, np.uint32)[sort_idx]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts, group_starts, dtype=np.int64)


def _build_slice(partials: pa.Table, bits_per_entry: int) -> pa.Table:
    tokens, token_counts = _totals(
        from_binary_array(partials["tokens"], np.uint64), partials["token_counts"]
    )
    phrases, phrase_counts = _totals(
        from_binary_array(partials["phrases"], np.uint32), partials["phrase_counts"]
    )
    bloom_filter = build_filter(
        np.append(tokens, phrases),
        np.append(token_counts, phrase_counts),
        bits_per_entry,
    )
    row = {
        "slice": partials["slice"][0].as_py(),
        "filter": bloom_filter.tobytes(),
        "tokens": tokens.tobytes(),
        "counts": token_counts.tobytes(),
        "n_tokens": int(token_counts.sum()),
        "n_distinct": len(tokens),
    }
    return pa.Table.from_pylist([row])


def _lookup_in_slice(slice_row: dict, request: dict) -> dict[str, bytes]:
    """Look up the filter levels and exact token counts for one `_PartitionedKeys` row in a slice."""
    vocab, tokens = (
        np.frombuffer(row["tokens"], np.uint64) for row in (slice_row, request)
    )
    keys = np.append(tokens, np.frombuffer(request["phrases"], np.uint32))
    levels = probe_levels(np.frombuffer(slice_row["filter"], np.uint64), keys).tobytes()
    indices = np.searchsorted(vocab, tokens)
    in_vocab = indices < np.searchsorted(vocab, tokens, side="right")
    exact_counts = np.zeros(len(tokens), np.int64)
    exact_counts[in_vocab] = np.frombuffer(slice_row["counts"], np.int64)[
        indices[in_vocab]
    ]
    return {
        "token_levels": levels[: len(tokens)],
        "phrase_levels": levels[len(tokens) :],
        "exact": exact_counts.tobytes(),
    }


def _score_bundle(
    bundle: pa.RecordBatch,
    metadata: ModelMetadata,
    lookup: Callable[[pa.Table], pa.Table],
) -> pa.RecordBatch:
    """Score a bundle. `lookup` must return one response per `_PartitionedKeys` row, in order."""
    ngrams = _HashedNgrams(bundle["text"], metadata.order)
    keys, inverse_idx = np.unique(ngrams.keys, return_inverse=True)
    partitioned = _PartitionedKeys(keys, metadata.slices)
    responses = lookup(pa.table(partitioned.columns))
    levels = partitioned.merged(
        from_binary_array(responses["token_levels"], np.uint8),
        from_binary_array(responses["phrase_levels"], np.uint8),
    )
    exact_counts = partitioned.merged(
        from_binary_array(responses["exact"], np.int64), 0
    )
    scores = ngrams.scores(levels[inverse_idx], exact_counts[inverse_idx[0]], metadata)
    return pa.record_batch({"doc_id": bundle["doc_id"], **scores})


def _score_by_broadcast(
    texts: DataFrame, slices: DataFrame, metadata: ModelMetadata
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    broadcasts = {
        row.slice: sc.broadcast(row.asDict()) for row in slices.toLocalIterator()
    }

    def get_slice(slice_id):
        return broadcasts[slice_id].value if slice_id in broadcasts else _EMPTY_SLICE

    def lookup(requests):
        return pa.Table.from_pylist(
            [_lookup_in_slice(get_slice(r["slice"]), r) for r in requests.to_pylist()]
        )

    def score_batches(batches):
        return (
            _score_bundle(bundle, metadata, lookup)
            for bundle in _iter_bundles(batches, BUNDLE_BYTES // 4)
        )

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, slices: DataFrame, metadata: ModelMetadata
) -> DataFrame:
    """Score via a shuffle, with at most one request per bundle and slice to avoid hot-key skew."""
    response_schema = pa.schema(
        {"bundle": pa.int64(), "slice": pa.int64()} | _RESPONSE_FIELDS
    )

    def build_requests(batches):
        for row in _iter_rows(batches):
            keys, _ = np.unique_counts(
                _HashedNgrams(
                    _deserialize_bundle(row["texts"])["text"], metadata.order
                ).keys
            )
            columns = _PartitionedKeys(keys, metadata.slices).columns
            bundle_ids = np.full_like(columns["slice"], row["bundle"])
            yield pa.record_batch(columns | {"bundle": bundle_ids})

    def process_requests(batches):
        current_slice = _EMPTY_SLICE
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["bundle"] is None:
                    current_slice = row
                else:
                    slice_row = (
                        current_slice
                        if current_slice["slice"] == row["slice"]
                        else _EMPTY_SLICE
                    )
                    responses.append(row | _lookup_in_slice(slice_row, row))
            yield pa.RecordBatch.from_pylist(responses, response_schema)

    def score_group(bundle, responses):
        scored = _score_bundle(
            _deserialize_bundle(bundle["texts"][0].as_py()),
            metadata,
            lambda _: responses.sort_by("slice"),
        )
        return pa.Table.from_batches([scored])

    bundles = _materialize_bundles(texts)
    responses = (
        bundles.mapInArrow(build_requests, f"{_KEYS_SCHEMA}, bundle long")
        .unionByName(slices, allowMissingColumns=True)
        .repartition("slice")
        .sortWithinPartitions("slice", F.asc_nulls_first("bundle"))
        .mapInArrow(process_requests, from_arrow_schema(response_schema))
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


def _materialize_bundles(texts: DataFrame) -> DataFrame:
    """Serialize batches of consecutive rows into compressed `texts` values with a `bundle` id.

    Bundle boundaries and ids are non-deterministic, so they are written to storage before use.
    """

    def serialize_bundles(batches):
        for bundle in _iter_bundles(batches, BUNDLE_BYTES):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, bundle.schema, options=options) as writer:
                writer.write(bundle)
            yield pa.record_batch({"texts": [sink.getvalue().to_pybytes()]})

    spark = texts.sparkSession
    scratch_dir = create_scratch_dir(spark)
    bundle_id = F.monotonically_increasing_id()
    bundles = texts.mapInArrow(serialize_bundles, "texts binary").withColumn(
        "bundle", bundle_id
    )
    bundles.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(scratch_dir)
    return spark.read.schema(bundles.schema).parquet(scratch_dir)


def _deserialize_bundle(texts: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts).read_next_batch()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
