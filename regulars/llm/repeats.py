"""Remove passages that occur more than once, using prefix-partitioned suffix trees.

A full suffix tree would shuffle every word once per word in a window. This tree is sparse: each
window selects one suffix, its minimizer, based only on content. Equal windows therefore select
equal suffixes, and adjacent windows usually share one. No repeat is missed, and only about one
suffix in twelve is needed.

1. Count the prefixes. A prefix that occurs once has no internal node below it and is dropped.
2. Partition by the remaining prefixes, extending each from one word until its suffixes fit in a
   task's memory. If a prefix is still too frequent, each of its windows becomes a separate suffix
   with the full window as its prefix.
3. Build each group's subtree. Its deep internal nodes are the right-maximal repeats, which the
   words preceding their leaves extend to maximal repeats. This step compares words, not hashes.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    join_words,
    map_slices,
    map_whole_groups,
    concat_ranges,
    hash_ngrams,
    iter_text_slices,
)
from regulars.llm.columns import ROW_KEY_TYPE, row_key, text_or_empty
from regulars.llm.suffix_trees import (
    MinimizerSuffixes,
    get_prefix_length,
    repeated_spans,
)
from regulars.sources.scratch import materialize

_MAX_CACHED_LEAVES = 200_000

_SELECTED_PREFIX_SCHEMA = f"key {ROW_KEY_TYPE}, prefix bigint"
_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, start bigint, end bigint"
_LEAF_SCHEMA = f"{_SPAN_SCHEMA}, group bigint, before bigint, words string"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, group_limit: int = 20_000
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs at another position in the input.

    Returns per row: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined by single
    spaces) and `removed` (spans as zero-based, end-exclusive word offsets). All occurrences are
    removed, including the first. `group_limit` caps the leaves per subtree and does not affect the
    result.

    A null text has no words. Rows with null or duplicate ids are separate documents, so duplicate
    rows count as repeats of each other. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1 or group_limit < 2:
        raise ValueError("window must be at least 1, and group_limit at least 2")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    selected_prefixes = map_slices(
        texts, partial(_select_prefixes, window=window), _SELECTED_PREFIX_SCHEMA
    )
    candidates = (
        selected_prefixes.join(
            assign_prefix_groups(texts, window, group_limit), "prefix"
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("prefix", "group")).alias("wanted"))
    )
    # Spark shuffles the texts once and reuses the exchange for this join and the final one.
    leaves = texts.join(candidates, "key").mapInArrow(
        partial(_build_leaves, window=window), _LEAF_SCHEMA
    )
    spans = map_whole_groups(
        leaves, partial(repeated_spans, window=window), _SPAN_SCHEMA, group_limit
    )
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return map_slices(
        texts.join(spans_by_key, "key", "left"), _remove_spans, _RESULT_SCHEMA
    )


def assign_prefix_groups(texts: DataFrame, window: int, group_limit: int) -> DataFrame:
    """Assign each repeated full-length `prefix` a `group`: its shortest sub-prefix that fits the limit.

    The group is null if even the full-length prefix has more than `group_limit` suffixes.
    """
    lengths = [
        length for length in (1, 2, 4) if length < get_prefix_length(window)
    ] or [1]
    prefix_cols = [f"first_{length}" for length in lengths]
    schema = ", ".join(["prefix bigint", *(f"{name} int" for name in prefix_cols)])
    extract_paths = partial(_extract_prefix_paths, window=window, lengths=lengths)
    counts = (
        map_slices(texts.select("text"), extract_paths, schema)
        .groupBy("prefix", *prefix_cols)
        .count()
    )
    repeated = materialize(counts.filter(F.col("count") > 1))
    oversized = materialize(
        repeated.select(F.explode(F.array(*prefix_cols)).alias("beginning"), "count")
        .groupBy("beginning")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") > group_limit)
    )
    for name in prefix_cols:
        repeated = repeated.join(oversized.toDF(name, f"{name}_crowd"), name, "left")
    short_prefixes = [
        F.when(F.isnull(f"{name}_crowd"), F.col(name)) for name in prefix_cols
    ]
    full_prefix = F.when(F.col("count") <= group_limit, F.col("prefix"))
    return materialize(
        repeated.select(
            "prefix", F.coalesce(*short_prefixes, full_prefix).alias("group")
        )
    )


def _extract_prefix_paths(
    batch: pa.RecordBatch, window: int, lengths: list[int]
) -> pa.RecordBatch:
    suffixes = MinimizerSuffixes(TokenizedTexts(batch["text"]), window)
    short_prefixes = {
        f"first_{length}": hash_ngrams(suffixes.hashes, length)[suffixes.places].astype(
            np.int32
        )
        for length in lengths
    }
    return pa.record_batch({"prefix": suffixes.prefixes, **short_prefixes})


def _select_prefixes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    suffixes = MinimizerSuffixes(TokenizedTexts(batch["text"]), window)
    return pa.record_batch(
        {"key": batch["key"].take(suffixes.owners), "prefix": suffixes.prefixes}
    )


def _build_leaves(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate suffixes with their context words, dropping redundant text before the shuffle.

    Two equal leaves form an internal node as deep as their length, so any further copies in a task
    are known repeats. These are emitted with null words and spread over arbitrary groups to avoid
    skew.
    """
    phrase_counts = Counter()

    def nullify_extra_copy(phrase: bytes) -> bytes | None:
        if len(phrase_counts) > _MAX_CACHED_LEAVES:
            phrase_counts.clear()
        phrase_counts[phrase] += 1
        return phrase if phrase_counts[phrase] <= 2 else None

    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][row_slice])
            keys = batch["key"][row_slice]
            starts, ends, left_lengths, groups = _locate_leaves(
                words, batch["wanted"][row_slice].flatten(), window
            )
            phrases = pa.array(
                map(nullify_extra_copy, words.phrases(starts, ends)), pa.string()
            )
            text_indices = words.owners()[starts]
            yield pa.record_batch(
                {
                    "key": keys.take(text_indices),
                    "start": starts - words.bounds[text_indices],
                    "end": ends - words.bounds[text_indices],
                    "group": pc.if_else(phrases.is_valid(), groups, ends << 32),
                    "before": left_lengths,
                    "words": phrases,
                }
            )


def _locate_leaves(
    words: TokenizedTexts, candidates: pa.StructArray, window: int
) -> np.ndarray:
    """Return a four-row array of the leaves' starts, ends, left context lengths and groups."""
    suffixes = MinimizerSuffixes(words, window)
    match_indices = pc.index_in(suffixes.prefixes, candidates.field("prefix"))
    groups = candidates.field("group").take(match_indices)
    has_group = groups.is_valid().to_numpy(zero_copy_only=False)
    left_lengths = suffixes.places - suffixes.starts
    leaves = np.stack(
        [suffixes.starts, suffixes.ends, left_lengths, groups.fill_null(0).to_numpy()]
    )

    is_oversized = match_indices.is_valid().to_numpy(zero_copy_only=False) & ~has_group
    window_counts = suffixes.ends - suffixes.starts - window + 1
    starts = concat_ranges(suffixes.starts[is_oversized], window_counts[is_oversized])
    window_hashes = hash_ngrams(suffixes.hashes, window, starts).view(np.int64)
    return np.hstack(
        [
            leaves[:, has_group],
            np.stack([starts, starts + window, 0 * starts, window_hashes]),
        ]
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    spans = batch["spans"].flatten()
    text_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0)
    )
    start_counts, end_counts = (
        np.bincount(
            text_offsets + spans.field(boundary).to_numpy(),
            minlength=len(words.sizes) + 1,
        )
        for boundary in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    output_offsets = lengths_to_offsets(~is_removed)[words.bounds]
    return pa.record_batch(
        {
            "doc_id": batch["key"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(output_offsets),
            "text": join_words(words.strings().filter(~is_removed), output_offsets),
            "removed": _find_marked_spans(is_removed, words),
        }
    )


def _find_marked_spans(mask: np.ndarray, words: TokenizedTexts) -> pa.Array:
    """Return, for each text, the maximal spans of consecutive words where `mask` is true."""
    text_indices = words.owners()
    labels = np.where(mask, text_indices, -1)
    starts = np.flatnonzero(mask & (np.diff(labels, prepend=-1) != 0))
    ends = np.flatnonzero(mask & (np.diff(labels, append=-1) != 0)) + 1
    text_offsets = words.bounds[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, words.bounds))
