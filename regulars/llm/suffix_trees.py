"""Word-level sparse suffix trees: minimizer-based suffix sampling and repeat detection."""

import numpy as np
import pyarrow as pa

from regulars.llm.batches import TokenizedTexts, hash_ngrams

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def get_prefix_length(window: int) -> int:
    """Return how many words of a selected suffix are guaranteed to lie within its window."""
    return window // 3 + 1


class MinimizerSuffixes:
    """The minimizers of a batch of texts: for each window, the suffix with the lowest prefix hash.

    `places` holds the suffixes' start positions, `prefixes` their prefix hashes and `owners` their
    text indices. `starts` and `ends` give the span covered by all windows that select each suffix.
    """

    def __init__(self, words: TokenizedTexts, window: int):
        self.hashes = words.hashes()
        prefixes = hash_ngrams(self.hashes, get_prefix_length(window))
        # Rank suffixes by the low 32 bits of the hash, breaking ties by leftmost position.
        ranks = prefixes << 32 | np.arange(len(prefixes), dtype=np.uint64)
        window_starts = words.run_starts(window)
        min_ranks = _sliding_minimum(ranks, window - get_prefix_length(window) + 1)[
            window_starts
        ]
        positions = (min_ranks & _POSITION_MASK).astype(np.int64)
        is_first = np.diff(positions, prepend=-1) != 0
        is_last = np.diff(positions, append=-1) != 0
        self.places = positions[is_first]
        self.starts = window_starts[is_first]
        self.ends = window_starts[is_last] + window
        self.prefixes = prefixes[self.places].view(np.int64)
        self.owners = np.searchsorted(words.bounds, self.places, side="right") - 1


class CompactTrie:
    """A compact trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    The LCP of two adjacent leaves is the depth of their lowest common ancestor, so a node is a
    maximal interval of leaves with no smaller LCP inside it (Abouelhoda et al., 2004).
    """

    def __init__(self, paths: np.ndarray):
        """Build the trie from one row of positive word ids per leaf, padded with at least one 0."""
        self._order = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        sorted_paths = paths[self._order]
        mismatches = (sorted_paths[1:] != sorted_paths[:-1]) | (sorted_paths[1:] == 0)
        self._depths = np.concatenate([[0], mismatches.argmax(axis=1)])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at least `depth` deep, or its own id if none."""
        nodes = np.empty(len(self._order), np.int64)
        nodes[self._order] = np.cumsum(self._depths < depth)
        return nodes


def repeated_spans(leaves: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the span of each leaf's `words` that is covered by repeats of `window` words.

    `leaves` must contain complete subtrees. A leaf's suffix starts at offset `before` in its words.
    Leaves under a node of depth d share d words. If they also share a node in the trie of their
    reversed left contexts, the repeat length is the sum of the two depths. A leaf with null `words`
    is already known to be fully covered.
    """
    known_repeats = leaves.select(["key", "start", "end"]).filter(
        leaves["words"].is_null()
    )
    if not len(leaves := leaves.filter(leaves["words"].is_valid())):
        return known_repeats
    words = TokenizedTexts(leaves["words"])
    word_ids = words.strings().dictionary_encode().indices.to_numpy() + np.int32(1)
    left_lengths = leaves["before"].to_numpy()
    right_lengths = words.counts - left_lengths
    positions = words.bounds[:-1] + left_lengths
    forward_trie = CompactTrie(_build_paths(word_ids, positions, right_lengths, step=1))
    backward_trie = CompactTrie(
        _build_paths(word_ids, positions - 1, left_lengths, step=-1)
    )

    # All windows of a leaf overlap, so the outermost repeated windows bound the covered span.
    left_extent = np.zeros_like(left_lengths)
    right_extent = np.zeros_like(left_lengths)
    for depth in range(get_prefix_length(window), window + 1):
        eligible = np.flatnonzero(
            (right_lengths >= depth) & (left_lengths >= window - depth)
        )
        nodes = forward_trie.nodes_at(depth) << 32 | backward_trie.nodes_at(
            window - depth
        )
        _, inverse, leaf_counts = np.unique(
            nodes[eligible], return_inverse=True, return_counts=True
        )
        repeated = eligible[leaf_counts[inverse] > 1]
        left_extent[repeated] = np.maximum(left_extent[repeated], window - depth)
        right_extent[repeated] = depth

    suffix_starts = leaves["start"].to_numpy() + left_lengths
    spans = {
        "key": leaves["key"],
        "start": suffix_starts - left_extent,
        "end": suffix_starts + right_extent,
    }
    return pa.concat_batches(
        [
            known_repeats,
            pa.record_batch(spans, known_repeats.schema).filter(right_extent > 0),
        ]
    )


def _build_paths(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    depths = np.arange(lengths.max() + 1)
    paths = word_ids.take(starts[:, None] + step * depths, mode="clip")
    paths[depths >= lengths[:, None]] = 0
    return paths


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
