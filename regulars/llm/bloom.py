"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

Counts are quantised into geometrically growing levels, and a key is inserted once for every level
its count reaches. A lookup probes successive levels until the first miss. The level is therefore
never underestimated, and is overestimated only at the filter's false positive rate.
"""

import math
from itertools import accumulate

import numpy as np

from regulars.llm.batches import GOLDEN_RATIO_64, mix64

LEVEL_GROWTH_FACTOR = 1.5

# Minimum count for each level. Level 0 represents absent keys.
LEVEL_STARTS = np.array(
    list(
        accumulate(
            range(100),
            lambda start, _: max(start + 1, math.floor(start * LEVEL_GROWTH_FACTOR)),
        )
    ),
    float,
)
_MAX_LEVEL = len(LEVEL_STARTS) - 2

# Estimated count for each level: the geometric mean of its bounds.
LEVEL_COUNTS = np.sqrt(LEVEL_STARTS[:-1] * (LEVEL_STARTS[1:] - 1))

# All bits of an entry are in the same 64-bit word, so a probe costs a single memory access.
_BITS_SET_PER_ENTRY = 5


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a uint64 bitset sized for `keys`. 12 bits per entry give about 1% false positives."""
    levels = np.searchsorted(LEVEL_STARTS, counts, side="right") - 1
    bitset = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        reaches_level = levels >= level
        keys = keys[reaches_level]
        levels = levels[reaches_level]
        np.bitwise_or.at(bitset, *_compute_bit_masks(keys, level, len(bitset)))
    return bitset


def probe_levels(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key, as an index into `LEVEL_COUNTS`."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _compute_bit_masks(
            keys[active_indices], level, len(bitset)
        )
        active_indices = active_indices[bitset[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _compute_bit_masks(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks
