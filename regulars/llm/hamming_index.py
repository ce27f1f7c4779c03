"""Multi-index hashing (Norouzi et al., 2012) for Hamming radius search over 64-bit codes."""

import numpy as np

from regulars.llm.batches import lengths_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)


class HammingIndex:
    """An exact index for finding all codes within Hamming distance `radius` of a query.

    Two such codes differ by at most `radius // 4` bits in at least one of their four blocks. Each
    block has a table that indexes a code under every value within that distance of its own, so a
    search takes four lookups and has no false negatives.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes = codes
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        for block in _split_into_blocks(codes):
            buckets = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(buckets, minlength=len(_BLOCK_VALUES))
            postings = (np.argsort(buckets) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (sizes > 0, lengths_to_offsets(sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, code indices) of all pairs within the radius. Pairs may repeat."""
        pairs = []
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            buckets = block[query_idx].astype(np.int64)
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            query_idx = np.repeat(query_idx, sizes)
            code_idx = postings[concat_ranges(starts, sizes)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._codes[code_idx])
                <= self._radius
            )
            pairs.append((query_idx[is_match], code_idx[is_match]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _split_into_blocks(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
