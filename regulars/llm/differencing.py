"""Karmarkar-Karp multiway partitioning, used to bin-pack items into fixed-capacity windows."""

import heapq
import math
from collections.abc import Sequence

# Windows that reach this fill ratio are finalised. Items in the other windows are repacked.
MIN_FILL_RATIO = 0.95

_Window = tuple[int, list[int]]


def partition_balanced(
    lengths: Sequence[int], indices: Sequence[int], num_windows: int
) -> list[_Window]:
    """Split `indices` into at most `num_windows` balanced (load, indices) windows by `lengths`.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between their maximum and minimum load are merged until one remains, pairing the heaviest
    windows with the lightest so that the imbalances cancel out. Each partition is stored as a heap
    of its non-empty windows.
    """
    partitions = [(-lengths[i], i, lengths[i], [(lengths[i], [i])]) for i in indices]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Empty windows pair with the other side's heaviest, so only the lightest need merging.
        overlap = range(len(windows) + len(other_windows) - num_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = [heapq.heappop(other_windows) for _ in overlap][::-1]
        merged = [
            (a + b, a_items + b_items)
            for (a, a_items), (b, b_items) in zip(ascending, descending)
        ]
        for window in other_windows + merged:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items with positive `lengths` and return the item indices in each window.

    Starts from the lower bound on the number of windows. While any window exceeds `capacity`, the
    well-filled ones are finalised and the remaining items are rebalanced with more extra windows.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than the capacity of {capacity}")
    packed, remaining, extra_windows = [], range(len(lengths)), 0
    while True:
        min_windows = math.ceil(sum(lengths[i] for i in remaining) / capacity)
        windows = partition_balanced(lengths, remaining, min_windows + extra_windows)
        if all(load <= capacity for load, _ in windows):
            return packed + [indices for _, indices in windows]
        remaining = []
        for load, indices in windows:
            if MIN_FILL_RATIO * capacity <= load <= capacity:
                packed.append(indices)
            else:
                remaining += indices
        extra_windows += 1 + extra_windows // 4
