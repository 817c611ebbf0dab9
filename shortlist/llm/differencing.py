"""Pack items into windows of nearly equal load using Karmarkar-Karp multiway differencing."""

import heapq
from collections.abc import Sequence

# A window's load and item indices. A partial partition is a heap of its non-empty windows.
_Window = tuple[int, list[int]]


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Group item indices into windows whose total size does not exceed ``capacity``.

    The number of windows starts at a lower bound. While any window is over capacity, it increases
    by the number of windows needed to hold the overflow.
    """
    if not sizes:
        return []
    if max(sizes) > capacity:
        raise ValueError(
            f"An item of size {max(sizes)} does not fit a window of {capacity}"
        )
    num_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes), 1
    )
    while True:
        windows = partition_balanced(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return sorted(sorted(items) for _, items in windows)
        num_windows += -(-overflow // capacity)


def partition_balanced(sizes: Sequence[int], num_windows: int) -> list[_Window]:
    """Partition one or more items into at most ``num_windows`` windows of nearly equal load.

    Each item starts in its own partition. The two partitions with the largest difference between
    their maximum and minimum load are repeatedly merged, so that the differences cancel out.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(
            max_load,
            other_max_load,
            _merge_partitions(windows, other_windows, num_windows),
        )
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, windows))
    return queue[0][-1]


def _merge_partitions(
    windows: list[_Window], other_windows: list[_Window], num_windows: int
) -> int:
    """Merge into ``windows``, pairing the heaviest windows of each side with the other's lightest.

    Empty windows are not stored, so the cost scales with the smaller side. Returns the maximum load
    among the windows that received items from both sides.
    """
    other_windows.sort()
    num_pairs = max(len(windows) + len(other_windows) - num_windows, 0)
    lightest = [heapq.heappop(windows) for _ in range(num_pairs)]
    max_load = 0
    for (load, items), (other_load, other_items) in zip(
        reversed(lightest), other_windows
    ):
        heapq.heappush(windows, (load + other_load, items + other_items))
        max_load = max(max_load, load + other_load)
    for window in other_windows[num_pairs:]:
        heapq.heappush(windows, window)
    return max_load
