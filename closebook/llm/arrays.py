"""Runs, ranges and hashes over flat numpy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that scatters bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each piece; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Whether each value equals the one before or the one after."""
    equal = ~is_run_start(values)
    equal[:-1] |= equal[1:]
    return equal


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Half-open intervals in order, with those that overlap united and the empty ones left out."""
    order = np.argsort(starts)
    order = order[starts[order] < stops[order]]
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Whether each position below `size` lies in one of the half-open intervals."""
    edges = np.column_stack(merge_intervals(starts, stops)).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most, or that hold a single element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return combined
