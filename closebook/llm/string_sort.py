"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all partitions."""

import numpy as np

from closebook.llm.arrays import has_equal_neighbour, is_run_start


def sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array.

    Each LCP entry is the number of leading bytes a sorted row shares with the previous row.
    """
    n_rows, width = strings.shape
    padded = np.zeros((n_rows, width // 8 * 8 + 8), np.uint8)
    padded[:, :width] = strings
    order = _multikey_quicksort(padded.view(">u8").astype(np.uint64))

    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, width] = True
    lcp = np.zeros(n_rows, np.int64)
    lcp[1:] = mismatches.argmax(axis=1)
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the row sort order, using three-way partitioning on one column at a time.

    Only rows equal to the pivot advance to the next column.
    """
    n_rows, width = keys.shape
    order = np.arange(n_rows)
    active = np.arange(n_rows)
    partition = np.zeros(n_rows, np.int64)
    depth = np.zeros(n_rows, np.int64)
    rng = np.random.default_rng(0)
    while len(active):
        starts = np.flatnonzero(is_run_start(partition))
        sizes = np.diff(starts, append=len(active))
        rows = order[active]
        key = keys[rows, depth]
        pivot = np.repeat(key[starts + rng.integers(sizes)], sizes)

        partition = np.repeat(3 * starts, sizes) + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition, kind="stable")
        order[active] = rows[permutation]
        partition = partition[permutation]
        depth = (depth + (key == pivot))[permutation]

        unsorted = has_equal_neighbour(partition) & (depth < width)
        active = active[unsorted]
        partition = partition[unsorted]
        depth = depth[unsorted]
    return order
