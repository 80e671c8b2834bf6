"""Use minimizers to prune windows that cannot be duplicates, sampling a fraction of all positions.

A window's anchor, or minimizer, is its n-gram with the smallest hash (Roberts et al., 2004). It
depends only on the window's content, so identical windows have identical anchors, and a window
whose anchor occurs once in the corpus is unique. Adjacent windows usually share an anchor. There
are no false negatives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    has_equal_neighbour,
    is_run_start,
)
from closebook.llm.bundles import (
    MESSAGE_SCHEMA,
    Bundle,
    BundledCorpus,
    pack_messages,
    reply_by_shard,
    shard_count,
    assign_shards,
    unpack_messages,
)
from closebook.llm.texts import Texts

# Windows starting at positions `first` through `last` share the anchor at position `anchor`.
RUN_DTYPE = np.dtype([("anchor", "i8"), ("first", "i8"), ("last", "i8")])
FINGERPRINT_DTYPE = np.dtype("u8")

# Windows are ranked in cache-sized tiles, with the position packed into the rank's low bits.
_TILE_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


def find_anchor_runs(
    ngrams: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> np.ndarray:
    """Group all windows of `window` tokens into runs that share an anchor.

    Windows never cross the document boundaries in `offsets`. `ngrams[i]` is a value computed from
    the `ngram_size` tokens starting at position i.
    """
    ngrams_per_window = window - ngram_size + 1
    num_windows = offsets[-1] - window + 1
    is_valid = interval_mask(offsets[:-1], offsets[1:] - window + 1, offsets[-1])
    positions = np.arange(_TILE_SIZE + ngrams_per_window, dtype=np.uint64)
    results = [np.empty(0, RUN_DTYPE)]
    for start in range(0, num_windows, _TILE_SIZE):
        size = min(_TILE_SIZE, num_windows - start)
        ranks = (
            ngrams[start : start + size + ngrams_per_window - 1] * GOLDEN_RATIO_64
        ) & ~_POSITION_MASK
        minima = _sliding_minimum(ranks | positions[: len(ranks)], ngrams_per_window)
        anchors = np.where(
            is_valid[start : start + size], minima & _POSITION_MASK, _POSITION_MASK
        )
        run_starts = np.flatnonzero(is_run_start(anchors))
        runs = np.empty(len(run_starts), RUN_DTYPE)
        runs["anchor"], runs["first"] = start + anchors[run_starts], start + run_starts
        runs["last"] = start + np.append(run_starts[1:], size) - 1
        results.append(runs[anchors[run_starts] != _POSITION_MASK])
    return np.concatenate(results)


def find_duplicate_anchors(
    bundles: BundledCorpus,
    fingerprint_fn: Callable[[Texts], np.ndarray],
    estimated_count: float,
) -> DataFrame:
    """Return replies listing each bundle's anchor fingerprints that are duplicated in the corpus.

    `fingerprint_fn` computes a bundle's anchor fingerprints. `estimated_count` is the approximate
    total number of anchors.
    """
    num_shards = shard_count(estimated_count)

    def emit_fingerprints(bundle: Bundle) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(fingerprint_fn(bundle.texts), return_counts=True)
        fingerprints = np.repeat(distinct, np.minimum(counts, 2))
        yield pack_messages(
            fingerprints, assign_shards(fingerprints, num_shards), bundle.number
        )

    def find_duplicates(
        fingerprints: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(fingerprints)
        duplicate_indices = order[has_equal_neighbour(fingerprints[order])]
        return fingerprints[duplicate_indices], senders[duplicate_indices]

    return reply_by_shard(
        bundles.visit(emit_fingerprints, MESSAGE_SCHEMA),
        FINGERPRINT_DTYPE,
        find_duplicates,
    )


def is_in_replies(fingerprints: np.ndarray, replies: pa.Array) -> np.ndarray:
    """Return a mask of the fingerprints that appear in a bundle's replies."""
    reply_fingerprints = pa.array(unpack_messages(replies, FINGERPRINT_DTYPE).copy())
    return pc.is_in(fingerprints, value_set=reply_fingerprints).to_numpy(
        zero_copy_only=False
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
