"""Remove duplicate byte strings using a distributed, sparse suffix array.

A window is `length` consecutive bytes of a document. Instead of one suffix per window, the array
stores the suffix at each window's anchor (see `minimizers`) along with the preceding bytes, its
lead. Two windows are equal if and only if their leads match and their suffixes match up to the end
of the window.

1. Filter out suffixes whose first bytes are unique in the corpus.
2. Range-partition the rest into buckets using sampled boundaries. Ties are broken by position to
   avoid skew, so a passage shared by millions of documents spreads over many normal-sized buckets.
3. Sort each bucket with multikey quicksort, and find duplicate windows from the longest common
   prefix (LCP) of adjacent suffixes.
4. Compare windows across bucket boundaries by a 128-bit hash. Only a window that shares its prefix
   with a bucket's first or last suffix can have a duplicate in another bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, substring

from closebook.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    has_equal_neighbour,
    merge_intervals,
    is_run_start,
)
from closebook.llm.bundles import (
    BUNDLE_BYTES,
    MESSAGE_SCHEMA,
    Bundle,
    BundledCorpus,
    pack_messages,
    reply_by_shard,
    shard_count,
    assign_shards,
    unpack_messages,
)
from closebook.llm.corpus import store, materialize_with_metrics
from closebook.llm.minimizers import (
    find_anchor_runs,
    is_in_replies,
    find_duplicate_anchors,
)
from closebook.llm.string_sort import sort_with_lcp
from closebook.llm.texts import Texts, record_batch

# A suffix's windows start `min_lead` to `max_lead` bytes before its `anchor`. `context` holds their
# bytes, zero-padded so that the anchor is always in the same column. `copies` holds the duplicate
# spans found within the bundle before the shuffle.
_SUFFIXES_SCHEMA = "bundle LONG, anchor LONG, min_lead LONG, max_lead LONG, context BINARY, copies BINARY"
_SPAN_DTYPE = np.dtype([("start", "i4"), ("stop", "i4")])
_EDGE_WINDOW_DTYPE = np.dtype(
    [("digest", "u8", 2), ("bundle", "i8"), ("stretch", _SPAN_DTYPE)]
)
_SUFFIX_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class _WindowShape:
    """Window dimensions: `length` bytes in total, with at least `gram` from the anchor onwards."""

    length: int

    @property
    def gram(self) -> int:
        return max(1, self.length // 3)

    @property
    def lead(self) -> int:
        return self.length - self.gram


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    bucket_suffixes: int = 100_000,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `stop`) and the `kept` bytes,
    which may not be valid UTF-8. All occurrences are removed, including overlapping ones within a
    document and those in duplicate rows. Substrings never cross documents, so a text shorter than
    `length` is unchanged.

    Each bucket holds about `bucket_suffixes` suffixes and uses about 2 KB of memory per suffix.
    """
    if length < 1:
        raise ValueError("length must be positive")
    shape = _WindowShape(length)
    corpus = BundledCorpus(docs, bundle_bytes)
    duplicate_anchors = find_duplicate_anchors(
        corpus,
        lambda texts: _find_anchors(shape, texts)[1],
        2 * corpus.n_bytes / (shape.lead + 2),
    )
    suffixes, metrics = materialize_with_metrics(
        corpus.visit(
            partial(_list_suffixes, shape), _SUFFIXES_SCHEMA, duplicate_anchors
        ),
        suffixes=count("*"),
        windows=expr("sum(max_lead - min_lead + 1)"),
    )

    buckets = suffixes.drop("copies").repartitionByRange(
        max(1, math.ceil(metrics["suffixes"] / bucket_suffixes)),
        substring("context", shape.lead + 1, length),
        "bundle",
        "anchor",
    )
    compare = partial(_compare_in_bucket, shape, shard_count(metrics["windows"]))
    bucket_results = store(
        buckets.mapInArrow(compare, f"{MESSAGE_SCHEMA}, is_edge BOOLEAN")
    )
    edge_matches = reply_by_shard(
        bucket_results.filter("is_edge"), _EDGE_WINDOW_DTYPE, _compare_across_buckets
    )

    duplicate_spans = (
        bucket_results.filter("NOT is_edge")
        .select("target", "contents")
        .union(edge_matches.select("target", "contents"))
        .union(suffixes.filter("copies IS NOT NULL").select("bundle", "copies"))
    )
    schema = "doc_id LONG, n_bytes LONG, spans ARRAY<STRUCT<start: LONG, stop: LONG>>, kept BINARY"
    return corpus.visit(_remove_spans, schema, duplicate_spans)


def _find_anchors(shape: _WindowShape, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows that share an anchor, and a hash of each suffix's first bytes."""
    width = 8 if shape.gram >= 8 else 1
    padded = np.pad(texts.data, (0, width))
    values = np.ndarray(len(texts.data), f"<u{width}", padded, strides=(1,))
    runs = find_anchor_runs(values, texts.offsets, shape.length, shape.gram)
    fingerprints = np.zeros(len(runs), np.uint64)
    for offset in range(0, shape.gram - width + 1, width):
        fingerprints ^= fingerprints >> 32
        fingerprints = (
            fingerprints + values[runs["anchor"] + offset]
        ) * GOLDEN_RATIO_64
    return runs, fingerprints


def _list_suffixes(shape: _WindowShape, bundle: Bundle) -> Iterator[pa.RecordBatch]:
    """Emit candidate duplicate suffixes, combining identical ones before the shuffle."""
    runs, fingerprints = _find_anchors(shape, bundle.texts)
    runs = runs[is_in_replies(fingerprints, bundle.replies)]
    columns = np.arange(-shape.lead, shape.length, dtype=np.int32)
    padded = np.pad(bundle.texts.data, (shape.lead, shape.length))
    context_view = sliding_window_view(padded, len(columns))
    for start in range(0, len(runs), _SUFFIX_BATCH_SIZE):
        batch = runs[start : start + _SUFFIX_BATCH_SIZE]
        leads = (batch["anchor"] - [batch["last"], batch["first"]]).T.astype(
            np.int32, order="C"
        )
        is_used = (columns >= -leads[:, 1:]) & (columns < shape.length - leads[:, :1])
        contexts = context_view[batch["anchor"]] * is_used

        _, group_ids = _matrix_to_texts(
            np.hstack([contexts, leads.view(np.uint8)])
        ).distinct()
        _, first_indices, counts = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        duplicates = batch[counts[group_ids] > 1]
        duplicate_spans = _build_spans(
            *merge_intervals(duplicates["first"], duplicates["last"] + shape.length)
        )
        yield record_batch(
            bundle=bundle.number,
            anchor=batch["anchor"][first_indices],
            min_lead=leads[first_indices, 0].astype(np.int64),
            max_lead=leads[first_indices, 1].astype(np.int64),
            context=_matrix_to_texts(contexts[first_indices]).binaries(),
            copies=[duplicate_spans.tobytes(), *[None] * (len(first_indices) - 1)],
        )


def _compare_in_bucket(
    shape: _WindowShape, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit messages for a bucket's duplicate spans and for the windows at its boundaries."""
    if not (batches := list(batches)):
        return
    bucket = pa.Table.from_batches(batches)
    contexts = Texts.of(bucket["context"]).data.reshape(len(bucket), -1)
    order, suffix_lcp = sort_with_lcp(contexts[:, shape.lead :])
    contexts = contexts[order]
    bundle, anchor, min_lead, max_lead = (
        bucket[name].to_numpy()[order]
        for name in ("bundle", "anchor", "min_lead", "max_lead")
    )
    lead_order, lead_lcp = sort_with_lcp(contexts[:, : shape.lead][:, ::-1])
    lead_rank = np.argsort(lead_order)

    # Every window of a suffix contains its anchor, so its duplicate windows form a single span.
    start, stop = anchor.copy(), anchor.copy()
    edge_windows = []
    for lead in range(shape.lead + 1):
        candidates = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        suffix_group = np.cumsum(suffix_lcp < shape.length - lead)
        lead_group = np.cumsum(lead_lcp < lead)
        window_keys = (suffix_group[candidates] << 32) + lead_group[
            lead_rank[candidates]
        ]
        key_order = np.argsort(window_keys, kind="stable")
        candidates = candidates[key_order]
        window_keys = window_keys[key_order]

        duplicates = candidates[has_equal_neighbour(window_keys)]
        start[duplicates] = anchor[duplicates] - lead
        stop[duplicates] = np.maximum(
            stop[duplicates], start[duplicates] + shape.length
        )

        distinct = candidates[is_run_start(window_keys)]
        edge_rows = distinct[
            (suffix_group[distinct] == suffix_group[0])
            | (suffix_group[distinct] == suffix_group[-1])
        ]
        content = contexts[edge_rows, shape.lead - lead :][:, : shape.length]
        edge_windows.append(
            _build_edge_windows(content, bundle[edge_rows], anchor[edge_rows] - lead)
        )

    duplicates = start < stop
    edge_windows = np.concatenate(edge_windows)
    span_messages = pack_messages(
        _build_spans(start[duplicates], stop[duplicates]), bundle[duplicates]
    )
    edge_messages = pack_messages(
        edge_windows, assign_shards(edge_windows["digest"][:, 0], shards)
    )
    for is_edge, messages in ((False, span_messages), (True, edge_messages)):
        yield messages.append_column(
            "is_edge", pa.array(np.full(len(messages), is_edge))
        )


def _build_edge_windows(
    content: np.ndarray, bundle: np.ndarray, start: np.ndarray
) -> np.ndarray:
    windows = np.empty(len(content), _EDGE_WINDOW_DTYPE)
    digests = b"".join(map(xxhash.xxh3_128_digest, content))
    windows["digest"] = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    windows["bundle"], windows["stretch"] = bundle, _build_spans(
        start, start + content.shape[1]
    )
    return windows


def _compare_across_buckets(windows: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
    _, digest_ids = _matrix_to_texts(windows["digest"].copy().view(np.uint8)).distinct()
    duplicates = windows[np.bincount(digest_ids)[digest_ids] > 1]
    return duplicates["stretch"], duplicates["bundle"]


def _remove_spans(bundle: Bundle) -> Iterator[pa.RecordBatch]:
    texts = bundle.texts
    duplicate_spans = unpack_messages(bundle.replies, _SPAN_DTYPE)
    is_removed = interval_mask(
        duplicate_spans["start"], duplicate_spans["stop"], len(texts.data)
    )
    removed = texts.split(is_removed)
    start = removed.starts - np.repeat(texts.offsets[:-1], np.diff(removed.bounds))
    spans = pa.StructArray.from_arrays(
        [start, start + removed.parts.sizes], ["start", "stop"]
    )
    remaining_texts = Texts(
        texts.data[~is_removed], texts.offsets - removed.parts.offsets[removed.bounds]
    )
    yield record_batch(
        doc_id=bundle.doc_ids,
        n_bytes=texts.sizes,
        spans=pa.ListArray.from_arrays(removed.bounds, spans),
        kept=remaining_texts.binaries(),
    )


def _build_spans(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    spans = np.empty(len(start), _SPAN_DTYPE)
    spans["start"], spans["stop"] = start, stop
    return spans


def _matrix_to_texts(matrix: np.ndarray) -> Texts:
    return Texts(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
