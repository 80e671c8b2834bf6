"""Deduplicate passages across documents by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, and each document is a walk. A node is a junction if walks enter or leave it differently,
including by starting or ending there. Paths between junctions do not branch, so a walk that uses
one edge of a path uses all of them, and the path can be deduplicated as a unit (Minkin, Pham and
Medvedev, 2017).

1. Filter out nodes whose anchor is unique in the corpus (see `minimizers`); they are not junctions.
2. Group the remaining nodes to find the junctions.
3. Join the junctions back to the walks to compact each path into one row, keyed by its first edge.
4. Join each repeated path to its source, its first occurrence in the earliest document. Verify the
   match by comparing the SHA-256 digests of the two spans.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct

from closebook.llm.arrays import (
    GOLDEN_RATIO_64,
    interval_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    is_run_start,
    segment_sums,
    window_hashes,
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
)
from closebook.llm.corpus import salted_join, store
from closebook.llm.minimizers import (
    find_anchor_runs,
    is_in_replies,
    find_duplicate_anchors,
)
from closebook.llm.texts import Texts, record_batch

# One row per path and document. `starts` and the document's `origin` are word offsets in the bundle.
_PATHS_SCHEMA = (
    "bundle LONG, doc_id LONG, origin LONG, first_edge LONG, n_words LONG, digest BINARY,"
    " starts ARRAY<INT>"
)
# A node and a walk's transition through it (`way`), a hash of the preceding and following words.
_TRAVERSAL_DTYPE = np.dtype([("node", "u8"), ("way", "u8")])
# Estimate used to size the shards. At the minimum of 2 bytes per word they would be twice as large.
_BYTES_PER_WORD = 4


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed` and `kept_text`, the remaining words joined by spaces.
    Words are split on ASCII whitespace and compared exactly. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    corpus = BundledCorpus(docs, bundle_bytes)
    duplicates = _find_repeated_paths(corpus, window).select(
        col("bundle").alias("target"), struct("starts", "n_words").alias("contents")
    )
    schema = "doc_id LONG, n_words LONG, n_removed LONG, kept_text STRING"
    return corpus.visit(_remove_spans, schema, duplicates)


def find_repeated_passages(
    docs: DataFrame, window: int = 13, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Return the spans that `remove_repeated_passages` removes, one row per path occurrence.

    The `n_words` words at word offset `start` in `doc_id` match those at `source_start` in
    `source_id`.
    """
    return (
        _find_repeated_paths(BundledCorpus(docs, bundle_bytes), window)
        .withColumn("start", explode("starts"))
        .selectExpr("doc_id", "start - origin AS start", "n_words", "source.*")
    )


def _find_repeated_paths(corpus: BundledCorpus, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window needs two words or more")
    estimated_words = corpus.n_bytes / _BYTES_PER_WORD
    anchors = find_duplicate_anchors(
        corpus,
        lambda texts: _DocumentWalks(texts, window).anchors()[1],
        4 * estimated_words / (window + 3),
    )
    traversals = corpus.visit(
        partial(_list_traversals, window, shard_count(estimated_words)),
        MESSAGE_SCHEMA,
        anchors,
    )
    junctions = reply_by_shard(traversals, _TRAVERSAL_DTYPE, _find_junctions)
    paths = store(
        corpus.visit(partial(_compact_paths, window), _PATHS_SCHEMA, junctions).filter(
            "doc_id IS NOT NULL"
        )
    )

    position = expr("struct(doc_id AS source_id, starts[0] - origin AS source_start)")
    sources = (
        paths.groupBy("first_edge", col("digest").alias("source_digest"))
        .agg(F.min(position).alias("source"), F.max("doc_id").alias("last_id"))
        .filter("source.source_id < last_id")
    )
    return salted_join(paths, sources.drop("last_id"), "first_edge", "bundle").filter(
        "source.source_id < doc_id AND source_digest = digest"
    )


class _DocumentWalks:
    """A bundle's documents as word hashes. Node i covers the `span` words starting at word i."""

    def __init__(self, texts: Texts, window: int):
        self.span = window - 1
        self.words, _, self.bounds = texts.words()
        vocabulary, word_ids = self.words.distinct()
        word_bytes = vocabulary.binaries().to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            word_ids
        ]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the runs of nodes that share an anchor, and each anchor's fingerprint."""
        ngram_size = (self.span + 1) // 2
        ngram_hashes = window_hashes(self.hashes, ngram_size)
        runs = find_anchor_runs(ngram_hashes, self.bounds, self.span, ngram_size)
        return runs, ngram_hashes[runs["anchor"]]

    def nodes(self) -> np.ndarray:
        """Return each node's fingerprint. Hash collisions only result in shorter paths."""
        return window_hashes(self.hashes, self.span)

    def ways(self, node_indices: np.ndarray) -> np.ndarray:
        """Hash the words before and after each node, using 0 beyond document boundaries."""
        padded = np.insert(self.hashes, self.bounds, 0)
        prev_indices = node_indices + offsets_to_segment_ids(self.bounds)[node_indices]
        return (
            padded[prev_indices] * GOLDEN_RATIO_64
            + padded[prev_indices + self.span + 1]
        )


def _list_traversals(
    window: int, shards: int, bundle: Bundle
) -> Iterator[pa.RecordBatch]:
    """Emit transitions through candidate duplicate nodes. Two per node suffice to detect a branch."""
    walks = _DocumentWalks(bundle.texts, window)
    runs, anchors = walks.anchors()
    runs = runs[is_in_replies(anchors, bundle.replies)]
    candidates = ranges(runs["first"], runs["last"] - runs["first"] + 1)
    nodes, _, min_hashes, max_hashes = _min_max_transitions(
        walks.nodes()[candidates], walks.ways(candidates)
    )

    is_junction = min_hashes != max_hashes
    traversals = np.empty(len(nodes) + is_junction.sum(), _TRAVERSAL_DTYPE)
    traversals["node"] = np.concatenate([nodes, nodes[is_junction]])
    traversals["way"] = np.concatenate([min_hashes, max_hashes[is_junction]])
    yield pack_messages(
        traversals, assign_shards(traversals["node"], shards), bundle.number
    )


def _find_junctions(
    passages: np.ndarray, senders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, inverse, min_hashes, max_hashes = _min_max_transitions(
        passages["node"], passages["way"]
    )
    is_junction = (min_hashes != max_hashes)[inverse]
    return passages["node"][is_junction], senders[is_junction]


def _min_max_transitions(
    nodes: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique nodes, the inverse indices, and the min and max transition hash per node."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    min_hashes = ~np.zeros_like(unique_nodes)
    max_hashes = np.zeros_like(unique_nodes)
    np.minimum.at(min_hashes, inverse, transitions)
    np.maximum.at(max_hashes, inverse, transitions)
    return unique_nodes, inverse, min_hashes, max_hashes


def _compact_paths(window: int, bundle: Bundle) -> Iterator[pa.RecordBatch]:
    """Split walks at junctions and group the occurrences into one row per document and path."""
    walks = _DocumentWalks(bundle.texts, window)
    nodes = walks.nodes()
    doc_indices = offsets_to_segment_ids(walks.bounds)
    has_edge = np.diff(walks.bounds) >= window
    first = walks.bounds[:-1][has_edge]
    last = walks.bounds[1:][has_edge] - walks.span
    is_boundary = is_in_replies(nodes, bundle.replies) & interval_mask(
        first, last, len(nodes)
    )
    is_boundary[first] = is_boundary[last] = True
    boundaries = np.flatnonzero(is_boundary)
    same_walk = doc_indices[boundaries[:-1]] == doc_indices[boundaries[1:]]
    starts = boundaries[:-1][same_walk]
    stops = boundaries[1:][same_walk] + walks.span

    digests = _compute_digests(walks.words, starts, stops)
    group_keys = (doc_indices[starts] << 32) + digests.distinct()[1]
    order = np.argsort(group_keys, kind="stable")
    group_starts = np.flatnonzero(is_run_start(group_keys[order]))
    paths = order[group_starts]
    first_edges = (
        nodes[starts[paths]] * GOLDEN_RATIO_64
        + walks.hashes[starts[paths] + walks.span]
    )
    yield record_batch(
        bundle=bundle.number,
        doc_id=bundle.doc_ids.take(doc_indices[starts[paths]]),
        origin=walks.bounds[doc_indices[starts[paths]]],
        first_edge=first_edges.view(np.int64),
        n_words=(stops - starts)[paths],
        digest=digests.binaries().take(paths),
        starts=pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), starts[order].astype("i4")
        ),
    )


def _compute_digests(words: Texts, starts: np.ndarray, stops: np.ndarray) -> Texts:
    delimited = words.wrapped(b"", b" ")
    text = memoryview(delimited.data)
    digests = bytearray()
    for start, stop in zip(
        delimited.offsets[starts], delimited.offsets[stops], strict=True
    ):
        digests += hashlib.sha256(text[start:stop]).digest()
    return Texts(np.frombuffer(digests, np.uint8), np.arange(len(starts) + 1) * 32)


def _remove_spans(bundle: Bundle) -> Iterator[pa.RecordBatch]:
    words, _, bounds = bundle.texts.words()
    starts_per_path, n_words = bundle.replies.flatten()
    starts = starts_per_path.flatten().to_numpy()
    stops = starts + np.repeat(
        n_words.to_numpy(), starts_per_path.value_lengths().to_numpy()
    )
    is_kept = ~interval_mask(starts, stops, len(words))
    n_kept = segment_sums(is_kept, bounds)
    yield record_batch(
        doc_id=bundle.doc_ids,
        n_words=np.diff(bounds),
        n_removed=np.diff(bounds) - n_kept,
        kept_text=Texts.of(words.binaries().filter(is_kept))
        .joined(sizes_to_offsets(n_kept))
        .strings(),
    )
