"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

If two fingerprints differ in at most d bits and are split into more than d blocks, at most d blocks
differ. Distinct fingerprints are therefore self-joined on every combination of all but d blocks,
and candidate pairs are verified by Hamming distance. Larger inputs use more blocks, which lengthens
the join keys and keeps random collisions rare. The edges found do not depend on the block count.

Templated texts share most bits and can skew a bucket regardless of key length. Oversized buckets
are split repeatedly by the same method, using different blocks, until they are small enough.
"""

from collections.abc import Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from closebook.llm.arrays import sizes_to_offsets, ranges, segment_sums
from closebook.llm.bloom import BloomFilter
from closebook.llm.corpus import row_key, salted_join, store, materialize_with_metrics
from closebook.llm.hashing import xxh64
from closebook.llm.texts import Texts, map_texts
from closebook.operators.components import connected_components
from closebook.operators.rows import union_by_name

SHINGLE_SEED = 42

# Buckets up to this size are self-joined. Larger ones are split into slices, and each pair of slices
# is a task that returns only a spanning forest of its near-duplicate fingerprints.
MAX_JOIN_BUCKET_SIZE = 16
FINGERPRINTS_PER_SLICE = 2048
# Each fingerprint is replicated once per slice, so buckets with more slices are split first.
MAX_SLICES = 32


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. A text with no words has fingerprint 0 and is clustered like any other.
    `component_id` is null only if every id in the cluster is null.
    """
    return _cluster_near_duplicates(docs, shingle_words, max_distance).selectExpr(
        "row_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each cluster, preserving all columns.

    Rows in singleton clusters are not shuffled.
    """
    clusters = _cluster_near_duplicates(docs, shingle_words, max_distance)
    members = store(
        clusters.filter("members > 1").select("row_key", "keeper").distinct()
    )
    singletons, candidates = BloomFilter.of(members, col("row_key")).split(
        docs, row_key()
    )
    deduplicated = (
        candidates.select(row_key(), struct("*").alias("row"))
        .dropDuplicates(["row_key"])
        .join(members.filter("row_key != keeper"), "row_key", "left_anti")
    )
    return singletons.union(deduplicated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    joined_bucket: int = MAX_JOIN_BUCKET_SIZE,
    slice_fingerprints: int = FINGERPRINTS_PER_SLICE,
) -> DataFrame:
    """Return edges (`a`, `b`) between `fingerprint` values within `max_distance` of each other.

    Every such pair is connected, either directly or transitively.
    """
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), count=count("*")
    )
    masks = block_masks(metrics["count"], max_distance)
    buckets = build_bounded_buckets(
        distinct, masks, max_distance, MAX_SLICES * slice_fingerprints
    )

    small_buckets = buckets.filter(col("size") <= joined_bucket).select(
        "bucket", "fingerprint"
    )
    pairs = small_buckets.toDF("bucket", "a").join(
        small_buckets.toDF("bucket", "b"), "bucket"
    )
    edges = pairs.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
    large_buckets = buckets.filter(col("size") > joined_bucket)
    return edges.union(
        _link_large_buckets(large_buckets, max_distance, slice_fingerprints)
    )


def build_bounded_buckets(
    distinct_fingerprints: DataFrame, masks: list[int], max_distance: int, max_size: int
) -> DataFrame:
    """Return (`bucket`, `fingerprint`, `size`) rows where each near-duplicate pair shares a bucket.

    Splitting n fingerprints on b blocks replicates each one b times and shrinks the bucket by a
    factor of at least the b-th root of n. This only helps when n >= b ** b, so `max_size` is
    raised to at least that value.
    """
    n_blocks = max_distance + 1
    max_size = max(max_size, n_blocks**n_blocks)
    within_limit = col("size") <= max_size
    completed = []
    buckets, largest_size = _split_buckets(
        distinct_fingerprints.withColumn("bucket", lit(0)), masks
    )
    while largest_size > max_size:
        completed.append(buckets.filter(within_limit))
        buckets, largest_size = _split_buckets(
            buckets.filter(~within_limit), _random_block_masks(n_blocks, len(completed))
        )
    return union_by_name([*completed, buckets])


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that every near-duplicate pair matches under at least one."""
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    key_bits = min(n_fingerprints.bit_length() + 2, 40)
    n_blocks = max_distance + 2
    while 64 * (n_blocks - max_distance) // n_blocks < key_bits:
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _random_block_masks(n_blocks: int, seed: int) -> list[int]:
    """Randomly partition the 64 bits into `n_blocks` signed masks."""
    bits = np.int64(1) << np.random.default_rng(seed).permutation(64)
    return [int(bits[block::n_blocks].sum()) for block in range(n_blocks)]


def _split_buckets(buckets: DataFrame, masks: list[int]) -> tuple[DataFrame, int]:
    """Split buckets by each mask. Return the non-singleton sub-buckets and their maximum `size`."""
    entries = buckets.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).selectExpr("xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint")
    sizes, metrics = materialize_with_metrics(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        largest=F.max("size"),
    )
    _, candidates = BloomFilter.of(sizes, col("bucket")).split(entries, col("bucket"))
    return (
        store(salted_join(candidates, sizes, "bucket", "fingerprint")),
        metrics["largest"],
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `row_key` and `fingerprint`, joined with its cluster's attributes.

    `keeper` is the key of the cluster's canonical row and `members` is the cluster size.
    """
    hashed = map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint LONG",
        row_key(),
    )
    rows = store(hashed.withColumn("serial", monotonically_increasing_id()))
    components = connected_components(link_fingerprints(rows, max_distance))
    labels = components.toDF("fingerprint", "label")
    labelled = store(
        salted_join(rows, labels, "fingerprint", "serial", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    clusters = labelled.groupBy("label").agg(
        expr("min(struct(row_key.doc_id IS NULL, row_key)).row_key AS keeper"),
        count("*").alias("members"),
    )
    return salted_join(labelled, clusters, "label", "serial")


def _compute_fingerprints(shingle_words: int, texts: Texts) -> Mapping[str, np.ndarray]:
    words, _, bounds = texts.case_folded().words()
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_starts = ranges(bounds[:-1], n_shingles)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )

    delimited = words.wrapped(b"", b" ")
    starts = delimited.offsets[shingle_starts]
    stops = delimited.offsets[shingle_stops] - 1
    hashes = xxh64(delimited.data.tobytes(), starts, stops, SHINGLE_SEED)
    return {"fingerprint": _majority_bits(hashes, sizes_to_offsets(n_shingles))}


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each segment of `hashes`, the bits set in more than half of its values."""
    # Each byte of a sum is a counter for one hash bit, so cap chunks at 255 to avoid overflow.
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    first_chunks = np.searchsorted(chunk_offsets, offsets)
    thresholds = np.diff(offsets)[:, None] // 2
    majority = np.zeros((len(thresholds), 8), np.uint8)
    for bit in range(8):
        sums = segment_sums(
            (hashes >> bit) & 0x0101010101010101, chunk_offsets, np.uint64
        )
        counts = np.insert(sums, 0, 0).view(np.uint8).reshape(-1, 8)
        votes = np.diff(np.cumsum(counts, axis=0, dtype=np.int64)[first_chunks], axis=0)
        majority |= (votes > thresholds).astype(np.uint8) << bit
    return majority.view(np.int64).ravel()


def _link_large_buckets(
    entries: DataFrame, max_distance: int, slice_fingerprints: int
) -> DataFrame:
    def build_edges(slice_pair: pa.Table) -> pa.Table:
        fingerprints = slice_pair["fingerprint"].to_numpy()
        parents = _spanning_forest(fingerprints.view(np.uint64), max_distance)
        return pa.table(
            {"a": fingerprints[parents[parents >= 0]], "b": fingerprints[parents >= 0]}
        )

    n_slices = ceil(col("size") / slice_fingerprints)
    slice_pairs = entries.select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    return slice_pairs.groupBy("bucket", "low", "high").applyInArrow(
        build_edges, "a LONG, b LONG"
    )


def _spanning_forest(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each fingerprint's parent index in a BFS forest of near-duplicates (-1 for roots)."""
    parents = np.full(len(fingerprints), -1)
    unvisited = np.arange(len(fingerprints))
    while len(unvisited):
        queue, unvisited = [unvisited[0]], unvisited[1:]
        for node in queue:
            distances = np.bitwise_count(fingerprints[unvisited] ^ fingerprints[node])
            neighbours = unvisited[distances <= max_distance]
            unvisited = unvisited[distances > max_distance]
            parents[neighbours] = node
            queue.extend(neighbours)
    return parents
