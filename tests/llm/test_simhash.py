"""Tests for near-duplicate clustering with SimHash fingerprints."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from closebook.llm.simhash import (
    block_masks,
    build_bounded_buckets,
    drop_near_duplicates,
    find_near_copies,
    link_fingerprints,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, documents, random_text


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def rows_with_near_duplicates() -> list[tuple]:
    return edge_case_rows() + [
        (2000 + n, f"{random_text(8, 400)} {random_text(n, n % 9)}") for n in range(40)
    ]


@pytest.mark.parametrize(("shingle_words", "max_distance"), [(3, 3), (1, 5)])
def test_edge_cases_match_brute_force(strained, shingle_words, max_distance):
    rows = rows_with_near_duplicates()
    expected = brute_force.find_near_duplicates(rows, shingle_words, max_distance)
    assert_rows(
        find_near_copies(documents(strained, rows), shingle_words, max_distance),
        [
            (doc_id, to_signed_int64(fingerprint), component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    base = random_text(1, 3000)
    other = random_text(2, 50)
    rows = [
        (7, base),
        (4, base + " more"),
        (None, base),
        (9, other),
        (9, other),
        (9, "unrelated"),
    ]
    docs = documents(spark, [*rows, (None, "nameless"), (12, None), (11, " ")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [
            (4, base + " more"),
            (9, other),
            (9, "unrelated"),
            (None, "nameless"),
            (11, " "),
        ],
    )


def test_large_buckets_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    base = rng.getrandbits(64)
    variable_bits = [63, 0, *rng.sample(range(1, 63), 18)]
    bit_flips = [
        rng.sample(variable_bits, rng.choice([2, 2, 2, 9])) for _ in range(400)
    ]
    fingerprints = {base ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint LONG"
    )
    edge_rows = collect_rows(
        link_fingerprints(df, 3, joined_bucket=3, slice_fingerprints=32)
    )
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edge_rows}

    def is_near_duplicate(a, b):
        return (a ^ b).bit_count() <= 3

    assert all(is_near_duplicate(*edge) for edge in edges)
    assert len(edges) < sum(
        is_near_duplicate(*pair) for pair in combinations(fingerprints, 2)
    )
    actual = brute_force.connected_components(
        fingerprints, lambda a, b: frozenset((a, b)) in edges
    )
    expected = brute_force.connected_components(fingerprints, is_near_duplicate)
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_splitting_oversized_bucket_keeps_near_duplicates_colocated(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    variable_bits = range(3, 64, 5)
    fingerprints = {
        base ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(700)
    }
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint LONG"
    )
    masks = block_masks(len(fingerprints), 3)
    assert any(len({value & mask for value in fingerprints}) == 1 for mask in masks)

    entries = build_bounded_buckets(df, masks, 3, max_size=256).collect()
    buckets_by_fingerprint = defaultdict(set)
    for entry in entries:
        buckets_by_fingerprint[entry.fingerprint % 2**64].add(entry.bucket)
    similar_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    assert max(entry.size for entry in entries) <= 256 < len(fingerprints)
    assert similar_pairs and all(
        buckets_by_fingerprint[a] & buckets_by_fingerprint[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_any_three_bit_flips_preserve_at_least_one_blocking_key(fingerprints):
    masks = block_masks(fingerprints, 3)
    assert (
        min((mask % 2**64).bit_count() for mask in masks) >= fingerprints.bit_length()
    )
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)
