"""Tests for byte-level substring deduplication and its underlying string sort."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.string_sort import sort_with_lcp
from closebook.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_rows
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import edge_case_rows, documents, random_text


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    shared = random_text(1, 99)[:200]
    too_short = random_text(2, 99)[:199]
    split_text = random_text(3, 99)[:200]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[[{shared}]]{too_short}!"),
        (3, f"({too_short})"),
        (4, split_text[:100]),
        (5, split_text[100:]),
        (6, split_text),
        (7, "x" * 200),
        (8, "y" * 201),
    ]
    assert_rows(
        remove_repeated_bytes(documents(spark, rows)).select("doc_id", "spans"),
        [
            (1, [{"start": 1, "stop": 201}]),
            (2, [{"start": 2, "stop": 202}]),
            *((doc_id, []) for doc_id in range(3, 8)),
            (8, [{"start": 0, "stop": 201}]),
        ],
    )


@pytest.mark.parametrize("bucket_suffixes", [100_000, 150])
def test_edge_cases_match_brute_force(strained, bucket_suffixes):
    docs = documents(strained, edge_case_rows())
    result_df = remove_repeated_bytes(docs, 200, bucket_suffixes, bundle_bytes=2000)
    assert_rows(result_df, without_repeated_bytes(edge_case_rows(), 200))


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abc"), (9, "ab\x00"), (26, "\x00\x00\x00\x00é")]
)
def test_finds_duplicates_across_small_bucket_boundaries(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    rows.append((60, "xyz"))
    result_df = remove_repeated_bytes(
        documents(spark, rows), length, 100 // length + 20, 100
    )
    assert_rows(result_df, without_repeated_bytes(rows, length))


@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=19, max_size=19),
        min_size=1,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(rows):
    order, lcp_lengths = sort_with_lcp(np.array(rows, np.uint8))
    sorted_rows = [rows[index] for index in order]
    assert sorted_rows == sorted(rows)
    adjacent_pairs = zip(sorted_rows, sorted_rows[1:], strict=False)
    assert lcp_lengths.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in adjacent_pairs),
    ]
