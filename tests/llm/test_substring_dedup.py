"""Tests for removing passages that already appear in earlier documents."""

import pytest

from closebook.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.comparison import assert_rows
from tests.llm.brute_force import without_repeated_passages
from tests.llm.corpora import edge_case_rows, documents, random_text


def test_removes_duplicate_passages_only_from_later_documents(spark):
    rows = [
        (2, "x a  b\nc d y"),
        (1, "a b c d a b c d"),
        (3, "A b c z b c"),
        (4, "c d y end"),
        (5, "p q r"),
        (5, "p q r"),
        (None, "a b c"),
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), window=3),
        [
            (1, 8, 0, "a b c d a b c d"),
            (2, 6, 4, "x y"),
            (3, 6, 0, "A b c z b c"),
            (4, 4, 3, "end"),
            *[(5, 3, 0, "p q r")] * 2,
            (None, 3, 0, "a b c"),
        ],
    )


def test_long_passage_is_split_only_where_another_document_diverges(spark):
    words = [f"w{i}" for i in range(1000)]
    rows = [
        (1, " ".join(["first", "of", "all", *words])),
        (2, " ".join(["then", *words, "too"])),
        (3, " ".join([*words[:100], "astray"])),
    ]
    assert_rows(
        find_repeated_passages(documents(spark, rows)),
        [(2, 1, 100, 1, 3), (2, 89, 912, 1, 91), (3, 0, 100, 1, 3)],
    )


def test_edge_cases_match_brute_force(strained):
    rows = edge_case_rows()
    result_df = remove_repeated_passages(documents(strained, rows), bundle_bytes=2000)
    assert_rows(result_df, without_repeated_passages(rows, 13))


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (5, 5), (13, 2)])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window, vocabulary):
    rows = [(seed % 50, random_text(seed, seed, vocabulary)) for seed in range(70)]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, bundle_bytes=500
    )
    assert_rows(result_df, without_repeated_passages(rows, window))
