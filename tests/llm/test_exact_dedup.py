"""Tests for exact deduplication and its Bloom filter."""

import pytest
from pyspark.sql.functions import col

from closebook.llm.bloom import MAX_WORDS, PAGE_WORDS, BloomFilter
from closebook.llm.exact_dedup import drop_exact_copies, find_exact_copies
from tests.comparison import assert_rows, physical_plan
from tests.llm.brute_force import sha256, utf8
from tests.llm.corpora import edge_case_rows, documents

ROWS = [
    (1, "Hello"),
    (5, "hELLO"),
    (3, "hello "),
    (6, "É"),
    (7, "é"),
    (8, None),
    (2, ""),
    (9, "twice"),
    (9, "twice"),
    (None, "twice"),
    (None, "nameless"),
]


def test_keeps_largest_id_among_duplicates(spark):
    assert_rows(
        find_exact_copies(documents(spark, ROWS)),
        [
            (1, 5, 2, False, sha256("hello")),
            (5, 5, 2, True, sha256("hello")),
            (3, 3, 1, True, sha256("hello ")),
            (6, 6, 1, True, sha256("É")),
            (7, 7, 1, True, sha256("é")),
            (8, 8, 2, True, sha256("")),
            (2, 8, 2, False, sha256("")),
            (9, 9, 3, True, sha256("twice")),
            (9, 9, 3, False, sha256("twice")),
            (None, 9, 3, False, sha256("twice")),
            (None, None, 1, True, sha256("nameless")),
        ],
    )


@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_keeps_one_full_row_per_text_regardless_of_bloom_filter_size(
    strained, filter_words
):
    rows = sorted(edge_case_rows(), key=lambda row: (row[0] is not None, row[0] or 0))
    docs = documents(strained, rows)
    deduplicated = drop_exact_copies(docs, filter_words)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        {utf8(row[1]).lower(): row for row in rows}.values(),
    )


def test_deduplication_ignores_only_ascii_case(spark):
    duplicates = [(1, "ISTANBUL İı AΣ"), (2, "istanbul İı aΣ")]
    distinct_rows = [(3, "É"), (4, "é"), (5, "e\u0301"), (6, "K"), (7, "\u212a")]
    deduplicated = drop_exact_copies(documents(spark, duplicates + distinct_rows))
    assert_rows(deduplicated.select("doc_id", "text"), [duplicates[-1], *distinct_rows])


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("IF(id < 2000, id % 1000, id) AS key")
    unique, candidates = BloomFilter.of_repeats(keys, col("key")).split(
        keys, col("key")
    )
    assert candidates.where("key < 1000").count() == 2000
    assert unique.count() == 20_000 - candidates.count() > 17_950
    assert "Exchange hashpartitioning" not in physical_plan(unique)


def test_plan_has_no_python_udfs(spark):
    for operator in (find_exact_copies, drop_exact_copies):
        plan = physical_plan(operator(documents(spark, ROWS)))
        assert not [
            keyword for keyword in ("Python", "Arrow", "Pandas") if keyword in plan
        ]


def test_unique_rows_do_not_saturate_bloom_filter(spark):
    keys = spark.range(200_000).selectExpr("IF(id < 100, id % 50, id) AS key")
    bloom_filter = BloomFilter.of_repeats(keys, col("key"), max_words=64)
    _, candidates = bloom_filter.split(keys, col("key"))
    n_duplicates, n_candidates = candidates.selectExpr(
        "count_if(key < 50)", "count(*)"
    ).first()
    assert n_duplicates == 100 and n_candidates < 500


def test_bloom_filter_at_size_limit_has_no_false_negatives_and_few_false_positives(
    spark,
):
    bloom_filter = BloomFilter.of(spark.range(8 * 1024), col("id"), max_words=1024)
    assert bloom_filter.pages.count() == 1024 // PAGE_WORDS
    unmatched, _ = bloom_filter.split(spark.range(8 * 1024 + 50_000), col("id"))
    min_id, n_unmatched = unmatched.selectExpr("min(id)", "count(*)").first()
    assert min_id >= 8 * 1024 and n_unmatched > 0.96 * 50_000
