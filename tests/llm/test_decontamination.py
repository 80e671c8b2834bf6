"""Tests for benchmark decontamination using the inverted index."""

import pytest

from closebook.llm.decontamination import drop_contaminated, measure_contamination
from closebook.llm.inverted_index import InvertedIndex
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, documents, random_text


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id LONG, text STRING")


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = random_text(1, 20)
    window, too_short = (" ".join(item.split()[3:stop]) for stop in (16, 15))
    rows = [
        (1, f"{window.upper().replace(' ', '_, ')} {random_text(2, 247)}"),
        (2, f"{window} {random_text(2, 248)}"),
        (3, too_short),
        (3, item),
        (None, item),
        *[(4, None)] * 2,
    ]
    docs = documents(spark, rows)
    decontaminated = drop_contaminated(docs, make_benchmark(spark, [(1, item)]))
    assert decontaminated.dtypes == docs.dtypes
    assert_rows(
        decontaminated.select("doc_id", "text"), [rows[1], rows[2], *[(4, None)] * 2]
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "so red green blue",
        "red dark green blue",
        "green red blue red",
        "green blue",
    ]
    rows = list(enumerate(texts, 1))
    InvertedIndex.build(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    items = spark.createDataFrame(
        [("colours", "Red, green, blue!")], "item_id STRING, text STRING"
    )

    def find_matches(slop: int):
        return index.search(items, 13, slop).select(
            "row_key.doc_id", "item_id", "start", "stop"
        )

    assert_rows(find_matches(0), [(1, "colours", 1, 4)])
    assert_rows(find_matches(1), [(1, "colours", 1, 4), (2, "colours", 0, 4)])


def test_edge_case_rows_and_items_match_brute_force(strained):
    items = [
        (10, random_text(1, 30)),
        (9, random_text(1, 70)),
        (9, random_text(4, 14)),
        (9, random_text(4, 14)),
        (None, random_text(6, 20)),
        (2, "école"),
        (3, "TWO-words"),
        (4, "ab " * 40),
        (5, None),
        (6, " ... "),
    ]
    index = InvertedIndex.build(
        documents(strained, edge_case_rows()), segment_bytes=3000
    )
    for benchmark_items in (items, []):
        actual = measure_contamination(index, make_benchmark(strained, benchmark_items))
        assert_rows(
            actual, brute_force.find_contamination(edge_case_rows(), benchmark_items)
        )


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (5, 2)])
def test_small_vocabulary_texts_match_brute_force(spark, window, slop):
    rows = [(seed, random_text(seed, seed, 4)) for seed in range(60)]
    items = [(seed, random_text(100 + seed, 3 + seed, 4)) for seed in range(8)]
    index = InvertedIndex.build(documents(spark, rows), segment_bytes=500)
    actual = measure_contamination(index, make_benchmark(spark, items), window, slop)
    assert_rows(actual, brute_force.find_contamination(rows, items, window, slop))
    small_block_matches = index.search(
        make_benchmark(spark, items), window, slop, block_bytes=80
    )
    assert_rows(
        small_block_matches, index.search(make_benchmark(spark, items), window, slop)
    )
