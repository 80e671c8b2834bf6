"""Tests for the LLM queries and the corpus pipeline on generated and empty corpora."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from closebook.definitions import definition
from closebook.llm import queries
from tests.comparison import assert_rows, assert_same_table, collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import edge_case_rows, documents

TABLES = ("documents", "labels", "benchmark", "pages")

COLUMNS = {
    queries.exact_copies: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.repeated_bytes: "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.languages: "held_out boolean, lang_pred string, score double",
    queries.piece_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.url_verdicts: "host string, path string, rule string, verdict string",
    queries.repeated_passages: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.near_copies: "fingerprint string, component_id bigint",
    queries.contamination: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    corpus_pipeline.run: "n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary",
}


@pytest.fixture(scope="module")
def items(corpus) -> list[tuple]:
    return collect_rows(pq.read_table(f"{corpus}/benchmark.parquet"))


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, corpus, tmp_path, query
):
    for name in TABLES:
        schema = pq.read_schema(f"{corpus}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes[1:])) == COLUMNS[query]
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["exact_copies", "url_verdicts", "repeated_passages"])
def test_query_matches_sql_definition(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected: pa.Table = connection.sql(definition(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, corpus).toArrow(), expected)


def test_repeated_bytes(spark, corpus, corpus_rows):
    expected = brute_force.without_repeated_bytes(corpus_rows, 200)
    assert_rows(
        queries.repeated_bytes(spark, corpus),
        [
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
            for doc_id, size, spans, deduped in expected
        ],
    )


def test_token_counts_and_ids(spark, corpus, corpus_rows, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    counts, digests = [], []
    for doc_id, text in corpus_rows:
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        counts.append((doc_id, len(text.encode()), len(ids) - 2, len(ids) - 2 > 4096))
        packed = np.array(ids, "<u4").tobytes()
        digests.append(
            (doc_id, len(ids), sha256(packed), sha256(tokenizer.decode(ids)))
        )
    assert_rows(queries.token_counts(spark, corpus), counts)
    assert_rows(queries.piece_round_trip(spark, corpus), digests)


def test_near_duplicates(spark, corpus, corpus_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.find_near_duplicates(
            corpus_rows
        )
    ]
    assert_rows(queries.near_copies(spark, corpus), expected)


def test_contamination(spark, corpus, corpus_rows, items):
    reference_rows = brute_force.find_contamination(corpus_rows, items)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference_rows
    ]
    assert_rows(queries.contamination(spark, corpus), expected)


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, corpus_rows, items, tmp_path
):
    # Add synthetic near-duplicates of the first 30 documents.
    rows = [
        *corpus_rows,
        *((10_000 + doc_id, f"{text} The end.") for doc_id, text in corpus_rows[:30]),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{corpus}/{name}.parquet")

    scores_df = queries.quality_scores(spark, str(tmp_path))
    predictions = dict(collect_rows(scores_df.select("doc_id", "predicted")))
    high_quality = sorted(row for row in rows if predictions[row[0]])
    exact_deduped = list(
        {
            text.encode().lower(): (doc_id, text) for doc_id, text in high_quality
        }.values()
    )
    component_ids = {
        component_id
        for *_, component_id in brute_force.find_near_duplicates(exact_deduped)
    }
    near_deduped = [row for row in exact_deduped if row[0] in component_ids]
    decontaminated = [
        row[:1]
        for row in brute_force.find_contamination(near_deduped, items)
        if not row[-1]
    ]

    assert (
        len(rows)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), decontaminated
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_returns_nonempty_subset_of_edge_case_rows(
    spark, corpus, name, stage
):
    docs = documents(spark, edge_case_rows())
    filtered_df = stage(spark, docs, corpus)
    assert filtered_df.dtypes == docs.dtypes
    assert set() < set(collect_rows(filtered_df)) <= set(collect_rows(docs))
