"""Tests that operators return the same results after shuffle outputs are lost with an executor."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from closebook.llm.decontamination import drop_contaminated
from closebook.llm.exact_dedup import find_exact_copies
from closebook.llm.language_id import identify_languages, train_language_model
from closebook.llm.queries import default_tokenizer
from closebook.llm.simhash import find_near_copies
from closebook.llm.substring_dedup import remove_repeated_passages
from closebook.llm.suffix_dedup import remove_repeated_bytes
from closebook.llm.token_counts import count_tokens
from closebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.corpora import edge_case_rows, documents, random_text


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's map outputs once, and yield the affected shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def unregister_outputs() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


def without_a_shared_passage(docs: DataFrame) -> DataFrame:
    benchmark_df = docs.sparkSession.createDataFrame(
        [(1, random_text(1, 70))], "item_id LONG, text STRING"
    )
    return drop_contaminated(docs, benchmark_df)


def token_counts(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, default_tokenizer())


def languages(docs: DataFrame) -> DataFrame:
    training_df = docs.selectExpr(
        "text", "IF(text = lower(text), 'small', 'mixed') AS lang"
    )
    return identify_languages(docs, train_language_model(training_df)).select(
        "doc_id", "lang_pred"
    )


def url_verdicts(docs: DataFrame) -> DataFrame:
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://www.example.com/' || doc_id AS url"
    )
    rules = [Rule(BLOCK, "example.com", "/1"), Rule(ALLOW, "www.example.com", "/10")]
    return apply_url_rules(pages, create_rules_df(docs.sparkSession, rules))


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_copies,
        remove_repeated_bytes,
        remove_repeated_passages,
        without_a_shared_passage,
        find_near_copies,
        token_counts,
        languages,
        url_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    docs = documents(spark, edge_case_rows())
    expected = operator(docs).collect()
    with losing_shuffle_outputs(spark) as lost_ids:
        actual = operator(docs).collect()
    assert lost_ids
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
