"""Queries that run each operator on a corpus folder, replacing large outputs with digests.

The folder contains the tables `documents` (doc_id, text, lang), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url), each stored as `<table>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string

from closebook.llm.corpus import read_table
from closebook.llm.crf import LinearChainCRF
from closebook.llm.decontamination import measure_contamination
from closebook.llm.exact_dedup import find_exact_copies
from closebook.llm.inverted_index import InvertedIndex
from closebook.llm.language_id import identify_languages, train_language_model
from closebook.llm.piece_codec import encode_and_decode
from closebook.llm.quality import MIN_SCORE, score_documents, train_quality_model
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

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document is covered by duplicated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer or default_tokenizer()
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return encode_with_digests(docs, tokenizer or default_tokenizer()).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, quality_model(spark, folder)).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block decision and matching rule. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 13-grams that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking pairs within Hamming distance 3."""
    return find_near_copies(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    index = InvertedIndex.build(read_table(spark, folder, "documents"))
    return measure_contamination(
        index, read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def default_tokenizer() -> Path:
    """Return the production tokenizer's path, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer, or set TOKENIZER_DIR to the folder of {TOKENIZER}"
        )
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_model(spark: SparkSession, folder: str) -> LinearChainCRF:
    """Train a quality model on the corpus, excluding the held-out fifth of its labels."""
    labels = read_table(spark, folder, "labels").filter(_assign_fold(5) != 0)
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def encode_with_digests(docs: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """Return each document's `n_tokens` and `ids`, with digests of the ids and decoded text."""
    return encode_and_decode(docs, tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold. Null ids get no fold and are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % n_folds
