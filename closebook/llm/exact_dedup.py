"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of the hashes that may be duplicated. The second probes it with every
row: rows that miss are unique and bypass the shuffle, so only duplicate candidates are shuffled.

Texts are duplicates if their SHA-256 digests match after ASCII lowercasing. Exactly one row is kept
per duplicate group: the one with the largest `doc_id`, with null ids ranked lowest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
)

from closebook.llm.bloom import MAX_WORDS, BloomFilter
from closebook.llm.corpus import (
    doc_id,
    ascii_lower,
    row_key,
    salted_join,
    store,
    valid_utf8_text,
)


def find_exact_copies(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    The text column is scanned once and never shuffled.
    """
    digest = sha2(_normalised_text(), 256).alias("text_sha256")
    digests_df = store(
        docs.select(doc_id(), digest, monotonically_increasing_id().alias("serial"))
    )
    unique_df, candidates_df = _split_duplicate_candidates(
        digests_df, col("text_sha256"), max_filter_words
    )

    precedence = struct("doc_id", "serial")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(precedence).alias("keeper"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keeper": precedence, "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        salted_join(candidates_df, groups_df, "text_sha256", "serial")
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """Drop exact duplicates, preserving all columns.

    Each task shuffles at most one row per duplicate group. Ties on the largest id are broken by a
    hash of the original-case text, so that no text is shuffled twice.
    """
    unique_df, candidates_df = _split_duplicate_candidates(
        docs, _coarse_dedup_key(), max_filter_words
    )
    keyed_df = candidates_df.select(
        sha2(_normalised_text(), 256).alias("digest"),
        struct("*").alias("row"),
        row_key(),
    )
    deduplicated_df = keyed_df.groupBy("digest").agg(
        max_by("row", "row_key").alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _normalised_text() -> Column:
    return ascii_lower(valid_utf8_text())


def _coarse_dedup_key() -> Column:
    """Return a cheaper key shared by duplicates. The collation avoids using the JVM locale."""
    return lower(collate(valid_utf8_text(), "UNICODE")).cast("binary")


def _split_duplicate_candidates(
    df: DataFrame, key: Column, max_words: int
) -> tuple[DataFrame, DataFrame]:
    return BloomFilter.of_repeats(df, key, max_words).split(df, key)
