"""Detect documents that contain benchmark passages, using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from closebook.llm.bloom import BloomFilter
from closebook.llm.corpus import row_key, store
from closebook.llm.inverted_index import InvertedIndex

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is part of a match.
WORDS_PER_HIT = 20

_UNION_LENGTH_SQL = """
    aggregate(
        sort_array(collect_set(struct(start, stop))),
        struct(0L AS words, 0L AS reach),
        (sofar, span) -> struct(
            sofar.words + greatest(span.stop - greatest(span.start, sofar.reach), 0L) AS words,
            greatest(sofar.reach, span.stop) AS reach
        )
    ).words
"""


def measure_contamination(
    index: InvertedIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` per indexed row.

    A word counts as a hit if it falls within a match of `window` consecutive words of a benchmark
    item (`item_id`, `text`), or of the entire item if it is shorter. `slop` allows intervening
    words. Items with no words never match. Items that share an id count once, and items with a
    null id contribute hits but are omitted from `item_ids`.
    """
    metrics_df = _compute_contamination(index, benchmark, window, slop)
    return metrics_df.select(
        "row_key.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. A Bloom filter keeps the shuffle small."""
    metrics_df = _compute_contamination(
        InvertedIndex.build(docs), benchmark, window, slop
    )
    contaminated_df = store(
        metrics_df.filter("contaminated").select("row_key").distinct()
    )
    clean_df, candidates_df = BloomFilter.of(contaminated_df, col("row_key")).split(
        docs, row_key()
    )
    keyed_df = candidates_df.select(row_key(), struct("*").alias("row"))
    return clean_df.union(
        keyed_df.join(contaminated_df, "row_key", "left_anti").select("row.*")
    )


def _compute_contamination(
    index: InvertedIndex, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    hits_df = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "entry")
        .agg(
            expr(_UNION_LENGTH_SQL).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits_df, ["segment", "entry"], "left")
        .selectExpr(
            "row_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "sort_array(coalesce(item_ids, array())) AS item_ids",
            f"coalesce({WORDS_PER_HIT} * n_hit >= n_words, false) AS contaminated",
        )
    )
