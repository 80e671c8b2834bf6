"""Bloom filters built from DataFrame operations, used to let most rows bypass a shuffle.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, 2007), so a probe is a
single lookup in a broadcast table. A filter uses about one word per key, up to a size limit. There
are no false negatives. A higher load only raises the false positive rate: at 8 keys per word, 96%
of non-matching rows still bypass the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, count, expr, struct, xxhash64

from closebook.llm.corpus import store, materialize_with_metrics

# Default broadcast size limit: a 64 MB bit array. Must be a power of two.
MAX_WORDS = 2**23
# Words per broadcast row. A single-word row would be several times the size of the word itself.
PAGE_WORDS = 16

# Four bits per key, selected by the top 24 bits of the hash. The low 40 bits select the word.
_BIT_EXPRS = [
    f"shiftleft(1L, CAST(shiftright(hash, {shift}) & 63 AS INT))"
    for shift in (40, 46, 52, 58)
]
_MASK_EXPR = " | ".join(_BIT_EXPRS)
_WORD_EXPR = f"hash & {2**40 - 1} AS word"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` words, stored as one (`page`, `words`) row per non-empty page."""

    pages: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter containing every key in `df`. Triggers a count to size the filter."""
        bits_df = df.select(xxhash64(key).alias("hash")).selectExpr(
            _WORD_EXPR, f"{_MASK_EXPR} AS bits"
        )
        return cls._folded(bits_df, df.count(), max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key that occurs more than once in `df`.

        All rows are added to a sparse, distributed counting filter, and the bits set more than once
        are merged into the result. The counting filter is wide enough that collisions are rare, so
        the result's load depends on the number of duplicate keys rather than the row count.
        """
        bits_df = df.select(xxhash64(key).alias("hash")).selectExpr(
            _WORD_EXPR,
            f"explode(array_distinct(array({', '.join(_BIT_EXPRS)}))) AS bits",
        )
        duplicate_bits_df, metrics = materialize_with_metrics(
            bits_df.groupBy("word", "bits").count().filter("count > 1"), bits=count("*")
        )
        return cls._folded(
            duplicate_bits_df, metrics["bits"] // len(_BIT_EXPRS), max_words
        )

    @classmethod
    def _folded(cls, bits_df: DataFrame, num_keys: int, max_words: int) -> BloomFilter:
        if max_words < 1 or max_words.bit_count() != 1:
            raise ValueError(f"a filter's size must be a power of two, not {max_words}")
        num_words = min(1 << num_keys.bit_length(), max_words)
        words = (
            expr(f"bit_or(IF(slot = {slot}, bits, 0L))") for slot in range(PAGE_WORDS)
        )
        by_page = bits_df.withColumns(_locate_word("word", num_words)).groupBy("page")
        return cls(store(by_page.agg(array(*words).alias("words"))), num_words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` by key into (definitely absent, possibly present) rows without a shuffle."""
        hashed_df = df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        probed_df = hashed_df.withColumns(_locate_word("hash", self.size)).join(
            broadcast(self.pages), "page", "left"
        )
        is_absent = expr(f"(({_MASK_EXPR}) & ~coalesce(words[slot], 0L)) != 0")
        return probed_df.filter(is_absent).select("row.*"), probed_df.filter(
            ~is_absent
        ).select("row.*")


def _locate_word(hash_col: str, num_words: int) -> dict[str, Column]:
    """Map the low bits of `hash_col` to a `page` and `slot` in a filter of `num_words` words."""
    word_index = f"({hash_col} & {num_words - 1})"
    return {
        "page": expr(f"{word_index} div {PAGE_WORDS}"),
        "slot": expr(f"CAST({word_index} % {PAGE_WORDS} AS INT)"),
    }
