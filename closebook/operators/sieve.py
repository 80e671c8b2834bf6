"""Bloom filter pre-filtering for joins, so that only rows that might match are shuffled.

The filter is broadcast instead of the keys and uses about one byte per key, up to a size cap. It
has no false negatives and rejects about 96% of non-matching rows, or fewer once the cap is hit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, xxhash64

from closebook.operators.joins import fits_broadcast

# Each row of the filter holds one page of 64-bit words.
PAGE_WORDS = 16
KEYS_PER_PAGE = 8 * PAGE_WORDS
# Caps the bit array at 64 MB.
MAX_PAGES = 2**19

# Each key sets four bits in one word. The top 24 hash bits select the bits, the low 40 the word.
_BIT_EXPRS = [
    f"shiftleft(1L, (shiftright(_hash, {shift}) & 63)::INT)"
    for shift in (40, 46, 52, 58)
]
_MASK_EXPR = " | ".join(_BIT_EXPRS)
_WORD_EXPR = f"(_hash & {2**40 - 1})"


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and possible matches on the columns of `keys`.

    Matching is null-safe. If either side is small enough to broadcast, the join is already cheap,
    so the filter is skipped and every row is returned as a possible match.
    """
    if fits_broadcast(df) or fits_broadcast(keys):
        return df.limit(0), df

    num_pages = min(keys.count() // KEYS_PER_PAGE + 1, MAX_PAGES)
    # Cast both sides to the same types, because equal numbers of different types hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys.columns)
    )
    words = (
        expr(f"bit_or(IF(_slot = {slot}, _mask, 0L))") for slot in range(PAGE_WORDS)
    )
    bloom = (
        _with_bloom_position(keys, key_hash, num_pages)
        .groupBy("_page")
        .agg(array(*words).alias("_words"))
    )
    probed = _with_bloom_position(df, key_hash, num_pages).join(
        broadcast(bloom), "_page", "left"
    )
    is_absent = expr("(_mask & ~coalesce(_words[_slot], 0L)) != 0")
    unmatched, candidates = (
        probed.filter(condition).select(*df.columns)
        for condition in (is_absent, ~is_absent)
    )
    return unmatched, candidates


def _with_bloom_position(df: DataFrame, key_hash: Column, num_pages: int) -> DataFrame:
    """Add the `_page` and `_slot` of the filter word that each row hashes to, and its bit `_mask`."""
    return df.withColumn("_hash", key_hash).selectExpr(
        "*",
        f"{_WORD_EXPR} div {PAGE_WORDS} % {num_pages} AS _page",
        f"({_WORD_EXPR} % {PAGE_WORDS})::INT AS _slot",
        f"{_MASK_EXPR} AS _mask",
    )
