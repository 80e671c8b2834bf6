"""Detect hot keys, which have too many rows for one task, and range-partition them into slices.

Detection only affects how rows are distributed across tasks. Results never depend on it.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Session config key for the minimum average number of rows per slice of a hot key.
MIN_SLICE_ROWS_SETTING = "spark.closebook.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Target number of slices in an average-sized shuffle partition.
SLICES_PER_PARTITION = 8
# A key is hot if it would span at least this many slices.
MIN_SLICES_PER_HOT_KEY = 4
MAX_SLICES = 100_000

SLICE_COLUMN = "_slice"


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("_key"), *order)


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by hash, and their sampled slice boundaries as JSON."""

    keys: Sequence[str]
    order: Sequence[str]
    slices_by_hash: dict[int, int]
    cuts: list[str]

    def contain_row(self) -> Column:
        """Return whether the row has a hot key."""
        return _key_hash(self.keys).isin(*self.slices_by_hash)

    def slices_of_row(self) -> Column:
        """Return the slice count for the row's key, rounded up to a power of two; 1 if not hot."""
        by_size = defaultdict(list)
        for key_hash, num_slices in self.slices_by_hash.items():
            by_size[1 << (num_slices - 1).bit_length()].append(key_hash)
        sizes = (
            when(_key_hash(self.keys).isin(*hashes), size)
            for size, hashes in by_size.items()
        )
        return coalesce(*sizes, lit(1))

    def last_slice(self) -> Column:
        """Return the highest possible slice index for the row's hot key."""
        hashes = sorted(self.slices_by_hash)
        last_slices = dict(
            zip(hashes, accumulate(map(self.slices_by_hash.get, hashes)), strict=True)
        )
        by_hash = from_json(lit(json.dumps(last_slices)), "MAP<STRING, INT>")
        return try_element_at(by_hash, _key_hash(self.keys).cast("string"))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, an index that follows the sort order within a hot key and is 0 otherwise.

        The index is the number of boundaries at or before the row, found by binary search.
        """
        sort_key = when(self.contain_row(), _sort_key(self.keys, self.order))
        sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
        with_sort_key = df.withColumn("_at", sort_key.cast(sort_key_type))
        boundaries_json = lit(f"[{','.join(self.cuts)}]")
        boundaries = sort_array(from_json(boundaries_json, ArrayType(sort_key_type)))
        strides = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            can_advance = col("_at") >= try_element_at(boundaries, index + stride)
            return when(can_advance, index + stride).otherwise(index)

        slice_index = when(isnull("_at"), 0).otherwise(
            aggregate(strides, lit(0), advance)
        )
        return with_sort_key.withColumn(SLICE_COLUMN, slice_index).drop("_at")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    num_rows: int | None = None,
) -> HotKeys | None:
    """Return the keys that would fill at least half a shuffle partition, or None if there are none.

    Runs a sampling pass over the given columns, plus a count unless `num_rows` is provided. The
    sample size is bounded by the number of shuffle partitions, however many rows there are.
    With empty `keys`, the whole table is one key and the minimum slice size is ignored.
    """
    conf = df.sparkSession.conf
    configured_min = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    min_slice_rows = configured_min if keys else 1
    num_rows = df.count() if num_rows is None else num_rows
    if num_rows < min_slice_rows * MIN_SLICES_PER_HOT_KEY:
        return None

    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)
    sample = (
        df.sample(min(sample_size / num_rows, 1 / min_slice_rows), seed=0)
        .select(_key_hash(keys), to_json(_sort_key(keys, order)))
        .collect()
    )
    key_counts = Counter(key for key, _ in sample)
    hot_counts = {
        key: count
        for key, count in key_counts.items()
        if count >= MIN_SLICES_PER_HOT_KEY
    }
    boundaries = [sort_key for key, sort_key in sample if key in hot_counts]
    return HotKeys(keys, order, hot_counts, boundaries) if hot_counts else None
