"""DataFrame reshaping helpers shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

_COPIES_PER_BLOCK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in `label_col`."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.withColumn(label_col, explode(labels)).filter(isnotnull(label_col))


def first_matching_label(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching condition, or `default` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(default))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1000, Spark also applies the per-group limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, distributing large counts across tasks."""
    num_copies = col(count_col)
    block_starts = sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK))
    blocks = df.filter(num_copies > 0).withColumn("_start", explode(block_starts))
    block_end = least(col("_start") + (_COPIES_PER_BLOCK - 1), num_copies)
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("_copy", explode(sequence("_start", block_end)))
        .drop(count_col, "_start", "_copy")
    )


def fill_range(
    df: DataFrame, keys: Sequence[str], index_col: str, start: Column, end: Column
) -> DataFrame:
    """Return a row per key and integer index from `start` to `end` inclusive, null-filling gaps.

    Intended for calendars: `df` must have at most one row per key and index, and few rows per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, index_col)]
    entries = collect_list(struct(col(index_col).cast("int"), struct(*value_cols)))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(entries).alias("_known"))
        .withColumn(index_col, explode(when(start <= end, sequence(start, end))))
        .withColumn("_found", try_element_at("_known", index_col))
        .select(*keys, index_col, "_found.*")
    )
