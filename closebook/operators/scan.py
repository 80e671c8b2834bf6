"""Skew-tolerant window aggregates, such as running totals and previous or next values per key.

A regular window sorts all rows of a key in one task. `with_window_aggregates` splits each hot key
into consecutive slices, runs the window within each, and merges in the other slices' aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
)

from closebook.operators.hot_keys import SLICE_COLUMN, find_hot_keys


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    ALL = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # AFTER uses the preceding rows in descending order, because Spark takes quadratic time
        # to evaluate a shrinking frame.
        direction = desc if self is Frame.AFTER else asc
        frame_ends = {
            Frame.THROUGH: Window.currentRow,
            Frame.ALL: Window.unboundedFollowing,
        }
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, frame_ends.get(self, -1))
        )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    frame: Frame


def sum_of(value: Column, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Sum the non-null values, preserving the input type; null if there are none."""
    return WindowAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), frame
    )


def row_count(frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Count the rows in the frame (the row number by default); null if the frame is empty."""
    return sum_of(lit(1).cast("long"), frame)


def max_of(value: Column, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Take the maximum non-null value: the latest, for a struct led by the ordering columns."""
    return WindowAggregate(value, F.max, greatest, frame)


def min_of(value: Column, frame: Frame = Frame.THROUGH) -> WindowAggregate:
    """Take the minimum non-null value."""
    return WindowAggregate(value, F.min, least, frame)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    known_rows: int | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a column for each aggregate, partitioned by `keys` and sorted ascending by `order`.

    `order` should be unique within each key. `df` is scanned up to four times, so materialize it
    first if it is expensive to compute. Passing its row count as `known_rows` saves one scan.
    """
    hot_keys = find_hot_keys(df, keys, order, known_rows)
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if hot_keys is None:
        return _apply_windows(df, keys, order, aggregates)

    sliced = hot_keys.with_slice(df)
    partials = _apply_windows(sliced, [*keys, SLICE_COLUMN], order, aggregates)
    # Safe to broadcast: there is one row per slice, so the size is bounded by the hot key sample.
    other_slices = broadcast(
        _aggregate_other_slices(sliced.filter(hot_keys.contain_row()), keys, aggregates)
    )
    join_condition = [
        col(key).eqNullSafe(col(f"_other.{key}")) for key in (*keys, SLICE_COLUMN)
    ]

    def merge_partials(name: str, agg: WindowAggregate) -> Column:
        merge = coalesce if agg.frame is Frame.ALL else agg.merge
        return merge(col(f"_other.{name}"), col(name)).cast(df.schema[name].dataType)

    return (
        partials.join(other_slices, join_condition, "left")
        .withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        .drop(SLICE_COLUMN, "_other")
    )


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Replace each aggregate's input column with its result over the window frame."""
    return df.withColumns(
        {
            name: agg.aggregate(name)
            .over(agg.frame.window(keys, order))
            .cast(df.schema[name].dataType)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_other_slices(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """For each slice, aggregate the slices that its frames cover into the struct `_other`."""
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_aggs = {
        name: replace(agg, frame=Frame.BEFORE) if agg.frame is Frame.THROUGH else agg
        for name, agg in aggregates.items()
    }
    return _apply_windows(slice_totals, keys, [SLICE_COLUMN], cross_slice_aggs).select(
        struct("*").alias("_other")
    )
