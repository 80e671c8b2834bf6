"""Range partitioning on one column, so that lookups scan only the ranges around their keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod

STRIPE = "stripe"
MAX_STRIPES = 4096
CELLS_PER_STRIPE = 64
MAX_RANGES = 32


@dataclass(frozen=True)
class PruningFilter:
    """The stripes containing a set of lookup keys, and a range predicate covering those keys."""

    stripes: set[int]
    ranges: Column

    def of(self, df: DataFrame) -> Column:
        """Build the filter for `df`. Stripes prune partitions; ranges skip row groups and pages."""
        if STRIPE not in df.columns:
            return self.ranges
        return col(STRIPE).isin(*sorted(self.stripes)) & self.ranges


@dataclass(frozen=True)
class StripePartitioner:
    """Partitions a non-null integer or timestamp column into stripes of `width` consecutive values.

    Stripe numbers wrap around to keep the partition count bounded.
    """

    column: str
    width: int

    def number(self) -> Column:
        """Return an expression for each row's stripe number."""
        return expr(f"pmod({self.column}::BIGINT div {self.width}, {MAX_STRIPES})::INT")

    def around(self, keys_df: DataFrame) -> PruningFilter:
        """Build a pruning filter for `keys_df`. Collects one row per stripe cell to the driver."""
        value = col(self.column).cast("long")
        cell_index = floor(pmod(value, lit(self.width)) * CELLS_PER_STRIPE / self.width)
        cell_bounds = (
            keys_df.groupBy(self.number(), cell_index)
            .agg(F.min(value), F.max(value))
            .collect()
        )
        dtype = dict(keys_df.dtypes)[self.column]
        conditions = [
            f"{self.column} >= CAST({low}L AS {dtype}) AND {self.column} <= CAST({high}L AS {dtype})"
            for low, high in _coalesce_ranges([row[2:] for row in cell_bounds])
        ]
        return PruningFilter(
            {row[0] for row in cell_bounds}, expr(" OR ".join(conditions) or "false")
        )


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most `MAX_RANGES`, preserving only the widest gaps."""
    if not ranges:
        return []
    gaps, (min_start, max_end) = [], min(ranges)
    for start, end in sorted(ranges):
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [min_start, *(bound for gap in widest_gaps for bound in gap), max_end]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
