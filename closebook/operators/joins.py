"""Join helpers for size-aware broadcasting and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from closebook.operators.hot_keys import find_hot_keys

LOOKUP_TABLE_LIMIT_BYTES = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a manually maintained lookup table if it is within the size limit.

    Its join key has low cardinality, so a shuffle would skew the other side into a few tasks. Above
    the limit the join is shuffled anyway, and adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(lookup)
        if estimated_bytes(lookup) <= LOOKUP_TABLE_LIMIT_BYTES
        else lookup
    )


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `facts` to a `dimension` that may be too large to broadcast.

    Spark broadcasts a dimension that is within the session's threshold. Otherwise, fact rows with
    hot keys are salted by a hash of their `spread_by` columns, and only the dimension rows for
    those keys are replicated. Detecting hot keys scans the facts; if they are expensive to
    compute, pass a materialized table with the same keys as `sample_from`.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a salted join cannot be of type {how}")
    can_broadcast = fits_broadcast(dimension)
    hot_keys = (
        None
        if can_broadcast
        else find_hot_keys(facts if sample_from is None else sample_from, on)
    )
    if hot_keys is None:
        return facts.join(dimension, list(on), how)

    num_salts = hot_keys.slices_of_row()
    salted = facts.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
