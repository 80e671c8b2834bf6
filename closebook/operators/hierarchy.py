"""Parent-child hierarchy traversal to any depth by pointer doubling, with cycle detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from closebook.operators.joins import skew_join
from closebook.operators.rows import union_by_name
from closebook.sources.workspace import materialize, materialize_and_measure


def resolve_hierarchy(nodes: DataFrame, weight_cols: Sequence[str] = ()) -> DataFrame:
    """Resolve a hierarchy of (`node`, `parent`, *weight_cols), where `parent` is a node or null.

    Returns one row per `node` with:

    - `top` and `depth`: its root and the distance to it; null if its path leads to a cycle;
    - `loop`: the smallest node of the cycle that its path leads to, otherwise null;
    - `in_loop`: whether it is a member of that cycle;
    - each weight, summed over the node and its descendants. It is null for members of a cycle,
      whose descendants are exactly the nodes with the same `loop`.

    Each iteration doubles the distance traversed, so a chain of a million edges takes about
    twenty iterations, and no ancestor list is ever built. Nodes drop out of later iterations as
    soon as they are resolved.
    """
    parent = col("parent")
    active = materialize(
        nodes.select(
            "node",
            parent.alias("jump"),
            coalesce(parent, "node").alias("top"),
            parent.isNotNull().cast("long").alias("depth"),
            least(parent, "node").alias("least"),
            *weight_cols,
        )
    )
    resolved = []
    prev_reached = None
    while True:
        state, metrics = materialize_and_measure(
            _jump_pointers(active, weight_cols),
            climbing=count("jump"),
            reached=count_if("reached"),
            lowered=count_if("lowered"),
        )
        # Once the number of distinct jump targets stops shrinking, they are all cycle members.
        only_cycles_left = metrics["reached"] == prev_reached and not metrics["lowered"]
        if only_cycles_left or not metrics["climbing"]:
            return _build_result(union_by_name([*resolved, state]), weight_cols)
        prev_reached = metrics["reached"]
        is_active = isnotnull("jump") | col("reached")
        resolved.append(state.filter(~is_active))
        active = state.filter(is_active)


def _jump_pointers(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Run one pointer doubling step, extending each jump from n edges to 2n.

    `jump` is the ancestor exactly n edges up, and `top`, `depth` and `least` describe the path to
    it. Each weight is summed over the node and its descendants fewer than n edges down.
    """
    ancestors = state.select(
        col("node").alias("jump"),
        struct("jump", "top", "depth", "least").alias("ahead"),
    )
    # Cast weights back to their original types, or decimals would lose scale on every iteration.
    dtypes = dict(state.dtypes)
    sums = (F.sum(name).cast(dtypes[name]).alias(name) for name in weight_cols)
    descendant_totals = (
        state.filter(isnotnull("jump"))
        .groupBy(col("jump").alias("node"))
        .agg(struct(lit(True), *sums).alias("behind"))
    )
    return (
        skew_join(state, ancestors, ["jump"], spread_by=["node"], how="left")
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "ahead.jump AS jump",
            "coalesce(ahead.top, top) AS top",
            "depth + coalesce(ahead.depth, 0) AS depth",
            "least(least, ahead.least) AS least",
            "ahead.least AS least_ahead",
            "ahead.least < least AS lowered",
            "behind IS NOT NULL AS reached",
            *(
                f"({name} + nvl(behind.{name}, 0))::{dtypes[name]} AS {name}"
                for name in weight_cols
            ),
        )
    )


def _build_result(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    has_root = isnull("jump")
    in_cycle = ~has_root & col("reached")
    return state.select(
        "node",
        when(has_root, col("top")).alias("top"),
        when(has_root, col("depth")).alias("depth"),
        when(~has_root, col("least_ahead")).alias("loop"),
        in_cycle.alias("in_loop"),
        *(when(~in_cycle, col(name)).alias(name) for name in weight_cols),
    )
