"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from closebook.operators.joins import skew_join
from closebook.sources.workspace import materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges (`a`, `b`), ignoring self-loops.

    Returns (`node`, `component`), where the label is one of the component's nodes. Each iteration
    relabels every node with the first of itself and its neighbours in a new pseudo-random order.
    This contracts the graph by a constant fraction regardless of topology or node IDs, so it
    takes O(log n) iterations, each on a smaller graph.
    """
    label_mappings = []
    edges, edge_count = _materialize_distinct_edges(edges)
    while edge_count or not label_mappings:
        label_mappings.append(_choose_leaders(edges, seed=len(label_mappings)))
        edges, edge_count = _materialize_distinct_edges(
            _relabel_edges(edges, label_mappings[-1])
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("component", "final")
        labels = skew_join(
            mapping, final_labels, ["component"], spread_by=["node"], how="left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = materialize_and_measure(
        normalized.distinct(), edges=count("*")
    )
    return materialized, metrics["edges"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    leader = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("component")
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined_a = skew_join(edges, leaders.toDF("a", "new_a"), ["a"], spread_by=["b"])
    joined_ab = skew_join(
        joined_a, leaders.toDF("b", "new_b"), ["b"], spread_by=["a"], sample_from=edges
    )
    return joined_ab.selectExpr("new_a AS a", "new_b AS b")
