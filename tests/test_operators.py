"""Validate generic operators against brute-force results on data with hot keys, ties and nulls."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id
from closebook.operators.components import connected_components
from closebook.operators.hierarchy import resolve_hierarchy
from closebook.operators.hot_keys import (
    MIN_SLICE_ROWS_SETTING,
    SLICE_COLUMN,
    find_hot_keys,
)
from closebook.operators.joins import broadcast_if_small, skew_join
from closebook.operators.proximity import proximity_self_join
from closebook.operators.rows import fill_range, repeat_rows
from closebook.operators.scan import (
    Frame,
    max_of,
    min_of,
    row_count,
    with_window_aggregates,
    sum_of,
)
from tests.books import frame
from tests.comparison import assert_rows, physical_plan, collect_rows

SCHEMA = "key STRING, time BIGINT, id BIGINT, value BIGINT"


def skewed_rows(count: int, seed: int = 0) -> list[tuple]:
    """Generate rows with two hot keys (one of them null) and many low-frequency keys."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", None, f"cold-{rng.randrange(60)}"]),
            rng.choice([5, rng.randrange(40)]),
            row_id,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(count)
    ]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_aggregates_match_brute_force(session, keys):
    rows = skewed_rows(600)
    result_df = with_window_aggregates(
        frame(session, rows, SCHEMA),
        keys,
        ["time", "id"],
        number=row_count(),
        size=row_count(Frame.ALL),
        total=sum_of(col("value")),
        highest_before=max_of(col("value"), Frame.BEFORE),
        lowest_after=min_of(col("value"), Frame.AFTER),
    )

    def get_non_null_values(window_rows: list[tuple]) -> list[int]:
        return [row[3] for row in window_rows if row[3] is not None]

    expected = []
    for row in rows:
        group = sorted(
            (r for r in rows if not keys or r[0] == row[0]), key=lambda r: r[1:3]
        )
        idx = group.index(row)
        running_values = get_non_null_values(group[: idx + 1])
        total = sum(running_values) if running_values else None
        before = get_non_null_values(group[:idx])
        after = get_non_null_values(group[idx + 1 :])
        expected.append(
            (
                *row,
                idx + 1,
                len(group),
                total,
                max(before, default=None),
                min(after, default=None),
            )
        )
    assert_rows(result_df, expected)


def test_hot_key_is_split_into_small_contiguous_slices(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "500")
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "7 AS time", "id"
    )

    hot_keys = find_hot_keys(df, ["key"], ["time", "id"])
    slices = hot_keys.with_slice(df).filter("key = -1").groupBy(SLICE_COLUMN)
    slice_stats = sorted(slices.agg(F.min("id"), F.max("id"), F.count("*")).collect())

    assert len(hot_keys.slices_by_hash) == 1
    assert max(stats[3] for stats in slice_stats) < 300
    assert all(prev[2] < curr[1] for prev, curr in itertools.pairwise(slice_stats))


def test_table_without_partition_keys_is_split_even_when_small(spark):
    assert len(find_hot_keys(spark.range(500), [], ["id"]).cuts) > 8


def test_uniformly_distributed_keys_are_not_hot(strained):
    assert find_hot_keys(strained.range(5000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(strained, how):
    fact_df = frame(strained, skewed_rows(600), SCHEMA)
    dim_df = frame(
        strained, [("hot", 1), ("hot", 2), ("cold-1", 3)], "key STRING, label INT"
    )
    salted_df = skew_join(fact_df, dim_df, ["key"], spread_by=["id"], how=how)
    assert "_salt" in physical_plan(salted_df)
    assert_rows(salted_df, fact_df.join(dim_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = session.range(900_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = skew_join(
        fact_df, session.range(1000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 900_000 / 4


def test_only_small_tables_get_broadcast_hint(strained):
    def get_join_plan(size: int) -> str:
        return physical_plan(
            strained.range(9).join(broadcast_if_small(strained.range(size)), "id")
        )

    assert "Broadcast" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(10**9)


def _ancestors(parents: dict, node: int) -> list[int]:
    visited = []
    while (node := parents[node]) is not None and node not in visited:
        visited.append(node)
    return visited


HIERARCHIES = {
    "long chain": {n: n + 1 if n < 70 else None for n in range(71)},
    "long ring with a long tail": {n: n + 1 if n < 90 else 45 for n in range(91)},
    "ring that outlasts its tails": {n: (n + 7) % 40 for n in range(40)}
    | {50: 50, 51: None},
    "random with a hub": {
        n: random.Random(n).choice(
            [None, 0, 0, *random.Random(-n).sample(range(200), 5)]
        )
        for n in range(200)
    },
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_resolve_hierarchy_matches_brute_force(strained, shape):
    parents = HIERARCHIES[shape]
    ancestors = {node: _ancestors(parents, node) for node in parents}
    descendant_counts = Counter(itertools.chain.from_iterable(ancestors.values()))

    def build_expected_row(node: int) -> tuple:
        last_node = [node, *ancestors[node]][-1]
        if parents[last_node] is None:
            return (
                node,
                last_node,
                len(ancestors[node]),
                None,
                False,
                descendant_counts[node] + 1,
            )
        in_cycle = node in ancestors[node]
        return (
            node,
            None,
            None,
            min(ancestors[last_node]),
            in_cycle,
            None if in_cycle else descendant_counts[node] + 1,
        )

    nodes_df = frame(strained, list(parents.items()), "node BIGINT, parent BIGINT")
    result_df = resolve_hierarchy(
        nodes_df.withColumn("size", lit(1).cast("long")), ["size"]
    )
    assert_rows(result_df, map(build_expected_row, parents))


def test_connected_components_of_path_star_and_disjoint_pairs(strained):
    groups = [
        range(100),
        range(200, 400),
        *(range(n, n + 2) for n in range(500, 540, 2)),
    ]
    edges = [*itertools.pairwise(groups[0]), *((300, leaf) for leaf in groups[1])]
    edges += [pair for a, b in groups[2:] for pair in ((a, b), (b, a))] + [
        (999, 999),
        (998, None),
    ]

    labels_df = connected_components(frame(strained, edges, "a BIGINT, b BIGINT"))

    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        list(group) for group in groups
    ]


@pytest.mark.parametrize("rows_per_block", [3, 10_000])
def test_proximity_self_join_matches_brute_force(spark, rows_per_block):
    rng = random.Random(3)
    points = [
        (
            n,
            rng.randrange(9),
            rng.choice("ab"),
            rng.randrange(-20, 20),
            rng.randrange(-20, 20),
        )
        for n in range(300)
    ]
    df = frame(spark, points, "id INT, owner INT, kind STRING, x BIGINT, y BIGINT")

    pairs_df = proximity_self_join(df, ["kind"], ["x", "y"], 2, "owner", rows_per_block)

    assert_rows(
        pairs_df.selectExpr("a.id AS first", "b.id AS second"),
        [
            (a[0], b[0])
            for a, b in itertools.permutations(points, 2)
            if a[1] < b[1]
            and a[2] == b[2]
            and max(abs(a[3] - b[3]), abs(a[4] - b[4])) <= 2
        ],
    )


def test_rows_are_repeated_across_block_boundaries(spark):
    repeat_counts = [("none", 0), ("one", 1), ("block", 10_000), ("more", 20_001)]
    repeated_df = repeat_rows(
        frame(spark, repeat_counts, "name STRING, copies BIGINT"), "copies"
    )
    assert_rows(repeated_df.groupBy("name").count(), repeat_counts[1:])


def test_fill_range_fills_gaps_and_drops_out_of_range_rows(spark):
    df = frame(
        spark, [(2, 1, "x"), (2, 5, "y"), (-1, 0, "z")], "last INT, n INT, value STRING"
    )
    filled_df = fill_range(df, ["last"], "n", lit(0), col("last"))
    assert collect_rows(filled_df) == [(2, 0, None), (2, 1, "x"), (2, 2, None)]
