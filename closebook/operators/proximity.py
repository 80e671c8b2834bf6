"""Proximity self-join, implemented as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
)

from closebook.operators.joins import broadcast_if_small
from closebook.sources.workspace import materialize_and_measure

# Wider cells mean fewer copies of each row to shuffle, but more candidate pairs to filter out.
CELL_WIDTH_FACTOR = 6
ROWS_PER_BLOCK = 500
# Expected number of sampled rows per full block when detecting hot cells.
SAMPLES_PER_BLOCK = 10


def proximity_self_join(
    df: DataFrame,
    equal: Sequence[str],
    near: Sequence[str],
    within: int,
    owner: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return row pairs that match on `equal` and whose `near` columns differ by at most `within`.

    The result has the `equal` columns and the rest of each row as structs `a` and `b`, where `a`
    has the smaller `owner`. One side is assigned to a single cell and the other is replicated to
    the cells its range overlaps, so each pair matches once. Hot cells are salted into blocks.
    """
    cell_width = CELL_WIDTH_FACTOR * within + 1
    cell_cols = {name: f"_cell_{name}" for name in near}
    join_keys = [*equal, *cell_cols.values()]
    payload = struct(*(name for name in df.columns if name not in equal))

    binned = df.select(
        *equal,
        *(
            floor(col(name) / cell_width).alias(cell)
            for name, cell in cell_cols.items()
        ),
        payload.alias("b"),
    )
    probes = df.select(*equal, payload.alias("a"))
    for name, cell in cell_cols.items():
        low, high = (
            floor((col(f"a.{name}") + offset) / cell_width)
            for offset in (-within, within)
        )
        probes = probes.withColumn(cell, explode(sequence(low, high)))

    fraction = min(1.0, SAMPLES_PER_BLOCK / rows_per_block)
    num_blocks = (
        ceil(count("*") / (fraction * rows_per_block)).cast("int").alias("_blocks")
    )
    hot_cells, metrics = materialize_and_measure(
        binned.sample(fraction, seed=0)
        .groupBy(*join_keys)
        .agg(num_blocks)
        .filter("_blocks > 1"),
        cells=count("*"),
    )
    if metrics["cells"]:
        binned, probes = _salt_hot_cells(binned, probes, hot_cells, join_keys)
        join_keys = [*join_keys, "_block"]

    pairs = probes.join(binned, join_keys).filter(f"a.{owner} < b.{owner}")
    for name in near:
        pairs = pairs.filter(F.abs(col(f"a.{name}") - col(f"b.{name}")) <= within)
    return pairs.select(*equal, "a", "b")


def _salt_hot_cells(
    binned: DataFrame, probes: DataFrame, hot_cells: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each binned row in a hot cell to one `_block`, and replicate probes to every block."""
    num_blocks = coalesce("_blocks", lit(1))
    # Blocks are small but slow to join, so fix the partition count to stop AQE coalescing them.
    num_partitions = int(binned.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_block(df: DataFrame, block: Column) -> DataFrame:
        joined = df.join(broadcast_if_small(hot_cells), join_keys, "left")
        return (
            joined.withColumn("_block", block)
            .drop("_blocks")
            .repartition(num_partitions, *join_keys, "_block")
        )

    return (
        repartition_by_block(binned, pmod(F.hash("b"), num_blocks)),
        repartition_by_block(probes, explode(sequence(lit(0), num_blocks - 1))),
    )
