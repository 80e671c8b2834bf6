"""Build revisions (changesets of signed rows) that merge incoming rows into a keyed table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, max_by, posexplode, struct

from closebook.sources.keyed import SIGN, KeyedTable


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest `version` for each key."""
    latest = df.groupBy(*keys).agg(max_by(struct(*df.columns), "version").alias("row"))
    return latest.select(
        *keys, *(f"row.{name}" for name in df.columns if name not in keys)
    )


def build_insert_revision(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Build a revision that inserts one row for each key not already in the table."""
    deduplicated = incoming.dropDuplicates(table.key)
    existing = table.lookup(deduplicated.select(*table.key))
    return deduplicated.join(existing, table.key, "left_anti").withColumn(SIGN, lit(1))


def build_upsert_revision(
    table: KeyedTable,
    incoming: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build a revision that upserts each key's highest `version`, if newer than the stored one.

    Duplicate, stale and out-of-order rows produce no changes, so replays are idempotent.
    `transform` maps the latest versions one-to-one to rows in the table's schema.
    """
    row = struct(*table.schema.names)
    new = transform(get_latest_versions(incoming, *table.key)).select(
        *table.key, row.alias("new")
    )
    old = table.lookup(incoming.select(*table.key).distinct()).select(
        *table.key, row.alias("old")
    )
    changes = new.join(old, table.key, "left").filter(
        "old IS NULL OR new.version > old.version"
    )
    return _to_signed_rows(changes, col("old"), col("new"))


def build_increment_revision(table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Build a revision that adds `deltas`, one row per key, to the stored columns of the same name.

    New keys start at zero, with null in their other columns.
    """
    non_null_keys = [name for name in table.key if not table.schema[name].nullable]
    existing = table.lookup(deltas.select(*non_null_keys)).select(
        struct("*").alias("old")
    )
    join_condition = [col(name).eqNullSafe(col(f"old.{name}")) for name in table.key]

    def update_column(name: str) -> Column:
        if name in table.key:
            return col(name)
        if name not in deltas.columns:
            return col(f"old.{name}")
        return expr(f"coalesce(old.{name}, 0) + coalesce({name}, 0)")

    new = struct(
        *(update_column(f.name).cast(f.dataType).alias(f.name) for f in table.schema)
    )
    return _to_signed_rows(
        deltas.join(existing, join_condition, "left"), col("old"), new
    )


def build_diff_revision(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build a revision that turns `old` into `new`, omitting unchanged rows."""
    signed = old.withColumn(SIGN, lit(-1)).unionByName(new.withColumn(SIGN, lit(1)))
    net_changes = signed.groupBy(*old.columns).agg(F.sum(SIGN).cast("int").alias(SIGN))
    return net_changes.filter(col(SIGN) != 0)


def _to_signed_rows(changes: DataFrame, old: Column, new: Column) -> DataFrame:
    """Emit a retraction (-1) for the `old` struct, if present, and an insertion (+1) for `new`."""
    exploded = changes.select(posexplode(array(old, new)).alias("is_new", "row"))
    return exploded.filter("row IS NOT NULL").selectExpr(
        "row.*", f"2 * is_new - 1 AS {SIGN}"
    )
