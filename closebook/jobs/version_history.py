"""Ticket version history with validity intervals (SCD Type 2), for point-in-time reporting."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from closebook.jobs.upsert import BY_TICKET
from closebook.operators.merge import build_diff_revision
from closebook.operators.scan import Frame, min_of, with_window_aggregates
from closebook.sources.book import Book, Source
from closebook.sources.keyed import KeyedTable
from closebook.sources.schemas import TRADES
from closebook.sources.workspace import materialize_and_measure, resolve_store

WAS_EVER_EFFECTIVE = (
    "NOT is_deleted AND (superseded_time IS NULL OR superseded_time > record_time)"
)
_VERSION_KEY = ["ticket", "version"]


class VersionHistory:
    """A table of all ticket versions from a book's ledger and subsequent changes.

    A version is valid from its `record_time` until its `superseded_time`, the earliest record time
    of any higher version. Tombstones and versions that never took effect are also stored, because
    they close the intervals of late-arriving versions. Columns listed in `without` are not stored.
    """

    def __init__(self, book: Book, store: str, without: Collection[str] = ()):
        base_schema = StructType(
            [field for field in TRADES if field.name not in without]
        )
        schema = base_schema.add("is_deleted", BooleanType()).add(
            "superseded_time", LongType()
        )
        self.table = KeyedTable(
            book.spark, f"{store}/ledger_versions", schema, _VERSION_KEY, BY_TICKET
        )
        self.table.create_if_absent(
            lambda: book.trades.selectExpr(
                "*", "false AS is_deleted", "NULL AS superseded_time"
            )
        )

    def add(self, changes_df: DataFrame) -> None:
        """Insert new versions and recompute the validity intervals of the affected tickets."""
        columns = self.table.schema.names
        stored_df = self.table.lookup(changes_df.select("ticket").distinct())
        incoming_df = changes_df.select(*columns[:-1], lit(False).alias("was_stored"))
        combined_df = stored_df.withColumn("was_stored", lit(True)).unionByName(
            incoming_df, True
        )
        versions_df, metrics = materialize_and_measure(
            combined_df.groupBy(*_VERSION_KEY)
            .agg(max_by(struct(*combined_df.columns), "was_stored").alias("state"))
            .select("state.*"),
            count=count("*"),
        )
        end_time = min_of(col("record_time"), Frame.AFTER)
        after_df = with_window_aggregates(
            versions_df,
            ["ticket"],
            ["version"],
            metrics["count"],
            superseded_time=end_time,
        )
        before_df = versions_df.filter("was_stored").select(*columns)
        self.table.revise(build_diff_revision(before_df, after_df.select(*columns)))

    def read(self) -> DataFrame:
        """Return the versions with a non-empty validity interval, excluding tombstones."""
        return self.table.read().filter(WAS_EVER_EFFECTIVE).drop("is_deleted")

    def ledger_at(self, as_of_epoch: int) -> DataFrame:
        """Return the ledger as of an epoch second. Use `Book.with_tables` to run reports on it."""
        is_current = isnull("superseded_time") | (col("superseded_time") > as_of_epoch)
        snapshot_df = self.read().filter(
            (col("record_time") <= as_of_epoch) & is_current
        )
        return snapshot_df.drop("superseded_time")


def ledger_version_history(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Store all ticket versions with their validity intervals, and return those that took effect.

    The job is idempotent, and change feed batches can be applied in any order.
    """
    book = Book.of(spark, source)
    history = VersionHistory(book, resolve_store(spark, store))
    history.add(book.trade_changes)
    return history.read()
