"""Data quality checks for the ledger's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, struct

from closebook.functions.clock import ceil_epoch_seconds, utc_date
from closebook.operators.merge import get_latest_versions
from closebook.operators.rows import first_matching_label
from closebook.operators.scan import Frame, max_of, min_of, with_window_aggregates
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def change_feed_audit(
    spark: SparkSession, source: Source, late_after: int = 300
) -> DataFrame:
    """Report duplicate, late and out-of-order changes and version gaps per day.

    A change is late if it arrives more than `late_after` seconds after it was written, and
    out of order (`overtaken_changes`) if a higher version of its ticket arrived first.
    """
    changes = materialize(
        Book.of(spark, source)
        .trade_changes.groupBy(
            "ticket", "version", "record_time", "arrived_at", "is_deleted"
        )
        .agg(count("*").alias("deliveries"))
    )
    sequenced_changes = with_window_aggregates(
        changes,
        keys=["ticket"],
        order=["version"],
        previous_version=max_of(col("version"), Frame.BEFORE),
        first_successor_at=min_of(col("arrived_at"), Frame.AFTER),
    )
    delay = ceil_epoch_seconds("arrived_at") - col("record_time")
    return sequenced_changes.groupBy(utc_date("record_time").alias("record_date")).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("change_count"),
        count_if("is_deleted").alias("deletions"),
        count_if(delay > late_after).alias("late_changes"),
        count_if(expr("first_successor_at < arrived_at")).alias("overtaken_changes"),
        count_if(expr("previous_version < version - 1")).alias("changes_after_gap"),
    )


def ledger_feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find tickets whose latest version in the change feed does not match the ledger.

    A merge resolves "not_in_ledger", "not_deleted" and "ledger_behind". It does not resolve
    "feed_behind" (the feed is missing a version) or "conflict" (same version, different contents).
    """
    book = Book.of(spark, source)
    payload = struct(*book.trades.columns)
    feed = get_latest_versions(book.trade_changes, "ticket").select(
        "ticket",
        col("version").alias("feed_version"),
        "is_deleted",
        payload.alias("in_feed"),
    )
    ledger = book.trades.select(
        "ticket", col("version").alias("ledger_version"), payload.alias("in_ledger")
    )
    rules = {
        "not_in_ledger": "ledger_version IS NULL AND NOT is_deleted",
        "not_deleted": "ledger_version < feed_version AND is_deleted",
        "ledger_behind": "ledger_version < feed_version",
        "feed_behind": "ledger_version > feed_version",
        "conflict": "ledger_version = feed_version AND (is_deleted OR in_feed != in_ledger)",
    }
    finding = first_matching_label(
        {name: expr(condition) for name, condition in rules.items()}
    )
    return (
        feed.join(ledger, "ticket", "left")
        .select("ticket", finding.alias("finding"), "ledger_version", "feed_version")
        .filter(isnotnull("finding"))
    )
