"""Detect withdrawals made shortly after a deposit, a common sign of pass-through activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from closebook.functions.clock import DAY, time_bucket
from closebook.functions.ledger import is_first_version, is_transfer
from closebook.functions.money import to_decimal
from closebook.operators.merge import build_insert_revision
from closebook.operators.scan import with_window_aggregates, sum_of
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.stripes import StripePartitioner
from closebook.streaming.feed import Feed, StreamJob


class QuickWithdrawals(StreamJob):
    """Store all transfers by day and re-evaluate the account-days a new transfer can affect."""

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_quick_withdrawals")
        self.transfers = KeyedTable(
            self.spark,
            f"{self.folder}/transfers",
            "ticket BIGINT NOT NULL, day BIGINT NOT NULL, login BIGINT, record_time BIGINT,"
            " profit DOUBLE",
            key=["ticket", "day"],
            stripe=StripePartitioner("day", 1),
        )
        self.flagged = KeyedTable(
            self.spark,
            f"{self.folder}/quick_withdrawals",
            "ticket BIGINT NOT NULL, login BIGINT, profit DOUBLE, deposit_count BIGINT,"
            " deposit_total DOUBLE",
            key=["ticket"],
        )
        self.transfers.create_if_absent()
        self.flagged.create_if_absent()

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            feed.filter(is_first_version() & is_transfer() & (col("profit") != 0))
            .withColumn("day", time_bucket("record_time", DAY))
            .select(*self.transfers.schema.names)
        )

    def apply(self, batch: DataFrame) -> None:
        self.transfers.revise(build_insert_revision(self.transfers, batch))
        for version, new_transfers in self.transfers.revisions_after(
            self.flagged.version
        ):
            withdrawals = self.transfers.lookup(
                _expand_to_day_range(new_transfers, 0, 1)
            ).filter("profit < 0")
            deposits = self.transfers.lookup(
                _expand_to_day_range(new_transfers, -1, 1)
            ).filter("profit > 0")
            timeline = _build_event_timeline(withdrawals, deposits).persist()
            try:
                # New deposits only increase a flagged row's totals, so flags are never retracted.
                self.flagged.revise(
                    _find_withdrawals_after_deposits(timeline).withColumn(SIGN, lit(1)),
                    version,
                )
            finally:
                timeline.unpersist()

    def result(self) -> DataFrame:
        return self.flagged.read()


def _expand_to_day_range(
    transfers: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    days = sequence(col("day") + start_offset, col("day") + end_offset)
    return transfers.select("login", explode(days).alias("day")).distinct()


def _build_event_timeline(withdrawals: DataFrame, deposits: DataFrame) -> DataFrame:
    """Union withdrawal events with a start and an end event for each deposit's 24-hour window."""
    deposit_events = deposits.selectExpr(
        "ticket",
        "login",
        "profit",
        f"stack(2, record_time + 1, 1L, record_time + {DAY + 1}, -1L) AS (time, step)",
    )
    withdrawal_events = withdrawals.selectExpr(
        "ticket", "login", "profit", "record_time AS time", "0L AS step"
    )
    return deposit_events.unionByName(withdrawal_events).withColumn(
        "is_withdrawal", col("step") == 0
    )


def _find_withdrawals_after_deposits(timeline: DataFrame) -> DataFrame:
    """Return withdrawals inside a deposit's window, using running totals to avoid a range join."""
    running_totals = with_window_aggregates(
        timeline.withColumn("moved", col("profit") * col("step")),
        keys=["login"],
        order=["time", "is_withdrawal", "ticket"],
        deposit_count=sum_of(col("step")),
        deposit_total=sum_of(to_decimal("moved")),
    )
    return running_totals.filter("is_withdrawal AND deposit_count > 0")


def stream_quick_withdrawals(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Flag the withdrawals that follow a deposit on the same account within 24 hours."""
    return QuickWithdrawals(Book.of(spark, source), store).run(feed)
