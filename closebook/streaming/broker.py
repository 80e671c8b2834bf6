"""Streaming job that maintains the broker's live P&L from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.functions.clock import today
from closebook.functions.money import MONEY
from closebook.jobs.upsert import DEALING_DETAILS, StoredLedger
from closebook.plans.pnl.broker import (
    PNL_METRICS,
    LEDGER_COMPONENTS,
    compute_broker_metrics,
    compute_ledger_components,
)
from closebook.rules import SEGMENT, TRADING_DAY_START
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN
from closebook.sources.versioned import VersionedTable
from closebook.streaming.derived import (
    ACCOUNT_TABLES,
    SEGMENT_COLUMNS,
    DependencyManifest,
    RunningTotals,
)
from closebook.streaming.feed import Feed, StreamJob

_TOTALS_SCHEMA = ", ".join(
    [SEGMENT_COLUMNS, *(f"{name} {MONEY}" for name in LEDGER_COMPONENTS)]
)
_METRICS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in PNL_METRICS)


class LiveBrokerPnl(StreamJob):
    """Maintains the ledger and exact per-segment totals, updated incrementally by each batch.

    Totals are fully recomputed only when the date or the accounts change. If `as_of` is omitted,
    the job tracks the current date in `zone`.
    """

    def __init__(
        self,
        book: Book,
        as_of: date | None = None,
        store: str | None = None,
        zone: str = "UTC",
        day_start: int = TRADING_DAY_START,
    ):
        super().__init__(book, store, "stream_live_broker_pnl")
        self.as_of = as_of
        self.zone = zone
        self.day_start = day_start
        self.ledger = StoredLedger(book, self.folder, without=DEALING_DETAILS)
        self.totals = RunningTotals(
            self.ledger.table, f"{self.folder}/totals", _TOTALS_SCHEMA, SEGMENT
        )
        self.figures = VersionedTable(
            self.spark, f"{self.folder}/figures", _METRICS_SCHEMA
        )
        self._basis = DependencyManifest(self.spark, f"{self.figures.location}/_basis")

    def apply(self, batch: DataFrame) -> None:
        self.ledger.merge(batch)

    def publish(self, book: Book) -> None:
        as_of = self.as_of or today(self.zone)
        dependencies = (
            as_of,
            self.zone,
            self.day_start,
            book.fingerprint(*ACCOUNT_TABLES),
        )

        def aggregate_components(signed_rows: DataFrame) -> DataFrame:
            active_rows = signed_rows.filter("NOT is_deleted")
            return compute_ledger_components(
                active_rows,
                book,
                as_of,
                self.zone,
                weight=col(SIGN),
                day_start=self.day_start,
            )

        def write_metrics() -> None:
            totals = self.totals.catch_up(aggregate_components, *dependencies)
            self.figures.replace(compute_broker_metrics(totals, book, as_of))

        fingerprint = book.fingerprint("live_rates", "segment_history")
        self._basis.renew(
            write_metrics, self.ledger.table.version, fingerprint, *dependencies
        )

    def result(self) -> DataFrame:
        if self.figures.version is None:
            self.refresh()
        return self.figures.read()


def stream_live_broker_pnl(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    store: str | None = None,
    feed: Feed | None = None,
    zone: str = "UTC",
    day_start: int = TRADING_DAY_START,
) -> DataFrame:
    """Update the broker's intraday P&L as ledger changes arrive.

    Every refresh uses the current accounts and rates. The trading day starts `day_start` seconds
    after midnight in `zone`. If `as_of` is omitted, the job rolls over to each new date.
    """
    return LiveBrokerPnl(Book.of(spark, source), as_of, store, zone, day_start).run(
        feed
    )
