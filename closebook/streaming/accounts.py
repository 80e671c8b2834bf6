"""Streaming job that maintains the live account P&L table from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.functions.clock import today
from closebook.functions.money import MONEY
from closebook.jobs.upsert import BY_LOGIN, DEALING_DETAILS, StoredLedger
from closebook.operators.merge import build_increment_revision
from closebook.plans.enrich import real_accounts
from closebook.plans.pnl.periods import (
    PERIOD_ROWS_SCHEMA,
    build_period_rows,
    with_comparisons,
)
from closebook.plans.pnl.statement import compute_equity_and_pnl, extract_postings
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.workspace import materialize
from closebook.streaming.derived import ACCOUNT_TABLES, DependencyManifest
from closebook.streaming.feed import Feed, StreamJob

_ACCOUNT_STATE_SCHEMA = (
    f"login BIGINT NOT NULL, equity {MONEY}, pnl {MONEY}, is_real BOOLEAN, eur_factor DOUBLE,"
    f" has_zero_rate BOOLEAN, baselines ARRAY<STRUCT<effective_period: STRING, pnl: {MONEY}>>"
)


def extract_signed_postings(changes: DataFrame) -> DataFrame:
    """Extract postings from signed ledger changes, negating the amounts of retracted rows."""
    return extract_postings(changes).withColumn("amount", col("amount") * col(SIGN))


class LiveAccountPnl(StreamJob):
    """Maintains the ledger, exact per-account state, and the rounded live table derived from it.

    Each batch updates only the affected accounts. When the date, accounts, rates or baselines
    change, all accounts are revalued from their stored state without rescanning the ledger.
    """

    def __init__(
        self,
        book: Book,
        as_of: date | None = None,
        store: str | None = None,
        zone: str = "UTC",
    ):
        super().__init__(book, store, "stream_live_account_pnl")
        self.as_of, self.zone = as_of, zone
        self.ledger = StoredLedger(book, self.folder, without=DEALING_DETAILS)
        self.standings = KeyedTable(
            self.spark,
            f"{self.folder}/standings",
            _ACCOUNT_STATE_SCHEMA,
            ["login"],
            BY_LOGIN,
        )
        key = ["login", "effective_period"]
        self.live = KeyedTable(
            self.spark,
            f"{self.folder}/live_account_pnl",
            PERIOD_ROWS_SCHEMA,
            key,
            BY_LOGIN,
        )
        self._basis = DependencyManifest(self.spark, f"{self.live.location}/_basis")

    def apply(self, batch: DataFrame) -> None:
        self.ledger.merge(batch)

    def publish(self, book: Book) -> None:
        if self.standings.version is not None:
            for version, ledger_changes in self.ledger.movements_after(
                self.standings.version
            ):
                deltas = compute_equity_and_pnl(extract_signed_postings(ledger_changes))
                self.standings.revise(
                    build_increment_revision(self.standings, deltas), version
                )
        as_of = self.as_of or today(self.zone)
        tables = (*ACCOUNT_TABLES, "account_mappings", "live_rates", "account_history")
        self._basis.renew(
            lambda: self._convert_all(book, as_of), as_of, book.fingerprint(*tables)
        )
        for version, state_changes in self.standings.revisions_after(self.live.version):
            self.live.revise(
                build_period_rows(state_changes.filter("is_real"), SIGN), version
            )

    def _convert_all(self, book: Book, as_of: date) -> None:
        if self.standings.version is None:
            totals = compute_equity_and_pnl(extract_postings(self.ledger.read()))
        else:
            totals = self.standings.read().select("login", "equity", "pnl")
        real_logins = real_accounts(book).select("login", lit(True).alias("is_real"))
        state = materialize(
            with_comparisons(totals.join(real_logins, "login", "full"), book, as_of)
        )
        version = self.ledger.table.version
        self.standings.replace(state, version)
        self.live.replace(build_period_rows(state.filter("is_real")), version)

    def result(self) -> DataFrame:
        return self.live.read()


def stream_live_account_pnl(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    store: str | None = None,
    feed: Feed | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Update each account's live P&L and period changes as ledger changes arrive.

    Every refresh uses the current accounts and rates. If `as_of` is omitted, the job tracks the
    current date in `zone`.
    """
    return LiveAccountPnl(Book.of(spark, source), as_of, store, zone).run(feed)
