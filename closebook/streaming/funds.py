"""Streaming job that maintains the broker's client liabilities from ledger changes and quotes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.functions.ledger import counts_in_equity
from closebook.functions.money import MONEY, exact_sum, coalesce_zero, to_eur
from closebook.jobs.upsert import BY_LOGIN, DEALING_DETAILS, StoredLedger
from closebook.operators.merge import build_increment_revision
from closebook.plans.enrich import join_live_rates, join_real_accounts
from closebook.rules import SEGMENT
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.versioned import VersionedTable
from closebook.streaming.accounts import extract_signed_postings
from closebook.streaming.derived import (
    ACCOUNT_TABLES,
    SEGMENT_COLUMNS,
    DependencyManifest,
    RunningTotals,
)
from closebook.streaming.feed import Feed, StreamJob
from closebook.streaming.rates import LiveRates

_SEGMENT_COUNT_COLUMNS = (
    f"{SEGMENT_COLUMNS}, account_count BIGINT, deficit_accounts BIGINT"
)
_BALANCES_SCHEMA = (
    f"login BIGINT NOT NULL, equity {MONEY}, deposits {MONEY}, postings BIGINT"
)
_TOTALS_SCHEMA = f"{_SEGMENT_COUNT_COLUMNS}, owed {MONEY}, deficit {MONEY}, pnl {MONEY}"
_FUNDS_SCHEMA = f"{_SEGMENT_COUNT_COLUMNS}, fx_to_eur DOUBLE, owed_eur DOUBLE, deficit_eur DOUBLE, pnl_eur DOUBLE"


class ClientFunds(StreamJob):
    """Maintains the ledger, per-login balances and per-segment totals in account currency.

    A new quote therefore revalues only the segment totals, not individual accounts. When the
    accounts change, the totals are recomputed from the balances.
    """

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_client_funds")
        self.quotes = _NotifyingRates(book, self.folder, self.refresh)
        self.ledger = StoredLedger(book, self.folder, without=DEALING_DETAILS)
        self.balances = KeyedTable(
            self.spark, f"{self.folder}/balances", _BALANCES_SCHEMA, ["login"], BY_LOGIN
        )
        self.balances.create_if_absent(
            lambda: _aggregate_balances(self.ledger.read().withColumn(SIGN, lit(1))),
            self.ledger.table.version,
        )
        self.totals = RunningTotals(
            self.balances, f"{self.folder}/totals", _TOTALS_SCHEMA, SEGMENT
        )
        self.funds = VersionedTable(
            self.spark, f"{self.folder}/client_funds", _FUNDS_SCHEMA
        )
        self._basis = DependencyManifest(self.spark, f"{self.funds.location}/_basis")

    def apply(self, batch: DataFrame) -> None:
        self.ledger.merge(batch)
        for version, changes in self.ledger.movements_after(self.balances.version):
            self.balances.revise(
                build_increment_revision(self.balances, _aggregate_balances(changes)),
                version,
            )

    def publish(self, book: Book) -> None:
        accounts_fingerprint = book.fingerprint(*ACCOUNT_TABLES)
        rates = self.quotes.rates

        def write_funds() -> None:
            totals = self.totals.catch_up(
                lambda df: _aggregate_segment_totals(df, book), accounts_fingerprint
            )
            with_rates = join_live_rates(
                totals, book.with_tables(live_rates=rates.read())
            )
            eur_columns = {
                f"{name}_eur": to_eur(name) for name in ("owed", "deficit", "pnl")
            }
            self.funds.replace(
                with_rates.filter("account_count > 0").withColumns(eur_columns)
            )

        self._basis.renew(
            write_funds, self.balances.version, rates.version, accounts_fingerprint
        )

    def result(self) -> DataFrame:
        return self.funds.read()


class _NotifyingRates(LiveRates):
    def __init__(self, book: Book, store: str, on_publish: Callable[[], None]):
        super().__init__(book, store)
        self._notify = on_publish

    def publish(self, book: Book) -> None:
        self._notify()


def _aggregate_balances(signed_rows: DataFrame) -> DataFrame:
    return (
        extract_signed_postings(signed_rows.filter(counts_in_equity()))
        .groupBy("login")
        .agg(
            coalesce_zero(exact_sum("amount")).alias("equity"),
            coalesce_zero(exact_sum("amount", col("cash_kind") == "deposits")).alias(
                "deposits"
            ),
            F.sum(SIGN).alias("postings"),
        )
    )


def _aggregate_segment_totals(balances: DataFrame, book: Book) -> DataFrame:
    account_exprs = {
        "account_count": "1",
        "deficit_accounts": "INT(equity < 0)",
        "owed": "greatest(equity, 0)",
        "deficit": "least(equity, 0)",
        "pnl": "equity - deposits",
    }
    sums = (
        f"sum(IF({SIGN} > 0, {expr}, -({expr}))) AS {name}"
        for name, expr in account_exprs.items()
    )
    accounts = join_real_accounts(balances.filter("postings > 0"), book)
    return accounts.groupBy(*SEGMENT).agg(*map(F.expr, sums))


def stream_client_funds(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
    quotes: Feed | None = None,
) -> DataFrame:
    """Maintain per-segment EUR totals of funds owed to clients and of account deficits.

    Consumes ledger changes from `feed` and rates from `quotes` concurrently. Every refresh uses
    the current accounts.
    """
    job = ClientFunds(Book.of(spark, source), store)
    return job.run(feed, job.quotes.follow(quotes))
