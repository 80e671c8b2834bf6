"""Realised P&L per hour and instrument, updated when trades are corrected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from closebook.functions.clock import DAY, HOUR, to_epoch_seconds, time_bucket, today
from closebook.functions.ledger import is_trade, net_amount
from closebook.functions.money import CONVERTED, cast_decimals_to_double, to_eur
from closebook.jobs.upsert import BY_TICKET
from closebook.operators.merge import build_increment_revision, build_upsert_revision
from closebook.plans.enrich import join_live_rates, join_real_accounts_by_row
from closebook.sources.book import Book, Source
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.stripes import StripePartitioner
from closebook.streaming.derived import ACCOUNT_TABLES, DependencyManifest
from closebook.streaming.feed import Feed, StreamJob

_HOUR_KEY = ["hour_start", "symbol"]
_HOURS_SCHEMA = f"hour_start TIMESTAMP NOT NULL, symbol STRING, trade_count BIGINT, pnl_eur {CONVERTED}"
# `closing_time` is null for deleted and non-trade tickets.
_TICKETS_SCHEMA = (
    "ticket BIGINT NOT NULL, version BIGINT, login BIGINT, closing_time BIGINT, symbol STRING,"
    " net DOUBLE"
)


class HourlyRealisedPnl(StreamJob):
    """Upserts each ticket's latest P&L in account currency and incrementally updates hourly totals.

    The totals are fully recomputed only when the accounts, rates or start date change.
    """

    def __init__(self, book: Book, since: date | None = None, store: str | None = None):
        super().__init__(book, store, "stream_hourly_realised_pnl")
        self.since = self._first_date(since, today())
        self.tickets = KeyedTable(
            self.spark, f"{self.folder}/tickets", _TICKETS_SCHEMA, ["ticket"], BY_TICKET
        )
        self.hours = KeyedTable(
            self.spark,
            f"{self.folder}/hourly_realised_pnl",
            _HOURS_SCHEMA,
            key=_HOUR_KEY,
            stripe=StripePartitioner("hour_start", DAY),
        )
        self._basis = DependencyManifest(self.spark, f"{self.hours.location}/_basis")
        self.tickets.create_if_absent()
        self.hours.create_if_absent()

    def prepare(self, feed: DataFrame) -> DataFrame:
        closing_time = when(~col("is_deleted") & is_trade(), col("closing_time"))
        ticket_pnl = feed.withColumns(
            {"closing_time": closing_time, "net": net_amount()}
        )
        return ticket_pnl.select(*self.tickets.schema.names)

    def apply(self, batch: DataFrame) -> None:
        self.tickets.revise(build_upsert_revision(self.tickets, batch))

    def publish(self, book: Book) -> None:
        def rebuild() -> None:
            signed_rows = self.tickets.read().withColumn(SIGN, lit(1))
            self.hours.replace(self._per_hour(signed_rows, book), self.tickets.version)

        self._basis.renew(
            rebuild, self.since, book.fingerprint(*ACCOUNT_TABLES, "live_rates")
        )
        for version, changes in self.tickets.revisions_after(self.hours.version):
            revision = build_increment_revision(
                self.hours, self._per_hour(changes, book)
            )
            self.hours.revise(revision.filter("trade_count > 0"), version)

    def _per_hour(self, signed_rows: DataFrame, book: Book) -> DataFrame:
        recent_trades = signed_rows.filter(
            col("closing_time") >= to_epoch_seconds(self.since)
        )
        hour_start = timestamp_seconds(time_bucket("closing_time", HOUR) * HOUR)
        pnl_expr = f"coalesce(sum(IF({SIGN} > 0, pnl_eur, -pnl_eur)), 0)::{CONVERTED} AS pnl_eur"
        return (
            join_live_rates(join_real_accounts_by_row(recent_trades, book), book)
            .withColumns(
                {"hour_start": hour_start, "pnl_eur": to_eur("net").cast(CONVERTED)}
            )
            .groupBy(*_HOUR_KEY)
            .agg(F.sum(SIGN).alias("trade_count"), expr(pnl_expr))
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.hours.read())


def stream_hourly_realised_pnl(
    spark: SparkSession,
    source: Source,
    since: date | None = None,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain clients' realised P&L in EUR per hour and symbol, starting from `since`.

    Every refresh uses the current accounts and rates. `since` defaults to a week before the store's
    first run. It should not precede the start of the feed, as earlier hours would be incomplete.
    """
    return HourlyRealisedPnl(Book.of(spark, source), since, store).run(feed)
