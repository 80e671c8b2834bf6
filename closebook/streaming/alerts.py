"""Alerts on open trades whose floating loss crosses a limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from closebook.functions.ledger import is_open, is_trade, net_amount
from closebook.functions.money import round_to_cents, to_eur
from closebook.jobs.upsert import BY_TICKET
from closebook.operators.merge import build_diff_revision, build_insert_revision
from closebook.operators.scan import Frame, max_of, with_window_aggregates
from closebook.plans.enrich import join_live_rates, join_real_accounts_by_row
from closebook.sources.book import Book, Source
from closebook.sources.keyed import KeyedTable
from closebook.streaming.feed import Feed, StreamJob

LOSS_LIMIT_EUR = -100

_SCHEMA = (
    "ticket BIGINT NOT NULL, version BIGINT NOT NULL, login BIGINT, record_time BIGINT,"
    " pnl_eur DOUBLE"
)


class LossAlerts(StreamJob):
    """Stores all valuations and recomputes a ticket's alerts whenever it gets a new valuation.

    Revisions of `alerts` serve as notifications: sign 1 raises an alert and -1 retracts one.
    """

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_loss_alerts")
        key = ["ticket", "version"]
        partitioner = BY_TICKET
        self.valuations = KeyedTable(
            self.spark, f"{self.folder}/valuations", _SCHEMA, key, partitioner
        )
        self.alerts = KeyedTable(
            self.spark, f"{self.folder}/loss_alerts", _SCHEMA, key, partitioner
        )
        self.valuations.create_if_absent()
        self.alerts.create_if_absent()

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(~col("is_deleted") & is_trade() & is_open()).select(
            "ticket", "version", "login", "record_time", net_amount().alias("net")
        )

    def apply(self, batch: DataFrame) -> None:
        new_rows = build_insert_revision(self.valuations, batch)
        enriched = join_real_accounts_by_row(
            new_rows, self.book, self.valuations.key, sample_from=batch
        )
        self.valuations.revise(
            join_live_rates(enriched, self.book)
            .dropna(subset=["net", "fx_to_eur"])
            .withColumn("pnl_eur", to_eur("net"))
            .withColumn("pnl_eur", round_to_cents("pnl_eur"))
        )
        for table_version, new_valuations in self.valuations.revisions_after(
            self.alerts.version
        ):
            tickets = new_valuations.select("ticket").distinct()
            valuations = self.valuations.lookup(tickets).persist()
            try:
                changes = build_diff_revision(
                    self.alerts.lookup(tickets), _find_limit_crossings(valuations)
                )
                self.alerts.revise(changes, table_version)
            finally:
                valuations.unpersist()

    def result(self) -> DataFrame:
        return self.alerts.read()


def _find_limit_crossings(valuations: DataFrame) -> DataFrame:
    """Return valuations at or beyond the loss limit, unless the ticket's previous one was too."""
    is_breach = (col("pnl_eur") <= LOSS_LIMIT_EUR).alias("is_breach")
    previous = max_of(struct("version", is_breach), Frame.BEFORE)
    with_previous = with_window_aggregates(
        valuations, ["ticket"], ["version"], previous=previous
    )
    return with_previous.filter(
        is_breach & expr("previous.is_breach IS NOT TRUE")
    ).drop("previous")


def stream_loss_alerts(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Raise an alert each time an open trade's floating loss reaches 100 EUR.

    A trade may alert again after recovering, and a late valuation may add or retract an alert.
    """
    return LossAlerts(Book.of(spark, source), store).run(feed)
