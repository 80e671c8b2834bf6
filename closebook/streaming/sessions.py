"""Sessionization of trading activity per account."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from closebook.functions.clock import DAY, time_bucket
from closebook.functions.ledger import is_first_version, is_trade
from closebook.functions.money import coalesce_zero
from closebook.jobs.upsert import BY_TICKET
from closebook.operators.merge import build_diff_revision, build_insert_revision
from closebook.sources.book import Book, Source
from closebook.sources.keyed import KeyedTable
from closebook.sources.stripes import StripePartitioner
from closebook.streaming.feed import Feed, StreamJob

SESSION_GAP_SECONDS = 1800


class TradingSessions(StreamJob):
    """Sessionizes each batch's new trades, merging with stored sessions within the session gap."""

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_trading_sessions")
        self.openings = KeyedTable(
            self.spark,
            f"{self.folder}/openings",
            "ticket BIGINT NOT NULL, login BIGINT, record_time BIGINT, volume INT",
            key=["ticket"],
            stripe=BY_TICKET,
        )
        self.sessions = KeyedTable(
            self.spark,
            f"{self.folder}/trading_sessions",
            "login BIGINT NOT NULL, first_time BIGINT NOT NULL, last_time BIGINT,"
            " trade_count BIGINT, total_volume BIGINT",
            key=["login", "first_time"],
            stripe=StripePartitioner("last_time", DAY),
        )
        self.openings.create_if_absent()
        self.sessions.create_if_absent()

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_first_version() & is_trade()).select(
            *self.openings.schema.names
        )

    def apply(self, batch: DataFrame) -> None:
        self.openings.revise(build_insert_revision(self.openings, batch))
        for version, new_trades in self.openings.revisions_after(self.sessions.version):
            min_time = new_trades.agg(F.min("record_time")).first()[0] or 0
            existing = self.sessions.lookup(
                new_trades.select("login").distinct(), min_time - SESSION_GAP_SECONDS
            )
            merged = _merge_spans(
                existing.unionByName(_pre_aggregate_spans(new_trades))
            )
            self.sessions.revise(build_diff_revision(existing, merged), version)

    def result(self) -> DataFrame:
        return self.sessions.read()


def _pre_aggregate_spans(new_trades: DataFrame) -> DataFrame:
    """Pre-aggregate newly opened trades by login and 30-minute tumbling window.

    Trades in one window always share a session. This caps each account at 48 rows per day.
    """
    return (
        new_trades.groupBy(
            "login", time_bucket("record_time", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
            count("*").alias("trade_count"),
            coalesce_zero(F.sum("volume")).alias("total_volume"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each login's time spans that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    window = Window.partitionBy("login").orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_time") <= previous_end + SESSION_GAP_SECONDS
    return (
        spans.withColumn(
            "start", when(~is_within_gap.eqNullSafe(True), col("first_time"))
        )
        .withColumn("first_time", F.max("start").over(window))
        .groupBy("login", "first_time")
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_volume").alias("total_volume"),
        )
    )


def stream_trading_sessions(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Group each account's newly opened trades into sessions with a 30-minute inactivity gap.

    Active sessions are also stored, and a late-arriving trade may merge two sessions.
    """
    return TradingSessions(Book.of(spark, source), store).run(feed)
