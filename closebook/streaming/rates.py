"""Streaming job that maintains the latest exchange rate per currency from the quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.quotes import is_usable_quote, quote
from closebook.sources.book import Book, Source
from closebook.sources.versioned import VersionedTable
from closebook.streaming.feed import Feed, StreamJob

_SCHEMA = "currency STRING, tick_id BIGINT, quoted_at TIMESTAMP, fx_to_eur DOUBLE"


class LiveRates(StreamJob):
    """Merges each batch into the stored table, keeping the latest quote per currency.

    This avoids a streaming aggregation, which would commit a state file per shuffle partition in
    every batch for only a handful of currencies.
    """

    feed_table = "rate_ticks"

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_live_rates")
        self.rates = VersionedTable(self.spark, f"{self.folder}/live_rates", _SCHEMA)
        self.rates.create_if_absent()

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_usable_quote())

    def apply(self, batch: DataFrame) -> None:
        self.rates.replace(
            batch.unionByName(self.rates.read())
            .groupBy("currency")
            .agg(F.max(quote()).alias("latest"))
            .select("currency", "latest.*")
        )

    def result(self) -> DataFrame:
        return self.rates.read()


def stream_live_rates(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the latest valid quote per currency, ignoring older quotes that arrive late."""
    return LiveRates(Book.of(spark, source), store).run(feed)
