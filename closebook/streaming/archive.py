"""A date-partitioned archive that stores every change exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_distinct, count_if
from pyspark.sql.types import DateType, StructType

from closebook.functions.clock import DAY, utc_date
from closebook.functions.money import cast_decimals_to_double, exact_sum, coalesce_zero
from closebook.sources import files
from closebook.sources.book import Book, Source
from closebook.sources.schemas import TRADE_CHANGES
from closebook.sources.stripes import StripePartitioner
from closebook.streaming.feed import Feed, StreamJob

_SCHEMA = StructType(list(TRADE_CHANGES)).add("record_date", DateType())
_CHANGE_KEY = ["ticket", "version"]
_TIME_PARTITIONER = StripePartitioner("record_time", DAY)


class ChangeArchive(StreamJob):
    """Deduplicates changes against the archive and appends them, partitioned by record date.

    A duplicate has the same record time as its original, so only the partitions and Parquet pages
    near a batch's record times are scanned. No deduplication state accumulates in the stream.
    """

    def __init__(self, book: Book, store: str | None = None):
        super().__init__(book, store, "stream_change_archive")
        self.location = f"{self.folder}/archive"
        files.make_folder(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the archived changes, including the `record_date` partition column."""
        return self.spark.read.schema(_SCHEMA).parquet(self.location)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("record_date", utc_date("record_time"))

    def apply(self, batch: DataFrame) -> None:
        new_changes = batch.dropDuplicates(_CHANGE_KEY)
        dates = batch.agg(collect_set(col("record_date").cast("string"))).first()[0]
        partition_paths = [f"{self.location}/record_date={day}" for day in dates]
        if partition_paths := [
            path for path in partition_paths if files.exists(self.spark, path)
        ]:
            archived = self.spark.read.schema(TRADE_CHANGES).parquet(*partition_paths)
            candidates = archived.filter(_TIME_PARTITIONER.around(batch).ranges).select(
                *_CHANGE_KEY
            )
            existing_keys = candidates.join(
                batch.select(*_CHANGE_KEY).distinct(), _CHANGE_KEY, "left_semi"
            )
            new_changes = new_changes.join(existing_keys, _CHANGE_KEY, "left_anti")
        (
            new_changes.hint("rebalance", "record_date")
            .sortWithinPartitions("record_date", _TIME_PARTITIONER.column)
            .write.partitionBy("record_date")
            .parquet(self.location, mode="append")
        )

    def result(self) -> DataFrame:
        by_date = self.read().groupBy("record_date")
        return cast_decimals_to_double(
            by_date.agg(
                count("*").alias("change_count"),
                count_distinct("ticket").alias("ticket_count"),
                count_if("is_deleted").alias("deletions"),
                coalesce_zero(exact_sum("profit")).alias("profit_checksum"),
            )
        )


def stream_change_archive(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Archive every change in the feed exactly once and return a summary per record date."""
    return ChangeArchive(Book.of(spark, source), store).run(feed)
