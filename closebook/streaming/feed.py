"""Parquet file stream source and the base class for streaming jobs."""

import hashlib
import math
import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha1, unix_micros
from pyspark.sql.streaming import StreamingQuery

from closebook.sources import files
from closebook.sources.book import Book
from closebook.sources.schemas import INPUTS, conform_to_schema
from closebook.sources.versioned import remembering_commits
from closebook.sources.workspace import resolve_store

REPLAY_BATCHES = 3
# How often a polling job checks for a new date, rates or accounts while its feed is idle.
REFRESH_SECONDS = 30
# Default lookback for jobs that cover a date range.
DEFAULT_DAYS_BACK = 7

_DELIVERY = "delivery"


@dataclass(frozen=True)
class Feed:
    """A landing directory for incoming Parquet files, each with a unique name.

    With a trigger `interval` such as "1 minute", a job polls it until stopped. Without one, the
    job processes the available files and terminates.
    """

    location: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Validate existing files against the input table's schema and open the stream."""
        try:
            conform_to_schema(spark.read.parquet(self.location), INPUTS[table], table)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return (
            spark.readStream.schema(INPUTS[table])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", True)
            # By default, Spark skips files more than a week older than the newest one.
            .option("maxFileAge", "100000d")
            .parquet(self.location)
        )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of a feed to their stored tables.

    Applying a batch is idempotent, and derived tables first catch up with their source, so a job
    can be stopped at any point, even mid-batch. There is no watermark, so late corrections are
    never dropped.
    """

    feed_table = "trade_changes"

    def __init__(self, book: Book, store: str | None, name: str):
        self.book = book
        self.spark = book.spark
        self.folder = f"{resolve_store(book.spark, store)}/{name}"
        self._writing = threading.RLock()

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Filters here are pushed down to the scan."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one prepared micro-batch to the stored tables."""

    def publish(self, book: Book) -> None:
        """Update outputs that also depend on the date or the book's current tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def refresh(self, batch: DataFrame | None = None) -> None:
        """Apply the batch, if provided, then publish the outputs."""
        with self._writing, remembering_commits():
            self.book = self.book.reopened()
            if batch is not None:
                self.apply(batch)
            self.publish(self.book)

    def start(
        self, feed: DataFrame, interval: str | None = None, source_id: str = "default"
    ) -> StreamingQuery:
        """Start a query on any stream with the feed's columns, checkpointed per `source_id`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_id = hashlib.sha1(source_id.encode()).hexdigest()
        return (
            self.prepare(
                conform_to_schema(feed, INPUTS[self.feed_table], self.feed_table)
            )
            .writeStream.foreachBatch(lambda batch, _: self.refresh(batch))
            .option("checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_id}")
            .trigger(**trigger)
            .start()
        )

    def follow(self, feed: Feed | None = None) -> StreamingQuery:
        """Start a streaming query on `feed`, defaulting to the book's recorded feed."""
        feed = feed or self._stage_recorded_feed()
        return self.start(
            feed.read(self.spark, self.feed_table), feed.interval, feed.location
        )

    def run(
        self, feed: Feed | None = None, *concurrent_queries: StreamingQuery
    ) -> DataFrame:
        """Run until the feed's query and all `concurrent_queries` terminate; return the result."""
        queries = list(concurrent_queries)
        try:
            queries.append(self.follow(feed))
            while not all(
                [query.awaitTermination(REFRESH_SECONDS) for query in queries]
            ):
                self.refresh()
        finally:
            for query in queries:
                query.stop()
        self.refresh()
        return self.result()

    def _first_date(self, override: date | None, end_date: date) -> date:
        """Return `override` or the stored start date, which defaults to a week before `end_date`.

        The date is persisted on the first run, so a job that resumes on a later day skips no dates.
        """
        marker_path = f"{self.folder}/_first_date"
        if not files.exists(self.spark, marker_path):
            start_date = override or end_date - timedelta(days=DEFAULT_DAYS_BACK)
            files.write_text_atomic(self.spark, marker_path, start_date.isoformat())
        return override or date.fromisoformat(files.read_text(self.spark, marker_path))

    def _stage_recorded_feed(self) -> Feed:
        """Stage new deliveries from the recorded feed, split into files for several micro-batches.

        A delivery is a source file identified by path, size and modification time, so a replaced
        file counts as new. A table that is not file-backed is treated as a single delivery.
        """
        book = self.book.reopened()
        staging_dir = f"{self.folder}/inbox"
        if book.location(self.feed_table):
            mtime = unix_micros("_metadata.file_modification_time")
            fingerprint = concat_ws(
                " ", "_metadata.file_path", "_metadata.file_size", mtime
            )
        else:
            fingerprint = lit(book.fingerprint(self.feed_table))

        def list_staged_ids() -> set[str]:
            return {
                name.partition("=")[2]
                for name in files.list_names(self.spark, staging_dir)
            } - {""}

        files.make_folder(self.spark, staging_dir)
        existing_ids = list_staged_ids()
        recorded_feed = book.table(self.feed_table).withColumn(
            _DELIVERY, sha1(fingerprint)
        )
        new_rows = recorded_feed.filter(~col(_DELIVERY).isin(*existing_ids))
        if not (row_count := new_rows.count()):
            return Feed(staging_dir)
        (
            new_rows.write.option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", math.ceil(row_count / REPLAY_BATCHES))
            .partitionBy(_DELIVERY)
            .parquet(staging_dir, mode="overwrite")
        )
        new_paths = (
            f"{staging_dir}/{_DELIVERY}={delivery}"
            for delivery in list_staged_ids() - existing_ids
        )
        part_files = (
            self.spark.read.schema(new_rows.schema).parquet(*new_paths).inputFiles()
        )
        return Feed(staging_dir, math.ceil(len(part_files) / REPLAY_BATCHES))
