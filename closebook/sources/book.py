"""A single access point for the broker's input tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from closebook.sources import files
from closebook.sources.schemas import INPUTS, conform_to_schema
from closebook.sources.views import parquet_table_identifier


def _table(name: str) -> property:
    return property(lambda book: book.table(name), doc=f"The `{name}` table.")


class Book:
    """The input tables, each loaded lazily and validated against its declared schema.

    `loader` maps a table name to a DataFrame, so any Spark source can feed the reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        locations: Mapping[str, str] | None = None,
        catalog_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._load = loader
        self._locations = locations or {}
        self._catalog_names = catalog_names or {}
        self._opened: dict[str, DataFrame] = {}
        self._last_seen: dict[str, tuple[list, DataFrame]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Book:
        """Create a book from `<folder>/<table>.parquet` paths, each a file or a directory."""
        locations = {name: f"{os.fspath(folder)}/{name}.parquet" for name in INPUTS}
        return cls(spark, lambda name: spark.read.parquet(locations[name]), locations)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Book:
        """Create a book from tables registered as `<database>.<table>` in any catalog."""
        qualified_names = {name: f"{database}.{name}" for name in INPUTS}
        return cls(
            spark,
            lambda name: spark.table(qualified_names[name]),
            catalog_names=qualified_names,
        )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Book:
        """Return `source` if it is already a book; otherwise create one from that directory."""
        return source if isinstance(source, Book) else cls.from_folder(spark, source)

    def with_tables(self, **overrides: DataFrame | Callable[[], DataFrame]) -> Book:
        """Return a copy with tables overridden, each by a DataFrame or a callable returning one."""
        if unknown := overrides.keys() - INPUTS.keys():
            raise KeyError(f"not input tables: {sorted(unknown)}")

        def load_table(name: str) -> DataFrame:
            if name not in overrides:
                return self._load(name)
            return overrides[name]() if callable(overrides[name]) else overrides[name]

        def drop_overridden(sources: Mapping[str, str]) -> dict[str, str]:
            return {
                name: source
                for name, source in sources.items()
                if name not in overrides
            }

        return Book(
            self.spark,
            load_table,
            drop_overridden(self._locations),
            drop_overridden(self._catalog_names),
        )

    def reopened(self) -> Book:
        """Return a refreshed copy that picks up files written since the tables were loaded."""
        book = Book(self.spark, self._load, self._locations, self._catalog_names)
        book._last_seen = dict(self._last_seen)
        return book

    def location(self, name: str) -> str | None:
        """Return a table's Parquet path, or None if it comes from another source."""
        return self._locations.get(name)

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier. Stored tables are re-resolved on every query."""
        df = self.table(name)
        if name in self._locations:
            return parquet_table_identifier(self._locations[name])
        if name in self._catalog_names:
            return self._catalog_names[name]
        view_name = f"{name}_{uuid.uuid4().hex}"
        df.createTempView(view_name)
        return view_name

    def fingerprint(self, *names: str) -> str:
        """Hash the tables for change detection, using file metadata if available, else rows."""
        return hashlib.sha1(
            repr([self._facts(name) for name in names]).encode()
        ).hexdigest()

    def _facts(self, name: str) -> list:
        """Return a table's fingerprint inputs, reusing its DataFrame if its files are unchanged."""
        if not (location := self.location(name)):
            checksum_df = self.table(name).selectExpr(
                "count(*)", "sum(xxhash64(*)::DECIMAL(19))"
            )
            return list(checksum_df.first())
        input_files = (
            self.spark.read.schema(INPUTS[name]).parquet(location).inputFiles()
        )
        metadata = [sorted(input_files), files.list_file_metadata(self.spark, location)]
        previous_metadata, previous_df = self._last_seen.get(name, (None, None))
        self._opened[name] = (
            previous_df if metadata == previous_metadata else self._open(name)
        )
        self._last_seen[name] = metadata, self._opened[name]
        return metadata

    def _open(self, name: str) -> DataFrame:
        return conform_to_schema(self._load(name), INPUTS[name], name)

    def table(self, name: str) -> DataFrame:
        """Return an input table with exactly its declared columns."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    trades = _table("trades")
    trade_changes = _table("trade_changes")
    users = _table("users")
    account_groups = _table("account_groups")
    instruments = _table("instruments")
    live_rates = _table("live_rates")
    rate_ticks = _table("rate_ticks")
    account_mappings = _table("account_mappings")
    account_history = _table("account_history")
    segment_history = _table("segment_history")


# The input type of every report: a book, or the path to a directory containing its tables.
Source = Book | str | os.PathLike
