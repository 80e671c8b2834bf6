"""Versioned Parquet tables with atomic commits.

Every write goes to a new numbered directory and is committed once Spark writes its `_SUCCESS`
marker. Nothing is overwritten, so a failed write leaves the table unchanged and readers are
isolated from writes. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from closebook.sources import files
from closebook.sources.views import parquet_table_identifier

# Commit directories are named as partitions of this column, so that SQL can filter by commit.
COMMIT = "commit"
_FOLDER_NAME = re.compile(rf"(?:{COMMIT}=)?(\d+)-(revision|digest|full)-[0-9a-f]+")

_listing_cache: ContextVar[dict | None] = ContextVar("listings", default=None)


@contextmanager
def remembering_commits() -> Iterator[None]:
    """Cache each table's commit listing within the block. This thread must be the only writer."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


class CommitKind(IntEnum):
    """The commit type: one update, all updates since the last full commit, or a full snapshot."""

    REVISION = 1
    DIGEST = 2
    FULL = 3


class Commit(NamedTuple):
    """A single write. Ties on `number` go to the higher `kind`, then to the later write."""

    number: int
    kind: CommitKind
    location: str


class VersionedTable:
    """A table in which each write commits a new full snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    @property
    def version(self) -> int | None:
        """The latest commit number, or None if there are no commits."""
        return next((commit.number for commit in self._commits()), None)

    def create_if_absent(
        self, load_initial: Callable[[], DataFrame] | None = None, number: int = 0
    ) -> None:
        """Create the table as commit `number` if absent, either from `load_initial` or empty."""
        if self.version is not None:
            return
        if load_initial:
            self.replace(load_initial(), number)
        else:
            empty_df = self.spark.range(0).select(
                lit(None).cast(self.schema).alias("row")
            )
            self._commit(empty_df.select("row.*"), CommitKind.FULL, number)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._load(self._current()[-1], self.schema).select(*self.schema.names)

    def current_folder(self) -> str:
        """Return the plain Parquet directory of the latest full commit, for external readers."""
        return self._current()[-1].location

    def replace(self, df: DataFrame, number: int | None = None, **options) -> None:
        """Replace the table's contents with `df` as commit `number` (by default, the next one).

        `options` are passed to Spark's Parquet writer.
        """
        self._commit(
            self._typed(df), CommitKind.FULL, number, self._partition_by, **options
        )

    def superseded(self) -> list[str]:
        """List the directories that `read` no longer needs, for a retention policy to expire."""
        active_commits = set(self._current())
        return [
            commit.location
            for commit in self._commits()
            if commit not in active_commits
        ]

    def _commits(self) -> Iterator[Commit]:
        """Yield the completed commits, newest first."""
        attempts = self._attempts()
        for commit in sorted(attempts, reverse=True):
            attempts[commit] = attempts[commit] or files.exists(
                self.spark, f"{commit.location}/_SUCCESS"
            )
            if attempts[commit]:
                yield commit

    def _attempts(self) -> dict[Commit, bool]:
        """Map each attempted commit to whether it is known to have completed."""
        listings = _listing_cache.get()
        listings = {} if listings is None else listings
        if self.location not in listings:
            matches = map(
                _FOLDER_NAME.fullmatch, files.list_names(self.spark, self.location)
            )
            listings[self.location] = {
                Commit(
                    int(match[1]),
                    CommitKind[match[2].upper()],
                    f"{self.location}/{match[0]}",
                ): False
                for match in matches
                if match
            }
        return listings[self.location]

    def _current(self) -> list[Commit]:
        """Return the active commits, newest first: revisions, any digest, then the full commit."""
        commits = []
        for commit in self._commits():
            if commit.kind is CommitKind.FULL:
                return [*commits, commit]
            if not commits or commits[-1].kind is CommitKind.REVISION:
                commits.append(commit)
        raise FileNotFoundError(f"nothing has been stored in {self.location}")

    def _load(self, commit: Commit, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(commit.location)

    def _typed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(*casts, *extra_exprs)

    def _next_number(self) -> int:
        version = self.version
        return 0 if version is None else version + 1

    def _commit(
        self,
        df: DataFrame,
        kind: CommitKind,
        number: int | None,
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        number = self._next_number() if number is None else number
        attempts = self._attempts()
        attempt_index = sum(attempt.number == number for attempt in attempts)
        folder = f"{COMMIT}={number:08d}-{kind.name.lower()}-{attempt_index:06x}{uuid.uuid4().hex[:8]}"
        commit = Commit(number, kind, f"{self.location}/{folder}")
        (
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**options)
            .partitionBy(*partition_by)
            .parquet(commit.location)
        )
        attempts[commit] = True


class PublishedTable(VersionedTable):
    """A table that also publishes each completed commit in a marker file that SQL can query."""

    def replace(self, df: DataFrame, number: int | None = None, **options) -> None:
        super().replace(df, number, **options)
        commit_id = self.current_folder().rpartition("=")[2]
        files.write_text_atomic(
            self.spark, f"{self.location}_commits/{commit_id}", commit_id
        )

    def query(self) -> str:
        """Return SQL that selects the latest published commit without scanning other commits."""
        commit_log_path = f"{self.location}_commits".replace("`", "``")
        return (
            f"SELECT {', '.join(self.schema.names)} FROM {parquet_table_identifier(self.location)}"
            f" WHERE `{COMMIT}` = (SELECT max(value) FROM text.`{commit_log_path}`)"
        )
