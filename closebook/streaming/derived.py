"""Derived tables, updated incrementally from a source and rebuilt when other inputs change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from closebook.operators.rows import union_by_name
from closebook.sources import files
from closebook.sources.keyed import SIGN, KeyedTable
from closebook.sources.versioned import VersionedTable

# Dimension tables that identify real accounts and their segments.
ACCOUNT_TABLES = ("users", "account_groups")
SEGMENT_COLUMNS = "regulator STRING, ib_vs_retail STRING, currency STRING"


class DependencyManifest:
    """Records the dates, settings and table fingerprints that a derived table was built from."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def renew(self, rebuild: Callable[[], None], *dependencies: object) -> None:
        """Call `rebuild` unless the manifest matches `dependencies`.

        The manifest is cleared first, so an interrupted rebuild is retried on the next call.
        """
        expected = "".join(f"{dependency}\n" for dependency in dependencies)
        manifest_exists = files.exists(self._spark, self._location)
        if manifest_exists and files.read_text(self._spark, self._location) == expected:
            return
        files.overwrite_text(self._spark, self._location, "")
        rebuild()
        files.overwrite_text(self._spark, self._location, expected)


class RunningTotals:
    """A small table of exact sums by `keys`, updated from a large keyed table's revisions."""

    def __init__(
        self, source: KeyedTable, location: str, schema: str, keys: Sequence[str]
    ):
        self.table = VersionedTable(source.spark, location, schema)
        self._source = source
        self._keys = keys
        self._basis = DependencyManifest(source.spark, f"{location}/_basis")

    def catch_up(
        self, aggregate: Callable[[DataFrame], DataFrame], *dependencies: object
    ) -> DataFrame:
        """Apply pending source revisions and return the totals.

        `aggregate` reduces signed rows to totals. Changed `dependencies` trigger a full recompute.
        """
        version = self._source.version

        def rebuild() -> None:
            self.table.replace(
                aggregate(self._source.read().withColumn(SIGN, lit(1))), version
            )

        self._basis.renew(rebuild, *dependencies)
        if revisions := [
            df for _, df in self._source.revisions_after(self.table.version)
        ]:
            combined = self.table.read().unionByName(
                aggregate(union_by_name(revisions))
            )
            sums = (
                F.sum(name).alias(name)
                for name in combined.columns
                if name not in self._keys
            )
            self.table.replace(combined.groupBy(*self._keys).agg(*sums), version)
        return self.table.read()
