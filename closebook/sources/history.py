"""Nightly history tables: schema-enforced Parquet tables partitioned by date."""

import json
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, concat, count_if, lit

from closebook.sources import files
from closebook.sources.constraints import ConstraintError, TableSpec
from closebook.sources.schemas import SchemaError, conform_to_schema
from closebook.sources.workspace import materialize_and_measure

DATE = "effective_date"


class HistoryTable:
    """A table at `<store>/<spec.name>`, partitioned by `effective_date` and sorted by its key."""

    def __init__(self, spark: SparkSession, store: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = f"{store}/{spec.name}"

    def create_if_absent(self) -> None:
        """Store the schema of a new table, or verify that it matches the stored schema."""
        schema_path = f"{self.location}/_schema.json"
        if not files.exists(self.spark, schema_path):
            files.write_text_atomic(self.spark, schema_path, self.spec.schema.json())
        elif (
            json.loads(files.read_text(self.spark, schema_path))
            != self.spec.schema.jsonValue()
        ):
            raise SchemaError(f"{self.location} was created with another schema")

    def take_over(self, load_legacy_history: Callable[[], DataFrame]) -> None:
        """Run a one-time backfill of missing dates from a legacy history.

        Constraints are not checked. An interrupted backfill resumes with the dates still missing.
        """
        marker_path = f"{self.location}/_taken_over"
        if files.exists(self.spark, marker_path):
            return
        partition_dirs = files.list_names(self.spark, self.location)
        partition_exists = concat(lit(f"{DATE}="), col(DATE).cast("string")).isin(
            partition_dirs
        )
        legacy_df = conform_to_schema(
            load_legacy_history(), self.spec.schema, self.spec.name
        )
        self._write(legacy_df.filter(~partition_exists), "overwrite")
        files.write_text_atomic(self.spark, marker_path, "")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given dates."""
        df = self.spark.read.schema(self.spec.schema).parquet(self.location)
        if dates is not None:
            df = df.filter(col(DATE).isin(*dates))
        return df.select(*self.spec.schema.names)

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for `dates` with `df`. Dates with no rows are left empty."""
        staged_df, populated_dates = self._stage(df, dates)
        self._refuse_any({self.spec.key_rule: self.spec.surplus_rows(staged_df)})
        self._write(staged_df, "overwrite")
        for day in set(dates) - populated_dates:
            empty_df = staged_df.drop(DATE).filter(lit(False))
            empty_df.write.mode("overwrite").parquet(f"{self.location}/{DATE}={day}")

    def append(self, df: DataFrame, dates: Collection[date]) -> None:
        """Append `df` to the partitions for `dates`, raising if that would duplicate a key."""
        staged_df, _ = self._stage(df, dates)
        combined_df = staged_df.unionByName(self.read(dates))
        self._refuse_any({self.spec.key_rule: self.spec.surplus_rows(combined_df)})
        self._write(staged_df, "append")

    def _stage(
        self, df: DataFrame, dates: Collection[date]
    ) -> tuple[DataFrame, set[date]]:
        """Materialize and validate `df` in one pass, returning the staged rows and their dates."""
        rules = self.spec.row_rules() | {
            "date is not being written": ~col(DATE).isin(*dates)
        }
        staged_df, metrics = materialize_and_measure(
            conform_to_schema(df, self.spec.schema, self.spec.name),
            broken=array(*map(count_if, rules.values())),
            dates=collect_set(col(DATE).cast("string")),
        )
        self._refuse_any(dict(zip(rules, metrics["broken"], strict=True)))
        return staged_df, set(map(date.fromisoformat, metrics["dates"]))

    def _refuse_any(self, violation_counts: dict[str, int]) -> None:
        if violations := {
            rule: count for rule, count in violation_counts.items() if count
        }:
            raise ConstraintError(self.spec.name, violations)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Dynamic overwrite replaces a partition only after every task has succeeded. Rebalancing
        # splits a large partition across many tasks and keeps a small one in a single file.
        (
            df.hint("rebalance", DATE)
            .sortWithinPartitions(*self.spec.key)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE)
            .parquet(self.location)
        )
