"""Tests for reading books, the shared workspace, and the three stored table types."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, rand

from closebook import Book
from closebook.operators.merge import (
    build_increment_revision,
    build_diff_revision,
    build_upsert_revision,
    build_insert_revision,
)
from closebook.sources.keyed import KeyedTable
from closebook.sources.layout import cluster_for_write
from closebook.sources.schemas import SchemaError
from closebook.sources.stripes import StripePartitioner
from closebook.sources.versioned import VersionedTable
from closebook.sources.workspace import materialize, get_shared_folder
from tests.books import days_ago, frame, trade, write_book
from tests.comparison import assert_rows, physical_plan, count_scanned_rows

YESTERDAY = days_ago(1)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that triggers a task failure when evaluated."""
    return df.repartition(2).filter(assert_true(rand() < 0, "made to fail").isNull())


def test_missing_column_or_wrong_type_raises_schema_error(spark, tmp_path):
    book = Book.from_folder(spark, write_book(tmp_path, trades=[trade(1)]))
    invalid_df = book.trades.drop("storage").withColumn(
        "cmd", col("cmd").cast("string")
    )
    with pytest.raises(
        SchemaError, match="cmd should be int but is string; storage .* missing"
    ):
        book.with_tables(trades=invalid_df).table("trades")


def test_from_catalog_ignores_extra_columns(spark):
    spark.sql("CREATE DATABASE broker")
    users_df = spark.sql(
        "SELECT 'x' AS note, 0L AS agent_account, 'CY' AS group_name, 1L AS login"
    )
    users_df.write.saveAsTable("broker.users")
    assert_rows(Book.from_catalog(spark, "broker").users, [(1, "CY", 0)])


def test_materialize_writes_to_checkpoint_dir(spark):
    stored_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_partitioned_write_shuffles_only_unclustered_rows(spark):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "id div 50 AS run", "id % 16 AS dealt"
    )
    assert "Exchange" not in physical_plan(cluster_for_write(df, "run", min_rows=50))
    assert "Exchange" in physical_plan(cluster_for_write(df, "dealt", min_rows=50))
    assert cluster_for_write(df, "run", min_rows=51) is None


def test_partitioned_write_skips_shuffle_when_tasks_write_many_large_files(spark):
    df = spark.range(0, 800, numPartitions=2).selectExpr("id div 50 AS run")
    assert "Exchange" not in physical_plan(cluster_for_write(df, "run", min_rows=50))


class TestVersionedTable:
    def test_failed_replace_preserves_previous_version(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), "id BIGINT")
        table.replace(spark.range(1))
        with pytest.raises(Exception, match="made to fail"):
            table.replace(with_task_failure(spark.range(5)))
        assert_rows(table.read(), [(0,)])

        table.replace(spark.range(7, 8))
        assert_rows(table.read(), [(7,)])
        assert table.version == 1

    def test_reader_snapshot_is_isolated_from_replace(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), "id BIGINT")
        table.replace(spark.range(1))
        snapshot_df = table.read()
        snapshot_folder = table.current_folder()
        table.replace(spark.range(0))
        assert_rows(snapshot_df, [(0,)])
        assert_rows(table.read(), [])
        assert table.superseded() == [snapshot_folder]

    def test_read_before_first_write_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            VersionedTable(spark, str(tmp_path / "absent"), "id BIGINT").read()


class TestKeyedTable:
    SCHEMA = "id BIGINT NOT NULL, version BIGINT"

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        options = {
            "stripe": StripePartitioner("id", 10),
            "min_stripe_rows": 1,
            "fold_after": 3,
        }
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["id"], **options)
        table.create_if_absent(lambda: self.rows(table, (1, 5), (11, 5), (21, 5)))
        return table

    def rows(self, table: KeyedTable, *rows: tuple) -> DataFrame:
        return frame(table.spark, list(rows), self.SCHEMA)

    def test_upsert_writes_only_newer_versions(self, table):
        updates_df = self.rows(table, (1, 7), (1, 6), (1, 7), (11, 5), (21, 4), (40, 1))
        table.revise(build_upsert_revision(table, updates_df))

        ((commit_number, revision_df),) = table.revisions_after(0)
        assert commit_number == 1
        assert_rows(revision_df, [(1, 5, -1), (1, 7, 1), (40, 1, 1)])
        assert_rows(table.read(), [(1, 7), (11, 5), (21, 5), (40, 1)])

    def test_lookup_scans_only_partitions_of_unchanged_keys(self, table):
        table.revise(build_upsert_revision(table, self.rows(table, (1, 6))))
        result_df = table.lookup(self.rows(table, (1, 0), (21, 0)).select("id"))
        assert_rows(result_df, [(1, 6), (21, 5)])
        assert " = 2)]" in physical_plan(result_df).partition("PartitionFilters: [")[2]

    def test_compaction_preserves_increments_deletes_and_inserts(self, table):
        table.revise(build_increment_revision(table, self.rows(table, (1, 2), (2, 3))))
        table.revise(
            build_diff_revision(
                self.rows(table, (11, 5), (21, 5)), self.rows(table, (21, 5))
            )
        )
        table.revise(
            build_insert_revision(table, self.rows(table, (1, 0), (3, 1), (3, 1)))
        )

        assert_rows(table.read(), [(1, 7), (2, 3), (3, 1), (21, 5)])
        assert Path(table.current_folder()).name.startswith("commit=00000003-full")
        assert [commit_number for commit_number, _ in table.revisions_after(1)] == [
            2,
            3,
        ]

    def test_small_revisions_are_compacted_without_rewriting_large_table(self, table):
        table.replace(
            table.spark.range(50_000).selectExpr("id * 40960 AS id", "id AS version")
        )
        base_folder = table.current_folder()
        table.revise(build_diff_revision(self.rows(table, (0, 0)), self.rows(table)))
        for version in range(1, 6):
            table.revise(build_upsert_revision(table, self.rows(table, (1, version))))

        assert_rows(table.read().filter("id < 50000"), [(1, 5), (40960, 1)])
        assert table.current_folder() == base_folder
        assert len({Path(file).parent.name for file in table.read().inputFiles()}) == 3
        assert len(list(table.revisions_after(1))) == 6

    def test_large_compacted_revision_is_partitioned_and_pruned_like_full_commit(
        self, table
    ):
        table.replace(
            table.spark.range(50_000).selectExpr("id * 40960 AS id", "id AS version")
        )
        for version in range(1, 4):
            table.revise(
                build_upsert_revision(
                    table, self.rows(table, (11, version), (21, version))
                )
            )

        result_df = table.lookup(self.rows(table, (21, 0)).select("id"))

        assert_rows(result_df, [(21, 3)])
        assert re.search(
            r"commit_number.* PartitionFilters: \[[^]]*= 2\)\]",
            physical_plan(result_df),
        )

    def test_lookup_scan_size_stays_bounded_as_table_grows(self, spark, tmp_path):
        def measure_lookup_scan(size: int) -> int:
            location = str(tmp_path / str(size))
            partitioner = StripePartitioner("id", 2**20)
            table = KeyedTable(
                spark, location, self.SCHEMA, ["id"], partitioner, fold_after=1
            )
            table.replace(
                spark.range(0, size, 1, 2).selectExpr("id", "xxhash64(id) AS version")
            )
            revision_df = spark.range(0, size, 20, 1).selectExpr(
                "id", "0 AS version", "1 AS sign"
            )
            table.revise(revision_df)
            return count_scanned_rows(
                table.lookup(self.rows(table, (20, 0), (size - 1, 0)).select("id"))
            )

        assert (
            measure_lookup_scan(1_000_000) < 2 * measure_lookup_scan(100_000) < 50_000
        )

    def test_key_matching_is_null_safe(self, spark, tmp_path):
        schema = "day INT NOT NULL, name STRING, total BIGINT"
        table = KeyedTable(spark, str(tmp_path), schema, ["day", "name"])
        table.replace(frame(spark, [(1, None, 5), (1, "a", 5)], schema))
        table.revise(
            build_increment_revision(table, frame(spark, [(1, None, 2)], schema))
        )
        assert_rows(table.read(), [(1, None, 7), (1, "a", 5)])

    def test_key_prefilter_handles_nulls_and_narrower_types(self, strained, tmp_path):
        schema = "id BIGINT NOT NULL, name STRING, total BIGINT"
        table = KeyedTable(strained, str(tmp_path), schema, ["id", "name"])
        table.replace(
            frame(strained, [(-1, None, 5), (-1, "a", 5), (2, None, 5)], schema)
        )
        table.revise(
            build_increment_revision(table, frame(strained, [(-1, None, 2)], schema))
        )
        assert_rows(table.read(), [(-1, None, 7), (-1, "a", 5), (2, None, 5)])
        result_df = table.lookup(frame(strained, [(-1,), (-1,), (None,)], "id BIGINT"))
        assert_rows(result_df, [(-1, None, 7), (-1, "a", 5)])
        result_df = table.lookup(frame(strained, [(-1, "a")], "id INT, name STRING"))
        assert_rows(result_df, [(-1, "a", 5)])
