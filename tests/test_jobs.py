"""Test the persisted state of batch jobs after reruns, rejected records and failures."""

from collections import Counter

import pytest
from pyspark.sql.functions import explode, raise_error, sequence

from closebook import Book, jobs
from closebook.definitions import definition
from closebook.jobs.history_upkeep import dropped_table, repaired_table
from closebook.jobs.load import LoadedLedger
from closebook.jobs.upsert import StoredLedger
from closebook.sources.schemas import ACCOUNT_HISTORY, TRADE_CHANGES
from tests.awkward_book import generate_edge_case_tables, write_edge_case_book
from tests.books import change, frame, trade, write_book
from tests.comparison import assert_rows, collect_rows, run_sql

LONG_SYMBOL = "A" * 17


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def test_ledger_load_is_idempotent_and_lossless(spark, awkward, store):
    jobs.ledger_load(spark, awkward, store)
    jobs.ledger_load(spark, awkward, store)
    loaded = LoadedLedger(spark, store)
    stored_df = loaded.ledger().union(loaded.quarantine().drop("outcome"))
    assert_rows(stored_df, Book.of(spark, awkward).trades)


def test_merging_overlapping_batches_matches_single_merge(spark, awkward, store):
    changes = sorted(
        generate_edge_case_tables(1)["trade_changes"],
        key=lambda row: -row["version"] % 4,
    )
    ledger = StoredLedger(Book.of(spark, awkward), store)
    for batch in (changes[:900], changes[1500:], changes[600:1800]):
        ledger.merge(frame(spark, batch, TRADE_CHANGES))
    assert_rows(ledger.read(), run_sql(definition("ledger_upsert"), awkward))


def test_only_newer_version_restores_deleted_ticket(spark, tmp_path, store):
    ledger = StoredLedger(
        Book.of(spark, write_book(tmp_path, trades=[trade(1)])), store
    )

    def merge_and_compact(version: int, **columns) -> list[tuple]:
        ledger.merge(
            frame(spark, [change(trade(1), version, **columns)], TRADE_CHANGES)
        )
        ledger.table.compact()
        return collect_rows(ledger.read().select("version"))

    assert merge_and_compact(3, is_deleted=True) == []
    assert merge_and_compact(2) == []
    assert merge_and_compact(4) == [(4,)]


def test_failed_merge_leaves_ledger_unchanged(spark, tmp_path, store):
    folder = write_book(
        tmp_path, trades=[trade(1)], trade_changes=[change(trade(1), 2)]
    )
    book = Book.of(spark, folder)
    ledger = StoredLedger(book, store)
    with pytest.raises(Exception, match="made to fail"):
        error_expr = raise_error("made to fail").cast("string")
        ledger.merge(book.trade_changes.withColumn("comment", error_expr))
    assert_rows(ledger.read(), book.trades)


def test_equity_refresh_applies_missed_merges_and_ignores_duplicates(
    spark, awkward, store
):
    book = Book.of(spark, awkward)
    partial_book = book.with_tables(
        trade_changes=book.trade_changes.filter("version = 3")
    )
    jobs.account_equity_refresh(spark, partial_book, store)
    jobs.ledger_upsert(spark, book, store)
    assert_rows(
        jobs.account_equity_refresh(spark, book, store),
        run_sql(definition("account_equity_refresh"), awkward),
    )


def test_history_repair_accounts_for_every_row_and_is_idempotent(
    strained, awkward, store
):
    book = Book.of(strained, awkward)
    jobs.account_history_repair(strained, book, store)
    repaired_df = repaired_table(strained, store).read().drop("rows_dropped")
    dropped_df = dropped_table(strained, store).read()
    assert Counter(collect_rows(repaired_df.union(dropped_df))) == Counter(
        collect_rows(book.account_history)
    )

    rerun_df = jobs.account_history_repair(
        strained, book.with_tables(account_history=repaired_df)
    )
    assert rerun_df.filter("rows_dropped > 0").isEmpty()


def test_expanded_periods_match_deduplicated_history(spark, awkward):
    dates = explode(sequence("valid_from", "valid_to"))
    expanded_df = jobs.account_history_periods(spark, awkward).withColumn(
        "effective_date", dates
    )
    history_df = Book.of(spark, awkward).account_history
    assert_rows(expanded_df.select(*ACCOUNT_HISTORY.names), history_df.distinct())
