"""Hand-computed tests for version history, reconciliation, client funds and the daily cycle."""

from datetime import date

import pytest

from closebook import Book, jobs, streaming
from closebook.jobs.version_history import VersionHistory
from closebook.plans import audits
from closebook.sources.schemas import TRADE_CHANGES
from tests.books import (
    DAY,
    MIDNIGHT,
    TODAY,
    add_file,
    cash,
    change,
    days_ago,
    frame,
    utc_datetime,
    statement,
    trade,
    write_book,
)
from tests.comparison import assert_rows, count_shuffled_rows

NEW_YEAR = MIDNIGHT - 29 * DAY


def test_late_version_corrects_stored_validity_intervals(spark, tmp_path):
    book = Book.of(spark, write_book(tmp_path, trades=[trade(1, 1.0, record_time=10)]))
    history = VersionHistory(book, str(tmp_path))

    def add_versions(*versions: tuple):
        rows = [
            change(trade(1, record_time=ts), v, is_deleted=deleted)
            for v, ts, deleted in versions
        ]
        history.add(frame(spark, rows, TRADE_CHANGES))
        return history.read().select("version", "record_time", "superseded_time")

    assert_rows(
        add_versions((1, 5, False), (4, 30, True), (5, 50, False)),
        [(1, 10, 30), (5, 50, None)],
    )
    assert_rows(
        add_versions((2, 20, False), (3, 30, False)),
        [(1, 10, 20), (2, 20, 30), (5, 50, None)],
    )
    as_of_versions = [
        [row.version for row in history.ledger_at(ts).collect()]
        for ts in (9, 19, 20, 30, 50)
    ]
    assert as_of_versions == [[], [1], [2], [], [5]]


def test_version_history_does_not_shuffle_unchanged_tickets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    trades = [trade(ticket, record_time=10) for ticket in range(20_000)]
    changes = [change(row, 2, record_time=20) for row in trades[::100]]
    book = Book.of(
        session, write_book(tmp_path / "book", trades=trades, trade_changes=changes)
    )

    history_df = jobs.ledger_version_history(session, book, str(tmp_path))
    changed_df = VersionHistory(book, str(tmp_path)).table.lookup(
        book.trade_changes.select("ticket")
    )

    expected_v1 = [
        (ticket, 1, None if ticket % 100 else 20) for ticket in range(20_000)
    ]
    expected_v2 = [(row["ticket"], 2, None) for row in changes]
    assert_rows(
        history_df.select("ticket", "version", "superseded_time"),
        expected_v1 + expected_v2,
    )
    assert changed_df.count() == 400
    assert 0 < count_shuffled_rows(history_df) < 4_000
    assert 0 < count_shuffled_rows(changed_df) < 4_000


def test_statement_is_reconciled_against_ledger_as_of_statement_time(spark, tmp_path):
    cutoff_time = MIDNIGHT - DAY + 20 * 3600 + 59 * 60
    rows = [
        cash(1, 100.0, closing_time=cutoff_time, record_time=cutoff_time),
        cash(2, 10.0, closing_time=cutoff_time, record_time=cutoff_time + 1),
        cash(3, 1.0, closing_time=cutoff_time + 1, record_time=cutoff_time),
    ]
    stored_deposits = [(1, 100.0), (1, 120.0), (1, None), (0, 111.1), (2, -0.11)]
    statements = [
        statement(days_ago(days), 1, 0.0, deposits)
        for days, deposits in stored_deposits
    ]
    book = write_book(tmp_path, trades=rows, account_history=statements)
    assert_rows(
        audits.statement_ledger_reconciliation(spark, book),
        [
            (days_ago(1), 1, "deposits", 120.0, 110.0, 10.0, 10.0),
            (days_ago(2), 1, "deposits", -0.11, 0.0, -0.11, 0.0),
        ],
    )


def test_client_funds_reflect_new_quotes_and_new_accounts(spark, tmp_path):
    book_dir, store = tmp_path / "book", str(tmp_path)
    book = write_book(
        book_dir,
        trades=[cash(1, 100.0), trade(2, -20.0), trade(3, -8.0, login=2)],
        rate_ticks=[(1, "EUR", utc_datetime(MIDNIGHT), 2.0)],
    )
    funds_df = streaming.stream_client_funds(spark, book, store)
    assert_rows(funds_df, [("CY", "RETAIL", "EUR", 1, 0, 2.0, 40.0, 0.0, -10.0)])

    add_file(book_dir / "users.parquet", "users", [(2, "CY-eur", 0)])
    add_file(
        book_dir / "rate_ticks.parquet",
        "rate_ticks",
        [(2, "EUR", utc_datetime(MIDNIGHT + 1), 4.0)],
    )
    funds_df = streaming.stream_client_funds(spark, book, store)
    assert_rows(funds_df, [("CY", "RETAIL", "EUR", 2, 1, 4.0, 20.0, -2.0, -7.0)])


def test_late_change_updates_snapshot_and_next_day_baseline(spark, tmp_path):
    # 21:10 yesterday in Asia/Nicosia (UTC+2 in winter).
    snapshot_time = MIDNIGHT - DAY + 19 * 3600 + 600
    book = write_book(
        tmp_path / "book", trades=[trade(1, 10.0, closing_time=0, record_time=1)]
    )

    def ingest_change(version: int, profit: float, record_time: int):
        row = change(trade(1, profit, closing_time=0, record_time=record_time), version)
        add_file(tmp_path / "book" / "trade_changes.parquet", "trade_changes", [row])
        return streaming.stream_daily_cycle(
            spark, book, days_ago(1), store=str(tmp_path), zone="Asia/Nicosia"
        ).select(
            "report_date",
            "open_pnl_eur",
            "eod_open_pnl",
            "live_pnl_eur",
            "snapshot_rows",
        )

    yesterday_row = (days_ago(1), 30.0, 0.0, -30.0, 1)
    assert_rows(
        ingest_change(3, 30.0, snapshot_time + 1),
        [yesterday_row, (TODAY, 30.0, 10.0, -20.0, 1)],
    )
    assert_rows(
        ingest_change(2, 24.5, snapshot_time),
        [yesterday_row, (TODAY, 30.0, 25.0, -5.0, 1)],
    )
