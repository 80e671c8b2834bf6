"""Tests for core report edge cases and cross-report invariants."""

import pytest
from pyspark.sql import functions as F

from closebook import Book
from closebook.plans import audits, clients, finance, pnl
from closebook.plans.pnl.periods import build_period_report_from_statements
from tests.books import TODAY, add_file, days_ago, frame, statement, trade, write_book
from tests.comparison import assert_rows


def test_period_report_accepts_external_statements(spark, tmp_path):
    book = Book.of(
        spark, write_book(tmp_path, account_history=[statement(days_ago(7), 1, 10.0)])
    )
    statements_df = frame(
        spark,
        [(1, 130.0, 100.0), (2, 1.1, 1.0)],
        "login BIGINT, equity DOUBLE, deposits DOUBLE",
    )
    assert_rows(
        build_period_report_from_statements(statements_df, book, TODAY),
        [(1, 30.0, 130.0, "LIVE"), (1, 20.0, 130.0, "WEEKLY")],
    )


def test_top_losing_clients_breaks_ties_by_lowest_login(spark, tmp_path):
    logins = range(12, 0, -1)
    book = write_book(
        tmp_path,
        users=[(login, "CY-eur", 0) for login in logins],
        account_mappings=[(login, "EUR", None) for login in logins],
        trades=[trade(login, -5.0, login=login) for login in logins],
        account_history=[statement(days_ago(1), login, 0.0) for login in logins],
    )
    ranking_df = pnl.top_losing_clients(spark, book).select("place", "login")
    assert_rows(ranking_df, [(rank, rank) for rank in range(1, 11)])


@pytest.mark.parametrize(
    "report",
    [pnl.live_broker_pnl, pnl.account_pnl_live, pnl.enriched_ledger],
)
def test_zero_exchange_rate_raises_with_ansi_mode_disabled(strained, tmp_path, report):
    book = write_book(tmp_path, trades=[trade(1, 5.0)], live_rates=[("EUR", 0.0)])
    with pytest.raises(Exception, match="exchange rate of zero"):
        report(strained, book).collect()


def test_statement_view_reflects_new_ledger_rows(spark, tmp_path):
    pnl.account_statement(spark, write_book(tmp_path, trades=[trade(1, 5.0)]))
    add_file(tmp_path / "trades.parquet", "trades", [trade(2, 7.0)])
    assert_rows(spark.sql("SELECT equity FROM account_statement"), [(12.0,)])


def test_republishing_replaces_views(spark, tmp_path):
    book = write_book(tmp_path, trades=[trade(1, 5.0)])
    pnl.reports_by_name(spark, book, days_ago(1))
    pnl.reports_by_name(spark, book, TODAY)
    assert_rows(
        spark.sql("SELECT effective_date, equity FROM nightly_account_pnl"),
        [(TODAY, 5.0)],
    )


def test_exclusion_counts_sum_to_ledger_row_count(spark, data_dir):
    book = Book.from_folder(spark, data_dir / "sf0.01")
    total_df = audits.ledger_exclusions(spark, book).agg(F.sum("row_count"))
    assert_rows(total_df, [(book.trades.count(),)])


def test_statements_are_identical_regardless_of_row_order(spark, data_dir):
    book = Book.from_folder(spark, data_dir / "sf0.01")
    shuffled_book = book.with_tables(trades=book.trades.repartition(7, "profit"))
    expected, actual = (
        set(pnl.account_statement(spark, source).collect())
        for source in (book, shuffled_book)
    )
    assert expected == actual


def test_downline_pnl_excludes_agent_pnl_without_precision_loss(spark, tmp_path):
    users = [(1, "CY-eur", 0), (2, "CY-eur", 1)]
    book = write_book(
        tmp_path, users=users, trades=[trade(1, 1e12), trade(2, 0.01, login=2)]
    )
    assert clients.agent_downline_pnl(spark, book).collect() == [(1, 1, 1, 0.01, 0.01)]


def test_revaluation_deduplicates_statements_across_currencies(spark, tmp_path):
    duplicates = [
        statement(TODAY, 1, 5.0, currency="USD"),
        statement(TODAY, 1, 7.0, currency="EUR"),
    ]
    revalued_df = finance.equity_revaluation(
        spark, write_book(tmp_path, account_history=duplicates)
    )
    assert_rows(revalued_df.select("currency", "equity"), [("EUR", 7.0)])
