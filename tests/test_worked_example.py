"""Tests for the core reports on a 15-row ledger, with hand-computed expected results."""

import pytest
from closebook.plans import pnl
from tests.books import (
    DAY_START,
    MIDNIGHT,
    cash,
    days_ago,
    statement,
    trade,
    write_book,
)
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_book(
        tmp_path_factory.mktemp("worked"),
        users=[
            (1, "SI-usd", 9),
            (2, "CY-eur", 0),
            (3, "si-eur", None),
            (4, "CY-Contest", 0),
            (5, "CY-none", 0),
            (6, "CY-chf", 0),
        ],
        account_groups=[
            ("SI-usd", "USD"),
            ("CY-eur", "EUR"),
            ("si-eur", "EUR"),
            ("CY-Contest", "EUR"),
            ("CY-none", None),
            ("CY-chf", "CHF"),
        ],
        account_mappings=[(1, "USD", None), (2, "EUR", None), (6, "CHF", None)],
        live_rates=[("EUR", 1.0), ("USD", 1.25)],
        instruments=[("AAA", None), ("BBB", None)],
        trades=[
            trade(1, 130.0, commission=-4.0, storage=-1.0),
            trade(2, 50.0, cmd=1, closing_time=DAY_START),
            trade(3, -25.0, symbol="BBB", closing_time=0),
            cash(4, -10.0, "IAC Jan", closing_time=MIDNIGHT + 1),
            cash(5, 1000.0, "wire"),
            cash(6, -5.0, "iac jan", login=2),
            cash(7, 30.0, "bonus", login=2, cmd=7),
            trade(8, 40.0, login=2, cmd=1, symbol="ZZZ", closing_time=0),
            trade(9, 99.0, login=2, commission=None),
            trade(10, 0.495, login=3, closing_time=MIDNIGHT - 1),
            trade(11, 777.0, login=4, closing_time=0),
            trade(12, 777.0, login=5, closing_time=0),
            trade(13, 60.0, login=6, closing_time=0),
            trade(14, 777.0, login=7, closing_time=0),
            trade(15, 777.0, login=2, cmd=2, closing_time=0),
        ],
        segment_history=[
            (days_ago(1), "SI", "IB", "USD", 0.0, -50.0),
            (days_ago(1), "CY", "RETAIL", "EUR", 0.0, 10.0),
        ],
        account_history=[
            statement(days_ago(1), 1, equity=950.0, deposits=1000.0),
            statement(days_ago(14), 1, equity=500.0, deposits=1000.0),
            statement(days_ago(15), 2, equity=100.0),
        ],
    )


def test_live_broker_pnl(spark, book):
    assert_rows(pnl.live_broker_pnl(spark, book), [(100.0, -10.0, 20.0, -30.0, -140.0)])


def test_live_broker_pnl_with_converted_adjustments(spark, book):
    pnl_df = pnl.live_broker_pnl(spark, book, convert_adjustments=True)
    assert_rows(pnl_df, [(100.0, -8.0, 20.0, -30.0, -142.0)])


def test_broker_day_starts_earlier_in_time_zone_ahead_of_utc(spark, book):
    closed_pnl_df = pnl.closed_today_pnl(spark, book, zone="Asia/Nicosia")
    assert_rows(closed_pnl_df, [(140.0,)])


def test_account_statements(spark, book):
    statements_df = pnl.account_statement(spark, book)
    assert_rows(
        statements_df.select("login", "deposits", "bonus", "inactivity_fee", "equity"),
        [
            (1, 1000.0, 0.0, -10.0, 1140.0),
            (2, 0.0, 30.0, -5.0, 65.0),
            (3, 0.0, 0.0, 0.0, 0.495),
            (6, 0.0, 0.0, 0.0, 60.0),
        ],
    )


def test_baselines_are_relative_to_report_date(spark, book):
    weekly_pnl_df = pnl.account_pnl_weekly(spark, book, as_of=days_ago(7))
    assert_rows(weekly_pnl_df, [(1, 512.0, 912.0, "WEEKLY")])


def test_top_clients(spark, book):
    assert_rows(pnl.top_winning_clients(spark, book), [(1, 1, 152.0, 912.0)])
    assert_rows(pnl.top_losing_clients(spark, book), [])
