"""Tests for reports computed per day, using data that spans day boundaries."""

from datetime import date

from closebook.plans import finance, instruments
from tests.books import DAY, MIDNIGHT, utc_datetime, trade, write_book
from tests.comparison import assert_rows


def make_position(
    ticket: int, symbol: str, opened_at: int, closed_at: int, volume: int
) -> dict:
    return trade(
        ticket,
        symbol=symbol,
        opening_time=opened_at,
        closing_time=closed_at,
        volume=volume,
    )


def test_peaks_include_overnight_positions_and_ignore_periods_without_positions(
    spark, tmp_path
):
    trades = [
        make_position(1, "HELD", 10, 0, volume=1),
        make_position(2, "HELD", 20, 30, volume=9),
        make_position(3, "HELD", 5 * DAY, 6 * DAY, volume=1),
        make_position(4, "HELD", 5 * DAY + 1, 7 * DAY, volume=8),
        make_position(5, "HELD", 6 * DAY, 0, volume=1),
        make_position(6, "NEGATIVE", 10, DAY + 5, volume=-7),
        make_position(7, "NEGATIVE", 3 * DAY, 3 * DAY + 1, volume=-2),
    ]
    assert_rows(
        instruments.peak_open_positions(spark, write_book(tmp_path, trades=trades)),
        [("HELD", 3, 5 * DAY + 1, 10, 20), ("NEGATIVE", 1, 10, -2, 3 * DAY)],
    )


def test_trade_uses_latest_quote_as_of_close_regardless_of_age(spark, tmp_path):
    closing_times = [MIDNIGHT - 9 * DAY, MIDNIGHT + 5, MIDNIGHT + 6]
    book = write_book(
        tmp_path,
        trades=[trade(ts, 100.0, closing_time=ts) for ts in closing_times],
        rate_ticks=[
            (1, "EUR", utc_datetime(MIDNIGHT - 8 * DAY), 2.0),
            (2, "EUR", utc_datetime(MIDNIGHT + 5.5), 4.0),
            (3, "EUR", utc_datetime(MIDNIGHT + 9 * DAY), 8.0),
        ],
    )
    assert_rows(
        finance.realised_pnl_at_closing_rates(spark, book),
        [(date(2024, 1, 1), "EUR", 3, 1, 75.0, 200.0)],
    )
