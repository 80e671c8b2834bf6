"""Boundary tests for the management and instrument reports, with hand-computed expected values."""

from datetime import date
from itertools import product

from closebook.plans import finance, instruments, pnl
from tests.books import (
    DAY,
    DAY_START,
    MIDNIGHT,
    TODAY,
    cash,
    days_ago,
    utc_datetime,
    statement,
    trade,
)
from tests.comparison import assert_rows

SEGMENT = ("CY", "RETAIL", "EUR")
NEW_YEAR = MIDNIGHT - 29 * DAY
QUOTES = [
    (tick, "USD", utc_datetime(MIDNIGHT + seconds), rate)
    for tick, (seconds, rate) in enumerate(
        [(-1, 2.0), (0, 3.0), (0, 5.0), (9, 4.0), (10, 0.0)]
    )
]


def test_closed_pnl_since_eod(on_book):
    rows = [
        trade(1, 1.0, closing_time=DAY_START),
        trade(2, 2.0, closing_time=DAY_START + 1),
        cash(3, 4.0, "IAC", closing_time=MIDNIGHT + 1),
        cash(4, 8.0, "IAC", closing_time=MIDNIGHT),
        cash(5, 16.0, "IAC", record_time=DAY_START),
        cash(6, 32.0, "iac"),
    ]
    assert_rows(on_book(pnl.closed_pnl_since_eod, trades=rows), [(6.0,)])


def test_daily_fx_rates(on_book):
    assert_rows(
        on_book(finance.daily_fx_rates, rate_ticks=QUOTES),
        [("USD", days_ago(1), 2.0, 2.0, 2.0, 2.0), ("USD", TODAY, 3.0, 5.0, 3.0, 4.0)],
    )


def test_equity_revaluation(on_book):
    daily_equity = [(1, 100.0), (0, 120.0), (0, 110.0), (-2, 8.0)]
    history = [
        statement(days_ago(days), 1, equity, currency="USD")
        for days, equity in daily_equity
    ]
    assert_rows(
        on_book(finance.equity_revaluation, rate_ticks=QUOTES, account_history=history),
        [
            (days_ago(1), "USD", 100.0, 2.0, 50.0, None),
            (TODAY, "USD", 120.0, 4.0, 30.0, -25.0),
            (days_ago(-2), "USD", 8.0, 4.0, 2.0, None),
        ],
    )


def test_intraday_pnl_curve(on_book):
    rows = [
        trade(n, 2.0**n, closing_time=DAY_START + offset)
        for n, offset in enumerate([0, 1, 900, 901])
    ]
    curve_df = on_book(finance.intraday_pnl_curve, trades=rows)
    assert curve_df.count() == 2 * 96
    assert_rows(
        curve_df.filter("trade_count > 0").withColumn(
            "step_end", curve_df.step_end.cast("long")
        ),
        [
            (days_ago(1), DAY_START, 1, -1.0, -1.0),
            (TODAY, DAY_START + 900, 2, -6.0, -6.0),
            (TODAY, DAY_START + 1800, 1, -8.0, -14.0),
        ],
    )


def test_monthly_cash_flows(on_book):
    rows = [
        cash(1, 5.0, closing_time=NEW_YEAR - 1),
        cash(2, 2.0, closing_time=NEW_YEAR),
        cash(3, 0.0, login=2),
        cash(4, -1.0),
        cash(5, -3.0, "fee # IAC"),
        cash(6, None),
    ]
    assert_rows(
        on_book(finance.monthly_cash_flows, trades=rows),
        [
            (date(2023, 12, 1), "CY", "EUR", "deposit", 1, 1, 5.0, 5.0),
            (date(2024, 1, 1), "CY", "EUR", "deposit", 2, 2, 2.0, 7.0),
            (date(2024, 1, 1), "CY", "EUR", "withdrawal", 1, 1, -1.0, -1.0),
            (date(2024, 1, 1), "CY", "EUR", "inactivity_fee", 1, 1, -3.0, -3.0),
        ],
    )


def test_pnl_concentration(on_book):
    rows = [
        trade(n, profit, login=n) for n, profit in ((1, 4.005), (2, -1.0), (3, 2.0))
    ]
    assert_rows(
        on_book(finance.pnl_concentration, trades=rows),
        [
            (34, 1, -1.0, -1.0, -1.0, -1.0),
            (67, 1, 2.0, 2.0, 2.0, 1.0),
            (100, 1, 4.01, 4.01, 4.01, 5.01),
        ],
    )


def test_segment_daily_change(on_book):
    daily_pnl = [(3, 50.0), (1, 10.0), (0, 7.0), (0, 6.0), (-1, 5.0), (-2, 9.0)]
    history = [
        (days_ago(days), *SEGMENT, closed_pnl, 1.0) for days, closed_pnl in daily_pnl
    ]
    assert_rows(
        on_book(finance.segment_daily_change, segment_history=history),
        [
            (days_ago(3), *SEGMENT, 51.0, None, None),
            (days_ago(1), *SEGMENT, 11.0, None, None),
            (TODAY, *SEGMENT, 8.0, 3.0, 3.0),
            (date(2024, 1, 31), *SEGMENT, 6.0, 2.0, 5.0),
            (date(2024, 2, 1), *SEGMENT, 10.0, -4.0, -4.0),
        ],
    )


def test_segment_pnl_cube(on_book):
    rows = [
        trade(1, 1.0, closing_time=NEW_YEAR - 1),
        trade(2, 2.0),
        trade(3, None, login=2),
    ]
    monthly_totals = {"2023-12": (1, 1, 1.0), "2024-01": (2, 2, 2.0), "*": (3, 2, 3.0)}
    cells = product(monthly_totals, *((value, "*") for value in SEGMENT))
    cube_df = on_book(finance.segment_pnl_cube, trades=rows)
    assert_rows(cube_df, [(*cell, *monthly_totals[cell[0]]) for cell in cells])


def test_symbol_exposure(on_book):
    positions = [(1, 0, 30), (2, 1, 50), (3, 0, 50), (3, 1, None)]
    rows = [
        trade(n, 1.5, login=login, cmd=cmd, volume=volume, closing_time=0)
        for n, (login, cmd, volume) in enumerate(positions)
    ]
    exposure_df = on_book(instruments.symbol_exposure, trades=[*rows, trade(9, 7.0)])
    assert_rows(exposure_df, [("AAA", 4, 80, 50, 30, 6.0, 2, -50)])


def test_symbol_period_pnl(on_book):
    offset_seconds = [-1, 0, 6 * DAY, 14 * DAY, 29 * DAY]
    rows = [
        trade(n, 2.0**n, closing_time=DAY_START - offset)
        for n, offset in enumerate(offset_seconds)
    ]
    assert_rows(
        on_book(
            instruments.symbol_period_pnl, trades=[*rows, trade(9, 1.0, symbol="aaa")]
        ),
        [
            ("AAA", "DAILY", 1, 1, 1.0),
            ("AAA", "WEEKLY", 2, 1, 3.0),
            ("AAA", "BIWEEKLY", 3, 1, 7.0),
            ("AAA", "MONTHLY", 4, 1, 15.0),
        ],
    )


def test_symbol_value_at_risk(on_book):
    rows = [
        trade(
            100 * days + day,
            float(day),
            symbol=symbol,
            closing_time=DAY_START - day * DAY,
        )
        for symbol, days in (("A", 20), ("B", 21))
        for day in range(1, days + 1)
    ]
    assert_rows(
        on_book(instruments.symbol_value_at_risk, trades=rows),
        [("A", 20, -20.0, -20.0, -20.0), ("B", 21, -20.0, -20.5, -21.0)],
    )
