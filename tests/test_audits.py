"""Edge-case tests for the audit reports, with hand-calculated expected results."""

from datetime import date

from closebook.plans import audits
from tests.books import (
    DAY,
    DAY_START,
    MIDNIGHT,
    TODAY,
    cash,
    change,
    days_ago,
    utc_datetime,
    statement,
    trade,
)
from tests.comparison import assert_rows

JANUARY = date(2024, 1, 1)
SEGMENT = ("CY", "RETAIL", "EUR")
LAST_SNAPSHOT = MIDNIGHT - DAY + 21 * 3600 + 10 * 60


def test_account_mapping_audit(on_book):
    mappings = [(2, None, "a"), (3, "EUR", "b"), (3, "eur", "b"), (3, None, "b")]
    assert_rows(
        on_book(audits.account_mapping_audit, account_mappings=mappings),
        [
            (1, "unmapped", "EUR", 0),
            (2, "no_currency", "EUR", 1),
            *(
                (3, problem, "EUR", 3)
                for problem in ("multiplied", "other_currency", "no_rate")
            ),
        ],
    )


def test_adjustment_rule_gaps(on_book):
    comments = ["INT01", "INT01 ", "iac", None, "copy fee #1"]
    rows = [cash(n, 2.0**n, comment) for n, comment in enumerate(comments)] + [
        cash(9, None, cmd=7)
    ]
    assert_rows(
        on_book(audits.adjustment_rule_gaps, trades=rows),
        [
            (JANUARY, "EUR", 6, True, True, 1, 1.0),
            (JANUARY, "EUR", 6, False, True, 3, 22.0),
            (JANUARY, "EUR", 6, False, False, 1, 8.0),
            (JANUARY, "EUR", 7, False, True, 1, 0.0),
        ],
    )


def test_cash_comment_patterns(on_book):
    comments = ["INT01", "int12", " Wire\t\n42 É", "wire 7 É", None, " "]
    rows = [cash(n, 1.0, comment, login=n % 2) for n, comment in enumerate(comments)]
    assert_rows(
        on_book(audits.cash_comment_patterns, trades=rows),
        [
            ("int9", True, 1, 1, 1, 0),
            ("int9", False, 1, 1, 1, 1),
            ("wire 9 É", False, 2, 2, 2, 2),
            ("", False, 2, 2, 1, 4),
        ],
    )


def test_change_feed_audit(on_book):
    def make_delayed_change(version: int, delay_seconds: float, **columns) -> dict:
        row = trade(1, record_time=MIDNIGHT)
        return change(
            row, version, arrived_at=utc_datetime(MIDNIGHT + delay_seconds), **columns
        )

    feed = [
        make_delayed_change(1, 300.5),
        *[make_delayed_change(2, 300)] * 2,
        make_delayed_change(4, 300, is_deleted=True),
    ]
    assert_rows(
        on_book(audits.change_feed_audit, trade_changes=feed),
        [(TODAY, 4, 3, 1, 1, 1, 1)],
    )


def test_double_cash_postings(on_book):
    rows = [
        cash(n, 5.0, closing_time=time)
        for n, time in enumerate([100, 160, 220, 281, 281])
    ]
    assert_rows(
        on_book(
            audits.double_cash_postings,
            trades=[*rows, cash(9, 5.0, "", closing_time=101)],
        ),
        [(1, 1, 5.0, 0, 60), (2, 1, 5.0, 0, 60), (4, 1, 5.0, 3, 0)],
    )


def test_history_calendar_check(on_book):
    history = [(3, 1), (3, 1), (3, 2), (1, 1), (0, 1)]
    snapshots = [statement(days_ago(days), login, 1.0) for days, login in history]
    assert_rows(
        on_book(audits.history_calendar_check, account_history=snapshots),
        [
            ("account", days_ago(3), 3, 2, 1, False),
            ("account", days_ago(2), 0, 0, 0, True),
            ("account", days_ago(1), 1, 1, 0, False),
        ],
    )


def test_history_reconciliation(on_book):
    segment = {"ib_vs_retail": "RETAIL", "currency": "EUR"}
    snapshots = [
        statement(TODAY, 1, equity, 4.0, **segment) for equity in (10.0, 10.0, None)
    ]
    assert_rows(
        on_book(
            audits.history_reconciliation,
            account_history=[
                *snapshots,
                statement(TODAY, 2, 1.0),
                statement(days_ago(1), 2, 1.0),
            ],
            segment_history=[(TODAY, *SEGMENT, 5.0, 1.0)],
        ),
        [
            (TODAY, *SEGMENT, 3, 1, 12.0, 6.0, 6.0),
            (TODAY, "CY", None, None, 1, 0, 1.0, None, None),
        ],
    )


def test_inactivity_fee_audit(on_book):
    rows = [
        *(trade(ticket, opening_time=1000) for ticket in (1, 2)),
        cash(3, -9.0, "IAC", closing_time=999),
        cash(4, -9.0, "iac", closing_time=1000),
        cash(5, -9.0, "IAC", closing_time=999 + 90 * DAY),
        cash(6, -9.0, "IAC", closing_time=1000 + 90 * DAY),
        cash(7, 9.0, "IAC refund"),
    ]
    assert_rows(
        on_book(audits.inactivity_fee_audit, trades=rows),
        [
            (3, 1, -9.0, None, None, False),
            (4, 1, -9.0, 2, 0, True),
            (5, 1, -9.0, 2, 89, True),
            (6, 1, -9.0, 2, 90, False),
        ],
    )


def test_late_booking_restatements(on_book):
    rows = [
        trade(1, 1.0, closing_time=LAST_SNAPSHOT, record_time=LAST_SNAPSHOT),
        trade(2, 2.0, closing_time=LAST_SNAPSHOT, record_time=LAST_SNAPSHOT + 1),
        trade(3, 4.0, closing_time=LAST_SNAPSHOT + 1, record_time=LAST_SNAPSHOT + DAY),
        cash(
            4,
            8.0,
            login=2,
            closing_time=LAST_SNAPSHOT - 9,
            record_time=LAST_SNAPSHOT + 50,
        ),
    ]
    result_df = on_book(audits.late_booking_restatements, trades=rows)
    assert_rows(result_df, [(days_ago(1), "EUR", 2, 2, 10.0, 50)])


def test_ledger_feed_reconciliation(on_book):
    feed = [
        change(trade(1), 2),
        change(trade(2, 9.0), 2),
        change(trade(3), 1),
        change(trade(4), 3),
        change(trade(5), 3, is_deleted=True),
        change(trade(6), 1),
        change(trade(7), 2, is_deleted=True),
    ]
    ledger = [trade(ticket, version=2) for ticket in range(1, 6)]
    assert_rows(
        on_book(audits.ledger_feed_reconciliation, trades=ledger, trade_changes=feed),
        [
            (2, "conflict", 2, 2),
            (3, "feed_behind", 2, 1),
            (4, "ledger_behind", 2, 3),
            (5, "not_deleted", 2, 3),
            (6, "not_in_ledger", None, 1),
        ],
    )


def test_overnight_gap_pnl(on_book):
    times = [LAST_SNAPSHOT, LAST_SNAPSHOT + 1, DAY_START, DAY_START + 1]
    rows = [trade(n, 2.0**n, closing_time=time) for n, time in enumerate(times)]
    assert_rows(on_book(audits.overnight_gap_pnl, trades=rows), [(TODAY, 2, 1, 6.0)])


def test_period_dropouts(on_book):
    history = [(1, 1), (7, 1), (14, 1), (30, 1), (1, 2), (7, 3), (7, 3)]
    assert_rows(
        on_book(
            audits.period_dropouts,
            trades=[trade(1, 0.11), trade(2, 0.1, login=2)],
            account_history=[
                statement(days_ago(days), login, None) for days, login in history
            ],
        ),
        [
            ("BIWEEKLY", 1, "no_baseline", 0.11),
            ("DAILY", 2, "not_live", 0.1),
            ("WEEKLY", 3, "not_live", None),
        ],
    )


def test_repeated_key_check(on_book):
    assert_rows(
        on_book(
            audits.repeated_key_check,
            instruments=[
                ("A", None),
                ("A", None),
                ("a", None),
                (None, None),
                (None, None),
            ],
            account_history=[
                statement(TODAY, 7, equity) for equity in (1.0, 1.0, None)
            ],
        ),
        [("instruments", "A", 2, 1), ("account_history", "2024-01-30|7", 3, 2)],
    )


def test_snapshot_constraint_check(on_book):
    rows = [
        trade(1, symbol="Š" * 16),
        trade(2, symbol="S" * 17),
        trade(3, symbol=None, login=9),
    ]
    groups = [("CY-eur", "EUROPES")]
    assert_rows(
        on_book(audits.snapshot_constraint_check, trades=rows, account_groups=groups),
        [
            ("symbol_over_16", "S" * 17, 1, 1, 2),
            ("currency_over_6", "EUROPES", 2, 1, 1),
            ("currency_null", None, 1, 1, 3),
        ],
    )
