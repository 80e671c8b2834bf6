"""Edge-case tests for the account and client reports, with hand-calculated expected results."""

from datetime import date

from closebook.plans import clients, pnl
from tests.books import DAY, MIDNIGHT, TODAY, cash, days_ago, statement, trade
from tests.comparison import assert_rows

# Agent hierarchy: a chain under an unknown agent, a cycle with a child account, and a self-loop.
AGENTS = [
    (login, "CY-eur", agent)
    for login, agent in enumerate([99, 1, 2, 5, 4, 4, 7], start=1)
]


def test_account_drawdown(on_book):
    history = [
        (7, 10.0),
        (6, 10.0),
        (5, 1.0),
        (5, 4.0),
        (4, 4.0),
        (3, None),
        (2, 10.0),
        (1, 11.0),
    ]
    snapshots = [statement(days_ago(days), 1, equity) for days, equity in history]
    assert_rows(
        on_book(
            clients.account_drawdown,
            account_history=[*snapshots, statement(TODAY, 2, -5.0)],
        ),
        [
            (1, 6, 6.0, days_ago(7), days_ago(5), days_ago(2)),
            (2, 1, 0.0, None, None, None),
        ],
    )


def test_account_period_history(on_book):
    history = [(0, 9.0), (0, 3.0), (2, 8.0), (15, 5.0), (30, None)]
    snapshots = [statement(days_ago(days), 1, equity, 1.0) for days, equity in history]
    assert_rows(
        on_book(clients.account_period_history, account_history=snapshots),
        [
            (1, TODAY, 8.0, None, None, 4.0, None),
            (1, days_ago(2), 7.0, None, None, None, None),
            (1, days_ago(15), 4.0, None, None, None, None),
            (1, days_ago(30), None, None, None, None, None),
        ],
    )


def test_account_running_balance(on_book):
    rows = [
        trade(3, 0.2, closing_time=20),
        trade(2, 5.0, closing_time=20, storage=None),
        cash(9, 0.1, closing_time=10),
        trade(1, 7.0, closing_time=0),
    ]
    assert_rows(
        on_book(clients.account_running_balance, trades=rows),
        [(9, 1, 1, 0.1, 0.1), (2, 1, 2, None, 0.1), (3, 1, 3, 0.2, 0.3)],
    )


def test_account_trading_stats(on_book):
    profits_and_durations = [
        (-1.0, 0),
        (-2.0, 10),
        (0.0, 21),
        (-4.0, 90),
        (None, 5),
        (8.0, -1),
    ]
    rows = [
        trade(n, profit, closing_time=100, opening_time=100 - hold_seconds)
        for n, (profit, hold_seconds) in enumerate(profits_and_durations)
    ]
    stats_df = on_book(clients.account_trading_stats, trades=rows)
    assert_rows(stats_df, [(1, 5, 1, 3, 8.0, -7.0, 15.5, 2)])


def test_agent_chains(on_book):
    assert_rows(
        on_book(clients.agent_chains, users=AGENTS),
        [
            *((login, 1, login - 1, "rooted") for login in (1, 2, 3)),
            *((login, None, None, "in_loop") for login in (4, 5, 7)),
            (6, None, None, "under_loop"),
        ],
    )


def test_agent_downline_pnl(on_book):
    rows = [trade(login, 2.0**login, login=login) for login in range(1, 8)]
    assert_rows(
        on_book(clients.agent_downline_pnl, users=AGENTS, trades=rows),
        [
            (1, 1, 2, 4.0, 12.0),
            (2, 1, 1, 8.0, 8.0),
            (4, 2, 2, 96.0, 96.0),
            (5, 1, 2, 16.0, 80.0),
        ],
    )


def test_linked_accounts_and_client_pnl(on_book):
    profiles = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (8, "b"),
        (3, "A"),
        (4, ""),
        (5, ""),
        (5, None),
    ]
    tables = {
        "account_mappings": [(login, "EUR", profile) for login, profile in profiles],
        "trades": [cash(1, 100.0), trade(2, -30.0, login=2), trade(3, 4.0, login=3)],
    }
    assert_rows(
        on_book(clients.linked_accounts, **tables),
        [
            (1, 1, 3, 2),
            (2, 1, 3, 2),
            (8, 1, 3, 2),
            (3, 3, 1, 1),
            (4, 4, 1, 0),
            (5, 5, 1, 0),
        ],
    )
    client_pnl_df = on_book(clients.client_pnl, **tables)
    assert_rows(client_pnl_df, [(1, 2, 0, 70.0, -30.0), (3, 1, 0, 4.0, 4.0)])


def test_deposit_cohorts(on_book):
    deposit_time = MIDNIGHT - 70 * DAY
    cohort_month = date(2023, 11, 1)
    rows = [
        *(cash(login, 5.0, login=login, closing_time=deposit_time) for login in (1, 2)),
        cash(3, 5.0, "balance fixed", login=3),
        trade(4, 3.0),
        trade(5, 9.0, closing_time=deposit_time - 40 * DAY),
    ]
    assert_rows(
        on_book(clients.deposit_cohorts, trades=rows),
        [
            (cohort_month, 0, 2, 0, 0.0),
            (cohort_month, 1, 2, 0, 0.0),
            (cohort_month, 2, 2, 1, 3.0),
        ],
    )


def test_dormant_accounts(on_book):
    rows = [
        trade(1, 5.0, closing_time=MIDNIGHT - 90 * DAY),
        trade(2, 5.0, login=2, closing_time=MIDNIGHT - 90 * DAY - 1),
        cash(3, -1.0, "IAC", login=2),
        cash(4, 0.1, login=3),
    ]
    dormant_df = on_book(clients.dormant_accounts, trades=rows)
    assert_rows(dormant_df, [(2, "EUR", 4.0, days_ago(91), TODAY)])


def test_mirrored_trade_pairs(on_book):
    # Login 2 opens each trade five seconds after login 1, and login 3 six seconds after login 2.
    rows = [
        trade(
            base_time + lag,
            login=login,
            opening_time=base_time + lag,
            closing_time=base_time + 50,
        )
        for base_time in (100, 200, 300)
        for login, lag in ((1, 0), (2, 5), (3, 11))
    ]
    rows[1]["cmd"] = 1
    assert_rows(on_book(clients.mirrored_trade_pairs, trades=rows), [(1, 2, 2, 1, 1)])


def test_each_period_uses_snapshot_from_exact_baseline_date(on_book):
    snapshots = [
        statement(days_ago(days), 1, days + 0.005) for days in (1, 2, 14, 15, 30, 31)
    ]
    tables = {
        "trades": [trade(1, 100.004), cash(2, 50.0)],
        "account_history": snapshots,
    }
    assert_rows(on_book(pnl.account_pnl_baseline, **tables), [(1, 1.01)])
    assert_rows(
        on_book(pnl.account_pnl_biweekly, **tables), [(1, 84.99, 150.0, "BIWEEKLY")]
    )
    assert_rows(
        on_book(pnl.account_pnl_monthly, **tables), [(1, 69.99, 150.0, "MONTHLY")]
    )


def test_account_pnl_ranking(on_book):
    assert_rows(
        on_book(
            pnl.account_pnl_ranking,
            trades=[trade(1, -5.0), trade(2, -5.001, login=2), trade(3, -9.0, login=3)],
            account_mappings=[(1, "EUR", None), (2, "EUR", None)],
        ),
        [("LIVE", 1, -5.0, 1, 3), ("LIVE", 2, -5.0, 1, 3), ("LIVE", 3, None, 3, 3)],
    )
