"""Core P&L reports: statements, snapshots, intraday broker P&L and account P&L by period."""

from closebook.plans.pnl.broker import (
    balance_transactions_today,
    closed_pnl_since_eod,
    closed_today_pnl,
    eod_open_pnl,
    live_broker_pnl,
    live_pnl_by_segment,
    open_pnl_eur,
)
from closebook.plans.pnl.drilldown import enriched_ledger
from closebook.plans.pnl.periods import (
    account_pnl_baseline,
    account_pnl_biweekly,
    account_pnl_daily,
    account_pnl_live,
    account_pnl_monthly,
    account_pnl_weekly,
)
from closebook.plans.pnl.published import reports_by_name
from closebook.plans.pnl.rankings import (
    account_pnl_ranking,
    top_losing_clients,
    top_winning_clients,
)
from closebook.plans.pnl.statement import account_statement

__all__ = [
    "account_pnl_baseline",
    "account_pnl_biweekly",
    "account_pnl_daily",
    "account_pnl_live",
    "account_pnl_monthly",
    "account_pnl_ranking",
    "account_pnl_weekly",
    "account_statement",
    "balance_transactions_today",
    "closed_pnl_since_eod",
    "closed_today_pnl",
    "enriched_ledger",
    "eod_open_pnl",
    "live_broker_pnl",
    "live_pnl_by_segment",
    "open_pnl_eur",
    "reports_by_name",
    "top_losing_clients",
    "top_winning_clients",
]
