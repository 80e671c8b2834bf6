"""Reports on account balances, trading activity and links between accounts."""

from closebook.plans.clients.activity import (
    account_trading_stats,
    approx_busiest_accounts,
    deposit_cohorts,
    dormant_accounts,
)
from closebook.plans.clients.agents import agent_chains, agent_downline_pnl
from closebook.plans.clients.balances import (
    account_drawdown,
    account_period_history,
    account_running_balance,
)
from closebook.plans.clients.links import (
    client_pnl,
    linked_accounts,
    mirrored_trade_pairs,
)

__all__ = [
    "account_drawdown",
    "account_period_history",
    "account_running_balance",
    "account_trading_stats",
    "agent_chains",
    "agent_downline_pnl",
    "approx_busiest_accounts",
    "client_pnl",
    "deposit_cohorts",
    "dormant_accounts",
    "linked_accounts",
    "mirrored_trade_pairs",
]
