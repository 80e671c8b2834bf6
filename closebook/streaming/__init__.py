"""Streaming jobs that keep tables current from a feed, and resume where they stopped."""

from closebook.streaming.accounts import stream_live_account_pnl
from closebook.streaming.alerts import stream_loss_alerts
from closebook.streaming.archive import stream_change_archive
from closebook.streaming.broker import stream_live_broker_pnl
from closebook.streaming.daily_cycle import stream_daily_cycle
from closebook.streaming.funds import stream_client_funds
from closebook.streaming.hourly import stream_hourly_realised_pnl
from closebook.streaming.rates import stream_live_rates
from closebook.streaming.sessions import stream_trading_sessions
from closebook.streaming.withdrawals import stream_quick_withdrawals

__all__ = [
    "stream_change_archive",
    "stream_client_funds",
    "stream_daily_cycle",
    "stream_hourly_realised_pnl",
    "stream_live_account_pnl",
    "stream_live_broker_pnl",
    "stream_live_rates",
    "stream_loss_alerts",
    "stream_quick_withdrawals",
    "stream_trading_sessions",
]
