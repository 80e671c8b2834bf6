"""Management reporting: P&L and cash flows by period and segment."""

from closebook.plans.finance.concentration import pnl_concentration
from closebook.plans.finance.currencies import daily_fx_rates, equity_revaluation
from closebook.plans.finance.movements import monthly_cash_flows, segment_daily_change
from closebook.plans.finance.realised import (
    intraday_pnl_curve,
    realised_pnl_at_closing_rates,
    segment_pnl_cube,
)

__all__ = [
    "daily_fx_rates",
    "equity_revaluation",
    "intraday_pnl_curve",
    "monthly_cash_flows",
    "pnl_concentration",
    "realised_pnl_at_closing_rates",
    "segment_daily_change",
    "segment_pnl_cube",
]
