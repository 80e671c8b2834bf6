"""P&L, risk and activity reports per instrument."""

from closebook.plans.instruments.results import symbol_period_pnl, symbol_top_clients
from closebook.plans.instruments.risk import (
    peak_open_positions,
    symbol_exposure,
    symbol_value_at_risk,
)
from closebook.plans.instruments.sketches import (
    approx_active_traders,
    approx_trade_quantiles,
)

__all__ = [
    "approx_active_traders",
    "approx_trade_quantiles",
    "peak_open_positions",
    "symbol_exposure",
    "symbol_period_pnl",
    "symbol_top_clients",
    "symbol_value_at_risk",
]
