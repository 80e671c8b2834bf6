"""Batch jobs that maintain tables in a store. All can be rerun after an interruption or failure."""

from closebook.jobs.carry_forward import ledger_carry_forward
from closebook.jobs.history_upkeep import (
    account_history_periods,
    account_history_repair,
)
from closebook.jobs.load import ledger_load
from closebook.jobs.upsert import account_equity_refresh, ledger_upsert
from closebook.jobs.version_history import ledger_version_history

__all__ = [
    "account_equity_refresh",
    "account_history_periods",
    "account_history_repair",
    "ledger_carry_forward",
    "ledger_load",
    "ledger_upsert",
    "ledger_version_history",
]
