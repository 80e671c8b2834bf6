"""Data quality checks on report inputs: dropped, duplicate, late or mislabelled records."""

from closebook.plans.audits.accounts import account_mapping_audit, period_dropouts
from closebook.plans.audits.cash import (
    adjustment_rule_gaps,
    cash_comment_patterns,
    double_cash_postings,
    inactivity_fee_audit,
)
from closebook.plans.audits.feed import change_feed_audit, ledger_feed_reconciliation
from closebook.plans.audits.histories import (
    history_calendar_check,
    history_reconciliation,
    repeated_key_check,
)
from closebook.plans.audits.ledger import (
    audit_sample,
    late_booking_restatements,
    ledger_exclusions,
    overnight_gap_pnl,
    snapshot_constraint_check,
)
from closebook.plans.audits.statements import statement_ledger_reconciliation

__all__ = [
    "account_mapping_audit",
    "adjustment_rule_gaps",
    "audit_sample",
    "cash_comment_patterns",
    "change_feed_audit",
    "double_cash_postings",
    "history_calendar_check",
    "history_reconciliation",
    "inactivity_fee_audit",
    "late_booking_restatements",
    "ledger_exclusions",
    "ledger_feed_reconciliation",
    "overnight_gap_pnl",
    "period_dropouts",
    "repeated_key_check",
    "snapshot_constraint_check",
    "statement_ledger_reconciliation",
]
