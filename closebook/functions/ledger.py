"""Expressions that classify ledger rows and compute their amounts, using the ledger schema."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from closebook.functions.money import MONEY
from closebook.rules import (
    ADJUSTMENT_MARKERS,
    BALANCE,
    CASH_CMDS,
    CREDIT,
    LIVE_ADJUSTMENT_PATTERNS,
    TRADE_CMDS,
)

# Defined as SQL strings so that SQL views can reuse the same rules.
IS_TRADE = f"cmd IN {TRADE_CMDS}"
IS_TRADE_OR_CASH = f"cmd IN {TRADE_CMDS + CASH_CMDS}"
COUNTS_IN_EQUITY = (
    f"({IS_TRADE} AND closing_time = 0 OR {IS_TRADE_OR_CASH} AND closing_time > 0)"
)
# Double addition is accurate to well within 1e-8, unless large terms cancel.
NET_AMOUNT = (
    "IF(abs(profit) + abs(commission) + abs(storage) < 1e6, profit + commission + storage,"
    f" (profit::{MONEY} + commission::{MONEY} + storage::{MONEY})::DOUBLE)"
)
BOOKED_AMOUNT = f"IF({IS_TRADE}, {NET_AMOUNT}, profit)"
_ADJUSTMENT_CASES = " ".join(
    f"WHEN contains(lower(comment), '{marker}') THEN '{kind}'"
    for kind, marker in ADJUSTMENT_MARKERS.items()
)
CASH_KIND = (
    f"CASE cmd WHEN {CREDIT} THEN 'bonus'"
    f" WHEN {BALANCE} THEN CASE {_ADJUSTMENT_CASES} ELSE 'deposits' END END"
)
STATEMENT_BUCKET = (
    f"CASE WHEN {COUNTS_IN_EQUITY} THEN"
    f" coalesce({CASH_KIND}, IF(closing_time = 0, 'open_trade_totals', 'close_trade_totals')) END"
)


def is_trade() -> Column:
    """Check whether the row is a market buy or sell."""
    return expr(IS_TRADE)


def is_cash() -> Column:
    """Check whether the row is a balance movement or a credit."""
    return col("cmd").isin(*CASH_CMDS)


def is_trade_or_cash() -> Column:
    """Check whether the row is a market trade or cash row, not a pending order or unknown code."""
    return expr(IS_TRADE_OR_CASH)


def is_open() -> Column:
    """Check whether the row is open. A null or negative closing time is neither open nor closed."""
    return expr("closing_time = 0")


def is_closed() -> Column:
    """Check whether the row is closed or, for a cash row, has a value date."""
    return expr("closing_time > 0")


def is_first_version() -> Column:
    """Check whether a change feed row is the initial insert for its ticket."""
    return expr("version = 1 AND NOT is_deleted")


def counts_in_equity() -> Column:
    """Check whether the row is an open or closed market trade, or a cash row with a value date."""
    return expr(COUNTS_IN_EQUITY)


def net_amount() -> Column:
    """Return the client's trade P&L net of charges, or null if any component is null."""
    return expr(NET_AMOUNT)


def booked_amount() -> Column:
    """Return the amount booked to the account: the net amount for trades, otherwise `profit`."""
    return expr(BOOKED_AMOUNT)


def is_amount_missing() -> Column:
    """Check whether a component of the booked amount is null, which excludes the row from sums."""
    return booked_amount().isNull()


def cash_kind() -> Column:
    """Return the statement column that a cash row maps to, or null for non-cash rows."""
    return expr(CASH_KIND)


def statement_bucket() -> Column:
    """Return the statement column that the row contributes to, or null if there is none."""
    return expr(STATEMENT_BUCKET)


def is_transfer() -> Column:
    """Check whether the row is a deposit or withdrawal of client funds, which is never P&L."""
    return (col("cmd") == BALANCE) & (cash_kind() == "deposits")


def flow_kind() -> Column:
    """Return the cash kind, with transfers split into "deposit" and "withdrawal"."""
    direction = when(col("profit") < 0, "withdrawal").otherwise("deposit")
    return when(is_transfer(), direction).otherwise(cash_kind())


def is_inactivity_fee() -> Column:
    """Check whether the row is a balance movement whose comment marks it as an inactivity fee."""
    return (col("cmd") == BALANCE) & (cash_kind() == "inactivity_fee")


def is_live_adjustment() -> Column:
    """Check whether the comment matches a live report adjustment pattern; false if it is null."""
    comment = col("comment")
    matches = (comment.like(pattern) for pattern in LIVE_ADJUSTMENT_PATTERNS)
    return comment.isNotNull() & reduce(operator.or_, matches)


def ledger_pnl() -> Column:
    """Return the row's nightly P&L contribution: its booked amount, 0 for transfers and orders."""
    return when(is_trade_or_cash() & ~is_transfer(), booked_amount()).otherwise(0.0)
