"""The broker's bookkeeping conventions, shared by all reports."""

from decimal import Decimal

# Values of the ledger's `cmd` column. Codes 2 to 5 are pending orders, with no monetary effect.
BUY = 0
SELL = 1
BALANCE = 6
CREDIT = 7
TRADE_CMDS = (BUY, SELL)
CASH_CMDS = (BALANCE, CREDIT)

# Case-insensitive comment substrings that classify a balance row as an adjustment rather than a
# deposit or withdrawal, keyed by statement column. The first match takes precedence.
ADJUSTMENT_MARKERS = {
    "inactivity_fee": "iac",
    "interest": "int0",
    "balance_from_bonus": "balance from bonus",
    "balance_fixed": "balance fixed",
    "brokeree_fee": "fee #",
}

# Case-sensitive LIKE patterns for the cash rows included in the broker's live P&L. They match
# fewer comments than the markers above; `adjustment_rule_gaps` measures the difference.
LIVE_ADJUSTMENT_PATTERNS = (
    "%IAC%",
    "INT01",
    "INT001",
    "%balance from bonus%",
    "balance fixed",
    "fee #%",
)

# Groups whose name contains this substring (case-insensitive) are test groups, not real clients.
TEST_GROUP_MARKER = "test"

# The columns that identify a reporting segment.
SEGMENT = ("regulator", "ib_vs_retail", "currency")

# Lookback window of each comparison period, in days.
PERIOD_DAYS = {"DAILY": 1, "WEEKLY": 7, "BIWEEKLY": 15, "MONTHLY": 30}
LIVE_PERIOD = "LIVE"

# Amounts up to and including this absolute value, in account currency, are immaterial.
MATERIALITY = Decimal("0.1")

# Days without a trade after which an inactivity fee may be charged.
DORMANCY_DAYS = 90

# Times of day, in seconds after midnight.
TRADING_DAY_START = 2 * 3600
UNREALISED_SNAPSHOT_TIME = 20 * 3600 + 30 * 60
ACCOUNT_SNAPSHOT_TIME = 20 * 3600 + 59 * 60
SEGMENT_SNAPSHOT_TIME = 21 * 3600 + 10 * 60
