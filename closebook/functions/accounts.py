"""Account classification expressions over the columns of `users` and account statements."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from closebook.functions.money import MONEY, to_decimal
from closebook.rules import TEST_GROUP_MARKER

# Defined as SQL strings so that SQL views can reuse the same rules.
IS_TEST_GROUP = f"contains(lower(group_name), '{TEST_GROUP_MARKER}')"
REGULATOR = "IF(startswith(group_name, 'SI'), 'SI', 'CY')"
IB_VS_RETAIL = "IF(agent_account > 0, 'IB', 'RETAIL')"


def is_test_group() -> Column:
    """Check whether the group name contains the test marker, even incidentally as in "Contest"."""
    return expr(IS_TEST_GROUP)


def regulator() -> Column:
    """Return SI if the group name starts with "SI" (case-sensitive), otherwise CY."""
    return expr(REGULATOR)


def ib_vs_retail() -> Column:
    """Return IB for accounts referred by an introducing broker, otherwise RETAIL."""
    return expr(IB_VS_RETAIL)


def lifetime_pnl() -> Column:
    """Return a stored statement's equity minus deposits as a decimal, or null if either is null."""
    return (to_decimal("equity") - to_decimal("deposits")).cast(MONEY)
