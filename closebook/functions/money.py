"""Deterministic money arithmetic that does not depend on row order.

Decimal amounts are stored as doubles. Floating-point addition is order-dependent, and Spark's
high-precision decimals are about three times slower to sum. Each amount is therefore split into a
whole part and a fractional part in units of 1e-8. Both are summed as 64-bit integers, and only the
total is cast to decimal. Precision is 8 decimal places, capped at a double's 15 significant digits.

The functions take column names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when
from pyspark.sql.types import DecimalType

from closebook.rules import MATERIALITY

MONEY = "decimal(28,8)"
# For currency-converted amounts: rounding is negligible at this scale, and reversals are exact.
CONVERTED = "decimal(32,14)"
_DECIMAL_UNIT = "0.00000001BD"


def _whole_part_sql(amount: str) -> str:
    return f"CAST(rint({amount}) AS BIGINT)"


def _fractional_part_sql(amount: str) -> str:
    fraction = f"({amount} - rint({amount})) * 1e8"
    # The 0.999 factor prevents log10 from rounding up for values just below a power of ten.
    rounding_unit = f"pow(10, floor(log10(0.999D * abs({amount}))) - 6)"
    return (
        f"CAST(IF(abs({amount}) < 1e7, rint({fraction}),"
        f" rint({fraction} / {rounding_unit}) * {rounding_unit}) AS BIGINT)"
    )


def to_decimal(amount: str) -> Column:
    """Convert a double to the decimal amount it represents."""
    return expr(
        f"CAST({_whole_part_sql(amount)} + {_fractional_part_sql(amount)} * {_DECIMAL_UNIT} AS {MONEY})"
    )


def round_to_money_scale(amount: str) -> Column:
    """Round a double to the money scale, removing floating-point error from a few additions."""
    fast_path = expr(f"rint({amount} * 1e8) / 1e8 + 0")
    return when(F.abs(amount) < 1e7, fast_path).otherwise(
        to_decimal(amount).cast("double")
    )


def exact_sum(amount: str, where: Column | None = None) -> Column:
    """Return the decimal sum of a double column over rows matching `where`, ignoring nulls."""
    parts = [expr(_whole_part_sql(amount)), expr(_fractional_part_sql(amount))]
    whole, fraction = (
        F.sum(part if where is None else when(where, part)) for part in parts
    )
    return (whole + fraction * expr(_DECIMAL_UNIT)).cast(MONEY)


def exact_parts_sql(amount: str) -> str:
    """Build SQL that splits an amount into `whole` and `fraction` columns."""
    return f"{_whole_part_sql(amount)} AS whole, {_fractional_part_sql(amount)} AS fraction"


def exact_sum_sql(where: str) -> str:
    """Build SQL for the decimal sum of the `exact_parts_sql` columns over rows matching `where`."""
    whole, fraction = (
        f"sum(IF({where}, {part}, NULL))" for part in ("whole", "fraction")
    )
    return f"{whole} + {fraction} * {_DECIMAL_UNIT}"


def round_to_cents(amount: str) -> Column:
    """Convert a double to decimal and round it to 2 places, half away from zero."""
    return F.round(to_decimal(amount), 2)


def zero_rate_error() -> Column:
    """Fail the job when evaluated. A zero exchange rate is a data error regardless of ANSI mode."""
    return raise_error(lit("cannot convert to EUR at an exchange rate of zero"))


def to_eur(amount: str, rate: str = "fx_to_eur") -> Column:
    """Convert an amount to EUR at `rate` currency units per euro, unrounded; null if no rate."""
    value = col(amount).cast("double")
    return when(value.isNotNull() & (col(rate) == 0), zero_rate_error()).otherwise(
        value / col(rate)
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with zero, typically for sums with no non-null input."""
    return coalesce(amount, lit(0))


def is_material(amount: Column | str) -> Column:
    """Check whether a decimal amount's absolute value exceeds the materiality threshold."""
    return F.abs(amount) > lit(MATERIALITY)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the output type for money in reports."""
    return df.selectExpr(
        *(
            (
                f"CAST({field.name} AS DOUBLE) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )
