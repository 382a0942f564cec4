"""Arithmetic helpers that avoid overflow and precision loss in sums and ratios over very large tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"
WEIGHTED_MONEY_TYPE = "decimal(38,5)"


def widen_integer(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid 64-bit overflow in sums and products."""
    return as_column(value).cast("decimal(38,0)")


def coalesce_zero(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Replace null (such as a sum over no rows) with 0 and cast to ``data_type``."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 0
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is zero.

    Uses integer division to avoid double rounding, which gives wrong results for values just below a
    midpoint. Inputs may have up to two decimal places. The result is a bigint when ``places`` is 0
    and a double otherwise.
    """
    dividend = as_column(numerator).cast(MONEY_TYPE)
    divisor = as_column(denominator).cast(MONEY_TYPE)
    scale = 10**places
    magnitude = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    scaled_quotient = F.when(
        divisor != 0,
        F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude),
    )
    return scaled_quotient / scale if places else scaled_quotient


def round_to_euros(amount: ColumnOrName) -> Column:
    """Round a decimal amount to whole euros (half away from zero) and cast to bigint."""
    return F.round(amount).cast("bigint")
