"""Order-independent price sums for reconciliation checks.

An exact sum is a struct. `fixed` sums the prices as decimals. `outsized` sums, as doubles, any that would
overflow the decimal type, so that an extreme value neither crashes a check nor is silently dropped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PRECISION = 28


def exact_sum(price_col: str, decimals: int = 2) -> Column:
    """Aggregate a price column into an exact sum, rounding each value to `decimals` places."""
    overflows = f"abs({price_col}) >= 1e{_DECIMAL_PRECISION - decimals - 1}"
    decimal_sum = f"sum(cast(if({overflows}, 0, {price_col}) AS decimal({_DECIMAL_PRECISION}, {decimals})))"
    return expr(
        f"struct({decimal_sum} AS fixed, sum(if({overflows}, {price_col}, 0)) AS outsized)"
    )


def add_exact_sums(sum_col: str) -> Column:
    """Aggregate a column of exact sums into one."""
    return expr(
        f"struct(sum({sum_col}.fixed) AS fixed, sum({sum_col}.outsized) AS outsized)"
    )


def exact_value(sum_col: str) -> Column:
    """Convert an exact sum to a double."""
    return expr(f"double({sum_col}.fixed) + {sum_col}.outsized")


def exact_difference(left: str, right: str) -> Column:
    """Return the difference of two exact sums as a double, which is 0 only if they are equal."""
    return expr(
        f"double({left}.fixed - {right}.fixed) + ({left}.outsized - {right}.outsized)"
    )
