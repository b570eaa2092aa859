"""Exact arithmetic on monetary amounts.

Amounts are stored and reported as decimals but computed in integer cents, because Spark multiplies
and sums longs several times faster than high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starforge.functions.types import AVERAGE, LINE_REVENUE, TOTAL


def to_cents(amount: str) -> Column:
    """Convert a decimal amount to integer cents."""
    return F.expr(f"CAST({amount} * 100 AS BIGINT)")


def from_cents(cents: Column, data_type: DecimalType = TOTAL) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.expr("0.01")).cast(data_type.simpleString())


def fits_revenue_type(cents_col: str) -> Column:
    """Check that the amount won't overflow the fact revenue column. Returns null for null input."""
    return F.abs(cents_col) < 10**LINE_REVENUE.precision


def sum_where(condition: Column, amount_col: str = "cents") -> Column:
    """Sum an integer column over rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(amount_col)).otherwise(0))


def total(cents_col: str = "cents") -> Column:
    """Sum a cents column and return the total as a decimal amount."""
    return from_cents(F.sum(cents_col))


def sum_amount_where(condition: Column) -> Column:
    """Sum `cents` over rows matching `condition` as a decimal amount, returning 0 if none match."""
    return from_cents(sum_where(condition))


def average(amount_col: str, count_col: str) -> Column:
    """Divide a decimal amount by a count, rounding half away from zero to six decimal places."""
    return (F.col(amount_col) / F.col(count_col)).cast(AVERAGE)
