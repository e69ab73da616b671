"""Integer parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else."""
    # A cast alone would accept surrounding whitespace.
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for non-negative integers."""
    return int_div(dividend + divisor - 1, divisor)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(column))
