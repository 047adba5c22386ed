"""Column expressions for flags, counts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def null_to_zero(count: Column | str) -> Column:
    """Return the count, treating null as 0."""
    return F.coalesce(count, F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    The division is done last, so a value such as 0.15 keeps its exact decimal digits and a
    later ``round`` or ``bround`` treats it as a tie.
    """
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def compliance_rate(objects_col: str, violations_col: str) -> Column:
    """Return objects minus violations as a percentage of objects. The result can be negative."""
    return percent(F.col(objects_col) - F.col(violations_col), objects_col)
