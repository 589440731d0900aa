"""Null-aware aggregates and arithmetic.

Aggregates with ``times`` take each row as often as that column says, for tables
that hold equal rows once with their number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_rows(times: Column | None = None) -> Column:
    """Number of rows."""
    return F.count(F.lit(1)) if times is None else F.sum(times)


def strict_mean(c: Column, times: Column | None = None) -> Column:
    """Mean that is NULL when any input is NULL (no silent skipping).

    When every value is equal the mean is that value exactly, rather than a
    floating-point sum divided back down, so it does not depend on the order
    in which partial sums were combined.
    """
    mean = F.avg(c) if times is None else F.sum(c * times) / F.sum(times)
    exact = F.when(F.min(c) == F.max(c), F.min(c)).otherwise(mean)
    return F.when(F.count(c) == F.count(F.lit(1)), exact)


def null_share(c: Column, times: Column | None = None) -> Column:
    """Share of NULL values in the group."""
    return F.avg(c.isNull().cast("int")) if times is None else count_where(c.isNull(), times) / F.sum(times)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio; NULL instead of an error for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(test: Column, times: Column | None = None) -> Column:
    """Number of rows where the test is true."""
    return F.count_if(F.coalesce(test, F.lit(False))) if times is None else F.sum(F.when(test, times).otherwise(0))


def whole_quotient(numerator: Column, denominator: Column) -> Column:
    """Integer quotient, rounded towards zero and exact at any size."""
    return F.call_function("div", numerator, denominator)
