"""Arithmetic helpers. Division by zero or null returns null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``. Dividing last keeps halfway values exact for later rounding."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change from ``before`` to ``after``."""
    return percent(as_column(after) - as_column(before), before)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def first_nonzero(*values: ColumnOrName) -> Column:
    """Return the first non-null, non-zero value, for sources that use 0 as a missing-value sentinel."""
    return F.coalesce(*[F.when(value != 0, value) for value in map(as_column, values)])


def row_sum(*values: ColumnOrName) -> Column:
    """Sum across columns, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, values))


def log_scale(count: ColumnOrName) -> Column:
    """Log-transform a count as ``log10(count + 1)``, so that 0 maps to 0."""
    return F.log10(as_column(count) + 1.0)
