"""Aggregate expressions for ``groupBy(...).agg(...)``. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column


def row_count(name: str) -> Column:
    """Return the group's row count, aliased as ``name``."""
    return F.count("*").alias(name)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return null if none match."""
    return F.sum(F.when(condition, as_column(value)))


def pooled_mean(
    total: ColumnOrName, count: ColumnOrName, condition: Column | None = None
) -> Column:
    """Compute the overall mean from pre-aggregated ``total`` and ``count`` columns."""
    condition = F.lit(True) if condition is None else condition
    return F.try_divide(sum_if(condition, total), sum_if(condition, count))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the mean of the non-null values, using ``weight`` as a frequency weight."""
    value = as_column(value).cast("double")
    return pooled_mean(value * as_column(weight), weight, value.isNotNull())


def time_of_peak(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the earliest time at which the group reaches its maximum value."""
    value = as_column(value)
    sort_key = F.struct((-value).alias("depth"), as_column(time).alias("time"))
    return F.min(F.when(value.isNotNull(), sort_key))["time"]


def approx_quartiles(value: ColumnOrName, rank_error: float = 0.001) -> Column:
    """Approximate ``[Q1, Q3]`` using a bounded-size sketch. Both are observed values, not interpolated."""
    return F.percentile_approx(value, [0.25, 0.75], int(1 / rank_error))
