"""Period-over-period changes for short time series with one row per key and period, such as a day or a year.

Series length is bounded by the number of calendar periods, so a window per key is safe. For unbounded series, see
``millrace.operators.sequences``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.nested import find_first
from millrace.functions.numbers import or_zero, percent_change


def with_pct_change(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the percent change from the key's previous non-null value."""
    baseline = F.last(value_col, ignorenulls=True).over(
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_base", baseline)
        .withColumn(output_col, percent_change("_base", value_col))
        .drop("_base")
    )


def with_deltas(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    running_totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: running total``, add the delta from the key's previous row, or 0 for its first row."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    deltas = {
        name: F.try_subtract(total, F.lag(total).over(window))
        for name, total in running_totals.items()
    }
    return df.withColumns({name: or_zero(delta) for name, delta in deltas.items()})


def value_on_day(series: Column, measure: str, day: int) -> Column:
    """Return ``measure`` for the given day from an array of structs with a numeric ``day`` field."""
    return find_first(series, lambda entry: entry["day"] == day)[measure]


def half_life(series: Column, measure: str, initial_value: Column) -> Column:
    """Return the first day after day 0 in a day-sorted array where ``measure`` is at most half of ``initial_value``."""
    return find_first(
        series, lambda entry: (entry["day"] > 0) & (entry[measure] <= initial_value / 2)
    )["day"]
