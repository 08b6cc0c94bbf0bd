"""Aggregations that need more than a single aggregate expression."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.aggregates import row_count, sum_if
from millrace.functions.numbers import or_zero
from millrace.operators.joins import join_null_safe
from millrace.operators.ranking import SortOrder, top_per_group


def count_by(rows: DataFrame, by: Sequence[ColumnOrName], count_col: str) -> DataFrame:
    """Return the row count of each group in ``count_col``."""
    return rows.groupBy(*by).agg(row_count(count_col))


def most_frequent(
    rows: DataFrame, by: Sequence[str], count_col: str, limit: int | None = None
) -> DataFrame:
    """Return group counts in descending order, breaking ties by ascending key, up to ``limit`` groups if given."""
    ranked = count_by(rows, by, count_col).orderBy(F.desc(count_col), *by)
    return ranked if limit is None else ranked.limit(limit)


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row, using scalar subqueries to avoid a join."""
    return rows.withColumns(
        {name: rows.agg(expr).scalar() for name, expr in aggregates.items()}
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. Unlike a window, this never sends a whole group to one task."""
    aggregated = rows.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(rows, aggregated, by)


def pivot_sums(
    rows: DataFrame,
    by: Sequence[str],
    key: Column,
    value_col: str,
    columns: Mapping[str, str],
    total_col: str,
) -> DataFrame:
    """Pivot ``value_col`` into one sum per ``name: key`` in ``columns`` (0 if absent), plus a total over all keys."""
    sums = [
        or_zero(sum_if(key == pivot_value, value_col)).alias(name)
        for name, pivot_value in columns.items()
    ]
    return rows.groupBy(*by).agg(*sums, F.sum(value_col).alias(total_col))


def compare_cohorts(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    cohort_size: int,
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Average each measure over a group's first ``cohort_size`` rows (``first_*``) and the rest (``rest_*``).

    The rest is derived by subtracting the first cohort from the group totals, so no group is fully ranked.
    ``extra_aggs`` are additional aggregates over the whole group.
    """

    def build_totals(cohort: str) -> list[Column]:
        sums = [
            or_zero(F.sum(name)).alias(f"_{cohort}_sum_{name}") for name in measures
        ]
        return sums + [
            F.count(name).alias(f"_{cohort}_count_{name}") for name in measures
        ]

    group_totals = rows.groupBy(*by).agg(*extra_aggs, *build_totals("whole"))
    top_totals = (
        top_per_group(rows, by, order, cohort_size)
        .groupBy(*by)
        .agg(*build_totals("first"))
    )
    means = []
    for name in measures:
        first_sum = F.col(f"_first_sum_{name}")
        first_count = F.col(f"_first_count_{name}")
        rest_sum = F.col(f"_whole_sum_{name}") - first_sum
        rest_count = F.col(f"_whole_count_{name}") - first_count
        means.append(F.try_divide(first_sum, first_count).alias(f"first_{name}"))
        means.append(F.try_divide(rest_sum, rest_count).alias(f"rest_{name}"))
    return join_null_safe(group_totals, top_totals, by).select(
        *group_totals.columns[: len(by) + len(extra_aggs)], *means
    )
