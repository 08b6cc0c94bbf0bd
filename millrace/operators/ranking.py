"""Select the top-N, newest or oldest rows per group.

These operators filter directly on a rank, so Spark also applies the limit in each task before the shuffle.
A skewed group therefore shuffles only its top rows from each task. This optimization applies to limits up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.operators.reshape import union_all

SortOrder = Sequence[ColumnOrName]


def top_per_group(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    order: SortOrder,
    limit: int,
    *,
    place: str | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, with their 1-based rank in column ``place`` if given.

    ``with_ties`` uses ``RANK`` semantics: tied rows share a rank, leave a gap after it and are all kept.
    """
    rank = (F.rank() if with_ties else F.row_number()).over(
        Window.partitionBy(*by).orderBy(*order)
    )
    top_rows = rows.withColumn("_place", rank).filter(F.col("_place") <= limit)
    if place:
        top_rows = top_rows.withColumn(place, F.col("_place").cast("bigint"))
    return top_rows.drop("_place")


def newest_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the row with the highest ``order`` values per key. Null is a valid key, and nulls sort lowest."""
    return top_per_group(
        rows, keys, [F.desc(name) for name in order], 1, with_ties=with_ties
    )


def oldest_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: SortOrder
) -> DataFrame:
    """Return the first row by ``order`` per key. Null is a valid key, and nulls sort lowest."""
    return top_per_group(rows, keys, order, 1)


def desc_rounded(name: str, decimals: int = 6) -> Column:
    """Sort descending with nulls last, rounding so that floating-point noise does not break ties."""
    return F.round(name, decimals).desc()


def label_sort_order(name: str, labels: Sequence[str]) -> Column:
    """Sort a column by each value's position in ``labels``. Unlisted values sort last."""
    return F.nullif(
        F.array_position(F.lit(list(labels)), F.col(name)), F.lit(0)
    ).asc_nulls_last()


def top_n_combinations(
    inputs: Sequence[tuple[DataFrame, SortOrder]], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows, by ``order``, of the Cartesian product of ``inputs``.

    Each input has its own sort order, in which an earlier row must always produce an earlier combination.
    Only the first ``limit`` rows of each input can then be in the result, which avoids a full cross join.
    """
    names = [f"_side_{index}" for index in range(len(inputs))]
    top_dfs = [
        df.orderBy(*input_order).limit(limit).select(F.struct("*").alias(name))
        for name, (df, input_order) in zip(names, inputs, strict=True)
    ]
    combinations = union_all(top_dfs).agg(
        *[F.collect_list(name).alias(name) for name in names]
    )
    for name in names:
        combinations = combinations.select("*", F.inline(name)).drop(name)
    return combinations.orderBy(*order).limit(limit)
