"""Distributed lag, row number, rank and ntile for windows that are too large for one task.

An unpartitioned window, or one over a skewed key, sorts all its rows in a single task. These operators
instead range-partition the rows into similar sizes using sampled boundaries, and process the ranges
in parallel. Sampling affects only the boundaries, never the result.

Sorting is ascending with nulls first. The input is scanned more than once and must be deterministic,
so pass a stored or materialized table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.functions import as_column
from millrace.operators.ranking import SortOrder
from millrace.operators.reshape import project
from millrace.operators.summaries import with_group_aggregates

# Ranges are hash-partitioned across tasks; using several per task balances the load.
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 20

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _sort_key(order: SortOrder) -> Column:
    return F.struct(
        *[as_column(col).alias(f"part_{index}") for index, col in enumerate(order)]
    )


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries: the inclusive upper bound of every range but the last, as JSON strings sorted by ``key``.

    The number of boundaries depends on the shuffle partition count, not on the row count.
    """

    rows: list[str]
    schema: StructType

    @classmethod
    def draw(cls, df: DataFrame, key: Column, **extra_cols: Column) -> "_Cuts":
        """Sample evenly spaced boundary rows, keeping their ``key`` and ``extra_cols``."""
        num_ranges = RANGES_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(df.count(), 1))
        candidates = project(df.sample(fraction, seed=0), key=key, **extra_cols)
        sample = F.sort_array(F.collect_list(F.struct("*")))
        bounds = F.filter(sample, lambda _, index: index % SAMPLES_PER_RANGE == 0)
        bounds_json = F.transform(
            bounds, lambda bound: F.to_json(bound, _MICROSECOND_TIMESTAMP_OPTIONS)
        )
        return cls(candidates.agg(bounds_json).collect()[0][0], candidates.schema)

    def at(self, index: Column, subset: slice = slice(None)) -> Column:
        """Return the boundary at ``index`` within ``subset``, or null if the index is out of range."""
        bounds_json = F.lit(f"[{','.join(self.rows[subset])}]")
        return F.get(
            F.from_json(
                bounds_json, ArrayType(self.schema), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            index,
        )


def _with_range_id(df: DataFrame, key: Column, bounds: _Cuts) -> DataFrame:
    """Add ``_range``, the number of boundaries strictly less than ``key``.

    Uses an unrolled binary search, one bit per step. Spark generates code for these steps but would interpret a loop.
    """
    range_id = F.col("_range")
    # Boundary fields are all nullable. Cast the key to match up front, or Spark would cast it at every step.
    df = df.withColumns(
        {
            "_key": key.cast(bounds.schema["key"].dataType.simpleString()),
            "_range": F.lit(0),
        }
    )
    for bit in reversed(range(len(bounds.rows).bit_length())):
        midpoint = bounds.at(range_id, slice(2**bit - 1, None, 2 ** (bit + 1)))
        df = df.withColumn(
            "_range",
            2 * range_id + F.when(midpoint["key"] < F.col("_key"), 1).otherwise(0),
        )
    return df.drop("_key")


def with_lag(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, by ``order`` within each ``by`` group.

    Rows that tie in ``order`` must have the same value. The first row of a range takes its lag from the
    preceding boundary, whose value is known from the sample, so only one shuffle is needed.
    """
    key = _sort_key([*by, *order])
    group_key = _sort_key(by) if by else F.lit(0)
    payload = F.struct(group_key.alias("group"), F.col(value_col).alias("value"))
    bounds = _Cuts.draw(df, key, row=payload)
    local_lag = F.lag(payload).over(Window.partitionBy("_range").orderBy(*by, *order))
    previous = F.coalesce(local_lag, bounds.at(F.col("_range") - 1)["row"])
    return (
        _with_range_id(df, key, bounds)
        .withColumn("_before", previous)
        .withColumn(
            output_col,
            F.when(F.col("_before.group") == group_key, F.col("_before.value")),
        )
        .drop("_range", "_before")
    )


def with_row_number(
    df: DataFrame, output_col: str, order: SortOrder, *, with_ties: bool = False
) -> DataFrame:
    """Add ``output_col`` with a global, 0-based row number by ``order``.

    With ``with_ties``, tied rows (which always fall in the same range) all get the number of the first.
    """
    key = _sort_key(order)
    bounds = _Cuts.draw(df, key)
    bucketed = _with_range_id(df, key, bounds)
    range_sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(bounds.rows))), initial=0
        )
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_range")
    local_rank = (F.rank() if with_ties else F.row_number()).over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return bucketed.withColumn(output_col, offset + local_rank - 1).drop("_range")


def with_rank(
    df: DataFrame, output_col: str, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with each row's 1-based rank within its group, like SQL's ``RANK``."""
    numbered = with_row_number(df, "_number", [*by, *order], with_ties=True)
    grouped = with_group_aggregates(numbered, by, _first=F.min("_number"))
    return grouped.select(
        *df.columns, (F.col("_number") - F.col("_first") + 1).alias(output_col)
    )


def with_ntile(
    df: DataFrame, output_col: str, num_tiles: int, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with each row's 1-based tile within its group, larger tiles first, like SQL's ``NTILE``."""
    numbered = with_row_number(df, "_number", [*by, *order])
    grouped = with_group_aggregates(
        numbered, by, _first=F.min("_number"), _size=F.count("*")
    )
    position = F.col("_number") - F.col("_first")
    base_size = F.floor(F.col("_size") / num_tiles)
    num_large_tiles = F.col("_size") % num_tiles
    in_large_tile = position < num_large_tiles * (base_size + 1)
    tile = F.when(in_large_tile, position / (base_size + 1)).otherwise(
        (position - num_large_tiles) / base_size
    )
    return grouped.select(*df.columns, (F.floor(tile) + 1).alias(output_col))


def assign_round_robin(
    df: DataFrame, index_col: str, assignees: DataFrame, order: SortOrder
) -> DataFrame:
    """Join the row whose ``index_col`` is *i* to row *i mod n* of the *n* ``assignees``, sorted by ``order``.

    If ``assignees`` is empty, its columns are null in the result.
    """
    assignee_index = F.try_mod(F.col(index_col), F.lit(assignees.count()))
    numbered = with_row_number(assignees, "_turn", order)
    return (
        df.withColumn("_turn", assignee_index)
        .join(numbered, "_turn", "left")
        .drop("_turn")
    )
