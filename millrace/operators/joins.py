"""Non-equi joins rewritten as equi-joins.

Spark runs proximity, range and OR-condition joins as nested loop joins over all pairs. With an equi-join
key it partitions both sides instead, and adaptive query execution (AQE) splits skewed partitions. Apart
from shared join keys, the two sides of these joins must have distinct column names.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.operators.ranking import oldest_per_key
from millrace.operators.reshape import project
from millrace.storage import is_broadcastable, hint_build_side

# Bloom filter size in 64-bit words. Gives a false positive rate of about 7% for a lookup of ten million keys.
SIEVE_WORDS = 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` to a ``lookup`` that was just grouped or ranked by those keys.

    Spark would otherwise reuse the lookup's partitioning, which stops AQE from handling skew in ``rows``
    or seeing the lookup's reduced size. A redundant join key, derived from the others, prevents that reuse.
    """
    left, right = (
        df.withColumn("_implied", F.isnull(keys[0])) for df in (rows, lookup)
    )
    return left.join(right, [*keys, "_implied"], how).drop("_implied")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a stored ``lookup``, optimized for cases where few ``rows`` match.

    A small lookup is broadcast directly. Otherwise, a fixed-size Bloom filter is broadcast to pre-filter ``rows``
    before the shuffle.
    """
    if not is_broadcastable(lookup):
        key_hash = F.xxhash64(*keys)
        positions = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        ]
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.call_function("shiftleft", F.expr("1L"), p) for p in positions],
        )
        word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS)).alias("_word")
        bloom_filter = F.broadcast(
            lookup.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
        )
        might_contain = (bloom_filter["_word"] == word_index) & (
            bloom_filter["_bits"].bitwiseAND(mask) == mask
        )
        rows = rows.join(bloom_filter, might_contain, "left_semi")
    return rows.join(hint_build_side(lookup), list(keys))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality, so nulls match as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def array_contains_join(
    left: DataFrame, right: DataFrame, items: Column, key: ColumnOrName
) -> DataFrame:
    """Join each left row to the right rows whose ``key`` is in its ``items`` array, once per pair."""
    exploded = left.withColumn("_member", F.explode(F.array_distinct(items)))
    return exploded.join(right.withColumn("_member", as_column(key)), "_member").drop(
        "_member"
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[tuple[str, str]],
    tolerance: float,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join rows that differ by less than ``tolerance`` on each ``(left, right)`` axis.

    Each left row is assigned to one grid cell, and each right row is replicated to every cell within
    ``tolerance``, so each matching pair is produced exactly once.
    """

    def cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * tolerance))

    columns = [*left.columns, *right.columns]
    conditions = []
    for index, (left_axis, right_axis) in enumerate(axes):
        left_coord = F.col(left_axis)
        right_coord = F.col(right_axis)
        nearby_cells = F.sequence(
            cell_index(right_coord - tolerance), cell_index(right_coord + tolerance)
        )
        right = right.withColumn(f"_cell_{index}", F.explode(nearby_cells))
        conditions += [
            cell_index(left_coord) == F.col(f"_cell_{index}"),
            F.abs(left_coord - right_coord) < tolerance,
        ]
    return left.join(right, conditions, how).select(*columns)


def explode_date_window(
    rows: DataFrame, anchor: str, days: tuple[int, int], name: str
) -> DataFrame:
    """Explode each row into one row per date (``name``) from ``days[0]`` to ``days[1]`` days after ``anchor``."""
    start_date, end_date = (F.date_add(anchor, offset) for offset in days)
    return rows.withColumn(name, F.explode_outer(F.sequence(start_date, end_date)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    anchor: str,
    date: str,
    days: tuple[int, int],
) -> DataFrame:
    """Join on ``keys``, if any, where the right ``date`` is within ``days`` of ``anchor``.

    The date is part of the join key, so a key with a long history is spread over many tasks and no
    pairs outside the interval are generated.
    """
    return lookup_join(
        explode_date_window(left, anchor, days, date), right, [*keys, date]
    )


def either_key_join(
    left: DataFrame,
    right: DataFrame,
    alternatives: Sequence[tuple[str, str]],
    keys: Sequence[str] = (),
    totals: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on all ``keys`` and at least one ``(left, right)`` alternative, once per pair.

    Each side is exploded into one row per candidate join key, so a single join finds all pairs. Pairs are
    deduplicated by keeping only the first matching right key. With ``totals``, the right side is pre-aggregated
    by the join keys and ``by`` columns to limit fan-out on skewed keys. Each left row then gets partial
    aggregates that the caller must combine.
    """
    left_keys_by_right: dict[str, list[Column]] = {}
    for left_side, right_side in alternatives:
        left_keys_by_right.setdefault(right_side, []).append(F.col(left_side))
    right_keys = list(enumerate(left_keys_by_right))

    def tag_key(index: int, value: Column) -> Column:
        return F.struct(F.lit(index).alias("_turn"), value.alias("_key"))

    def explode_keys(rows: DataFrame, tagged_keys: list[Column]) -> DataFrame:
        return rows.select("*", F.inline(F.array_distinct(F.array(*tagged_keys))))

    left_side = explode_keys(
        left,
        [
            tag_key(i, value)
            for i, name in right_keys
            for value in left_keys_by_right[name]
        ],
    )
    right_side = explode_keys(
        right, [tag_key(i, F.col(name)) for i, name in right_keys]
    )
    earlier_keys = {
        f"_earlier_{name}": F.when(F.col("_turn") > i, F.col(name))
        for i, name in right_keys[:-1]
    }
    right_side = right_side.withColumns(earlier_keys)
    if totals:
        right_side = right_side.groupBy("_key", "_turn", *keys, *earlier_keys, *by).agg(
            *totals
        )
    # Force a sort-merge join: Spark estimates size before the explode and could broadcast a side that is far too large.
    pairs = left_side.join(right_side.hint("merge"), ["_key", "_turn", *keys])
    for _, name in right_keys[:-1]:
        pairs = pairs.filter(
            ~F.col(f"_earlier_{name}").isin(*left_keys_by_right[name]).eqNullSafe(True)
        )
    return pairs.drop("_key", "_turn", *earlier_keys)


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    days: tuple[int, int],
    row_id: Sequence[str],
) -> DataFrame:
    """Left join each row to the right row with equal ``keys`` and the nearest timestamp.

    ``time_cols`` names the left and right timestamp columns. Candidates must be within ``days`` calendar days
    of the left row's date, and ties go to the earlier one. ``row_id`` uniquely identifies a left row.
    """
    left_time, right_time = time_cols
    candidates = explode_date_window(left, left_time, days, "_day").join(
        right.withColumn("_day", F.to_date(right_time)), [*keys, "_day"], "left"
    )
    time_diff = F.abs(F.unix_micros(left_time) - F.unix_micros(right_time))
    return oldest_per_key(
        candidates, row_id, [time_diff.asc_nulls_last(), right_time]
    ).drop("_day")


def map_array_via_lookup(
    rows: DataFrame,
    items: str,
    row_id: Sequence[str],
    lookup: DataFrame,
    key: str,
    value: str,
) -> DataFrame:
    """Replace each element of the ``items`` array with its ``value`` from a lookup table with unique keys.

    Order and duplicates are preserved, and unmatched elements are dropped. ``row_id`` uniquely identifies
    a row, so each collected array is no larger than that row's original array.
    """
    other_cols = [name for name in rows.columns if name not in (*row_id, items)]
    exploded = rows.select("*", F.posexplode_outer(items).alias("_index", "_item"))
    # Attach the other columns only to each row's first element to reduce shuffle size.
    payload = F.when(F.coalesce("_index", F.lit(0)) == 0, F.struct(*other_cols)).alias(
        "_others"
    )
    matched_entry = F.when(F.col("_value").isNotNull(), F.struct("_index", "_value"))
    mapping = project(lookup, _item=key, _value=value)
    return (
        lookup_join(
            exploded.select(*row_id, "_index", "_item", payload),
            mapping,
            ["_item"],
            "left",
        )
        .groupBy(*row_id)
        .agg(
            F.sort_array(F.collect_list(matched_entry))["_value"].alias(items),
            F.first("_others", ignorenulls=True).alias("_others"),
        )
        .select(
            *[
                f"_others.{name}" if name in other_cols else name
                for name in rows.columns
            ]
        )
    )
