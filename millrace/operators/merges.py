"""SQL ``MERGE`` semantics implemented with joins, for tables without row-level updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import newest_per_key, oldest_per_key


def null_key_discriminator(keys: Sequence[str], row_id: Column) -> Column:
    """Return an extra key that keeps null-keyed rows distinct: ``row_id`` if any of ``keys`` is null, else null."""
    return F.when(
        F.array_contains(F.array(*[F.isnull(key) for key in keys]), True), row_id
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the oldest row. Keys containing a null never match, so those rows are all kept.

    ``order`` must sort from oldest to newest and uniquely identify a row.
    """
    return oldest_per_key(
        df, [*keys, null_key_discriminator(keys, F.struct(*order))], order
    )


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-only merge adds: ``deduplicate_keep_first`` for keys missing from ``target``.

    Rows with a null in their key are identified by their ``order`` columns, which keeps the merge idempotent.
    """
    merge_key = F.struct(
        *keys, null_key_discriminator(keys, F.struct(*order)).alias("_own")
    ).alias("_identity")
    deduplicated = deduplicate_keep_first(source, keys, order).select("*", merge_key)
    return deduplicated.join(target.select(merge_key), "_identity", "left_anti").drop(
        "_identity"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    keep_oldest: bool = False,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target`` with matched rows updated from ``source`` and unmatched source rows inserted.

    Both must have the same columns, and key matching is null-safe. The ``order`` columns version a row: the
    latest version of each key is kept (or the oldest, with ``keep_oldest``), whichever side it comes from, so
    merge order does not matter. Without ``order``, the source takes precedence and must have unique keys.

    Updates set only ``update_columns`` and inserts only ``insert_columns``; both default to all columns.
    Key and version columns are always set.
    """
    unknown_cols = {*(update_columns or ()), *(insert_columns or ())} - set(
        target.columns
    )
    if unknown_cols:
        raise ValueError(
            f"The target has no columns {', '.join(sorted(unknown_cols))}."
        )

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("_key"), F.struct(*target.columns).alias(name)
        )

    old, new = F.col("_old"), F.col("_new")
    if order:
        changes = pack_rows(
            (oldest_per_key if keep_oldest else newest_per_key)(source, keys, order),
            "_new",
        )
        old_version, new_version = (
            F.struct(*[row[name].alias(name) for name in order]) for row in (old, new)
        )
        can_update = (
            new_version <= old_version if keep_oldest else new_version >= old_version
        )
    else:
        changes = _assert_unique_keys(pack_rows(source, "_new"))
        can_update = F.lit(True)

    def merge_column(name: str) -> Column:
        def should_set(columns: Sequence[str] | None) -> bool:
            return columns is None or name in (*columns, *keys, *order)

        insert_value = new[name] if should_set(insert_columns) else None
        update_value = new[name] if should_set(update_columns) else old[name]
        return (
            F.when(old.isNull(), insert_value)
            .when(F.col("_wins"), update_value)
            .otherwise(old[name])
            .alias(name)
        )

    joined = (
        pack_rows(target, "_old")
        .join(changes, "_key", "full")
        .withColumn("_wins", new.isNotNull() & can_update)
    )
    return joined.select(*map(merge_column, target.columns))


def _assert_unique_keys(changes: DataFrame) -> DataFrame:
    """Return the same rows, with a runtime check that fails the job on duplicate keys."""
    error_message = F.concat(
        F.lit("The source of a merge repeats the key "), F.to_json("_key")
    )
    unique_row = F.when(F.count("*") == 1, F.first("_new")).otherwise(
        F.raise_error(error_message)
    )
    return changes.groupBy("_key").agg(unique_row.alias("_new"))
