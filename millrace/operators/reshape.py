"""Reshape DataFrames without a shuffle."""

import hashlib
import operator
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from millrace.functions import ColumnOrName, as_column
from millrace.functions.nested import or_no_items


def compute_once(rows: DataFrame, name: str, expr: Column | None = None) -> DataFrame:
    """Evaluate an expensive column only once per row. Omit ``expr`` to use the existing column ``name``.

    Spark inlines a column's expression into every filter on it, unless the column is generator output.
    Exploding a single-element array therefore blocks inlining without changing the rows.
    """
    return rows.withColumn(name, F.explode(F.array(name if expr is None else expr)))


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given expensive columns, evaluating each once; see ``compute_once``."""
    if len(columns) == 1:
        return compute_once(rows, *columns).dropna(subset=list(columns))
    packed = compute_once(rows, "_required", F.struct(*columns))
    unpacked = packed.withColumns(
        {name: F.col(f"_required.{name}") for name in columns}
    )
    return unpacked.drop("_required").dropna(subset=list(columns))


def project(rows: DataFrame, *kept: ColumnOrName, **aliased: ColumnOrName) -> DataFrame:
    """Select the ``kept`` columns, followed by the ``aliased`` columns named after their keywords."""
    return rows.select(
        *kept, *[as_column(value).alias(name) for name, value in aliased.items()]
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns and failed casts become null."""
    existing_cols = set(rows.columns)
    values = {
        col.name: F.col(col.name) if col.name in existing_cols else F.lit(None)
        for col in schema
    }
    return rows.select(
        *[values[col.name].try_cast(col.dataType).alias(col.name) for col in schema]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def flatten_structs(rows: DataFrame, *struct_cols: str) -> DataFrame:
    """Flatten struct columns into top-level columns and lowercase all names, so ``a.B`` becomes ``b``."""
    flattened = rows.select(
        *[f"{name}.*" if name in struct_cols else name for name in rows.columns]
    )
    names = [name.lower() for name in flattened.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Lifting {', '.join(struct_cols)} would repeat the columns {', '.join(duplicates)}."
        )
    return flattened.toDF(*names)


def explode_with_index(rows: DataFrame, array_col: str, index_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per element under the same name, with its 0-based position in ``index_col``."""
    # Spark infers a filter before a non-outer explode, which would evaluate the array a second time.
    other_cols = [name for name in rows.columns if name != array_col]
    return rows.select(
        *other_cols, F.posexplode_outer(array_col).alias(index_col, array_col)
    ).dropna(subset=index_col)


def zip_lists(
    rows: DataFrame, kept: Sequence[str], lists: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Zip parallel arrays into one row per element of the first array, with a 0-based ``record_index``.

    Null or shorter arrays are padded with nulls.
    """
    first_array, *_ = lists
    arrays_df = project(
        rows, *kept, **{name: or_no_items(items) for name, items in lists.items()}
    )
    entries = F.posexplode_outer(F.arrays_zip(*lists)).alias("record_index", "_entry")
    zipped = arrays_df.withColumn("_length", F.size(first_array)).select(
        *kept, "_length", entries
    )
    return zipped.filter(F.col("record_index") < F.col("_length")).select(
        *kept, "record_index", "_entry.*"
    )


def unpivot_arrays(
    rows: DataFrame, kept: Sequence[str], label: str, lists: Mapping[str, Column]
) -> DataFrame:
    """Unpivot struct arrays that share a schema into one row per element, with the array's name in ``label``."""
    tagged = [
        F.struct(F.lit(name).alias(label), items.alias("_items"))
        for name, items in lists.items()
    ]
    return rows.select(*kept, F.inline(F.array(*tagged))).select(
        *kept, label, F.inline("_items")
    )


def _key_to_column_name(key: str, used_names: set[str]) -> str:
    """Convert a key to a lowercase column name. Invalid or conflicting names are sanitized and get a hash suffix."""
    name = key.lower()
    sanitized = re.sub("[^a-z0-9_]", "_", name)
    if sanitized == name and name[:1].isalpha() and name not in used_names:
        return name
    return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"


def map_keys_to_columns(
    rows: DataFrame, entries: str, reserved: Sequence[str] = ()
) -> DataFrame:
    """Expand the map column ``entries`` into one column per key, each named independently of the other keys.

    Triggers one Spark job to discover the keys. Keys that differ only in case share a column; if a row has
    conflicting values for them, the unused entries remain in the map.
    """
    used_names = {name.lower() for name in (*rows.columns, *reserved)}
    key_variants = defaultdict(list)
    for (key,) in sorted(
        rows.select(F.explode(F.map_keys(entries))).distinct().collect()
    ):
        key_variants[_key_to_column_name(key, used_names)].append(key)
    columns = {
        name: F.coalesce(*[F.col(entries)[key] for key in keys])
        for name, keys in key_variants.items()
    }

    def is_shadowed(key: Column, value: Column) -> Column:
        conflicts = [
            key.isin(keys) & (value != columns[name])
            for name, keys in key_variants.items()
            if len(keys) > 1
        ]
        return reduce(operator.or_, conflicts, F.lit(False))

    return rows.withColumns({**columns, entries: F.map_filter(entries, is_shadowed)})


def _nested_columns(schema: StructType) -> list[StructField]:
    return [
        col
        for col in schema
        if isinstance(col.dataType, ArrayType | MapType | StructType)
    ]


def nested_to_json(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings, for formats without nested types."""
    return rows.withColumns(
        {col.name: F.to_json(col.name) for col in _nested_columns(rows.schema)}
    )


def nested_from_json(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON columns that have nested types in ``schema``. Inverse of ``nested_to_json``."""
    nested_cols = _nested_columns(schema)
    return rows.withColumns(
        {col.name: F.from_json(col.name, col.dataType) for col in nested_cols}
    )
