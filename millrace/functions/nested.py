"""Row-level array, map and struct operations that require no shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.functions.text import contains_any_ignore_case

Predicate = Callable[[Column], Column]


def or_no_items(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def null_if_no_items(items: ColumnOrName) -> Column:
    """Replace an empty array with null."""
    return F.when(F.array_size(items) > 0, as_column(items))


def find_first(items: ColumnOrName, predicate: Predicate) -> Column:
    """Return the first element matching ``predicate``, or null if none match."""
    return F.get(F.filter(items, predicate), 0)


def get_value_by_name(pairs: ColumnOrName, name: str, *, last: bool = True) -> Column:
    """Look up ``name`` in an array of ``(name, value)`` structs, using the last match if ``last``, else the first."""
    matches = F.filter(pairs, lambda pair: pair["name"] == name)
    return F.try_element_at(matches, F.lit(-1 if last else 1))["value"]


def filter_by_keywords(texts: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Keep the elements that contain any of the lowercase keywords, ignoring case and preserving order."""
    return F.filter(texts, lambda text: contains_any_ignore_case(text, keywords))


def drop_map_keys(entries: ColumnOrName, keys: Sequence[str]) -> Column:
    """Remove the given keys from a map."""
    return F.map_filter(entries, lambda key, _: ~key.isin(*keys))


def map_to_struct_array(entries: ColumnOrName, key_field: str) -> Column:
    """Convert a map of structs to an array of structs, adding each map key as the field ``key_field``."""
    structs = F.transform(
        F.map_entries(entries),
        lambda entry: entry["value"].withField(key_field, entry["key"]),
    )
    return or_no_items(structs)


def join_struct_arrays(
    left: ColumnOrName, right: ColumnOrName, join_key: str
) -> Column:
    """Inner join two struct arrays into ``(left, right)`` structs. Join keys must be unique and non-null."""

    def to_map(items: ColumnOrName) -> Column:
        return F.map_from_arrays(as_column(items)[join_key], items)

    zipped = F.map_zip_with(
        to_map(left),
        to_map(right),
        lambda _, a, b: F.struct(a.alias("left"), b.alias("right")),
    )
    return F.filter(
        F.map_values(zipped),
        lambda pair: pair["left"].isNotNull() & pair["right"].isNotNull(),
    )


def geo_point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Return a ``(lon, lat)`` struct, or null if either coordinate is null."""
    lon = as_column(longitude)
    lat = as_column(latitude)
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))
    )
