"""Typed JSON field extractors for declaring feed schemas.

A field specifies a value's path and expected type, as in ``number("main.temp")``. A missing or mistyped
value becomes null without affecting the rest of the record. ``from_json`` cannot guarantee this, since one
mismatched element nulls out a whole array, so fields are extracted from Spark's ``VARIANT`` instead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.nested import drop_map_keys
from millrace.functions.parsing import (
    timestamp_from_epoch,
    parse_compact_date,
    parse_instant,
    parse_number,
    parse_whole,
)


@dataclass(frozen=True, eq=False)
class Node:
    """A reference to a JSON path within a ``VARIANT`` column."""

    value: Column
    path: str = "$"

    def at(self, path: str) -> "Node":
        """Return the node at a relative path such as ``a.b[0].c``. An empty path refers to this node."""
        suffix = path if not path or path.startswith("[") else f".{path}"
        return Node(self.value, self.path + suffix)

    def get(self, data_type: str) -> Column:
        """Return the value cast to ``data_type``, or null if the cast fails."""
        return F.try_variant_get(self.value, self.path, data_type)

    def kind(self) -> Column:
        """Return the value's type name, such as ``STRING`` or ``BOOLEAN``."""
        return F.schema_of_variant(self.get("variant"))

    def is_object(self) -> Column:
        """Return whether the value is a JSON object."""
        return self.get("struct<>").isNotNull()

    def one_or_many(self) -> Column:
        """Return the value as an array. A single object is wrapped; any other non-array yields an empty array."""
        singleton_array = F.when(self.is_object(), F.array(self.get("variant")))
        return F.coalesce(self.get("array<variant>"), singleton_array, F.array())


Field = Callable[[Node], Column]


def read_fields(node: Node, fields: Mapping[str, Field]) -> list[Column]:
    """Return one aliased column per field."""
    return [field(node).alias(name) for name, field in fields.items()]


def raw(path: str = "") -> Field:
    """Extract any value as a string; null only if it is missing or JSON ``null``."""
    return lambda node: node.at(path).get("string")


def map_field(field: Field, transform: Callable[[Column], Column]) -> Field:
    """Return a field that applies ``transform`` to the value of ``field``."""
    return lambda node: transform(field(node))


def parsed(path: str, parser: Callable[[Column], Column]) -> Field:
    """Extract a value as a string and apply ``parser`` to it."""
    return map_field(raw(path), parser)


def text(path: str = "") -> Field:
    """Extract a JSON string unchanged."""
    # Any value can be cast to string, but only a string can be cast to binary.
    return lambda node: node.at(path).get("binary").cast("string")


def identifier(path: str = "") -> Field:
    """Extract a JSON string or number as a string."""

    def extract(node: Node) -> Column:
        is_plain_number = node.at(path).kind().rlike("^(BIGINT|DECIMAL)")
        return F.coalesce(text(path)(node), F.when(is_plain_number, raw(path)(node)))

    return extract


def flag(path: str = "") -> Field:
    """Extract a JSON boolean."""
    return lambda node: F.when(
        node.at(path).kind() == "BOOLEAN", node.at(path).get("boolean")
    )


def number(path: str = "", data_type: str = "double") -> Field:
    """Extract a JSON number or decimal string. Scientific notation is not accepted in strings."""

    def extract(node: Node) -> Column:
        node = node.at(path)
        scientific_value = F.when(node.kind() == "DOUBLE", node.get(data_type))
        return F.coalesce(parse_number(node.get("string"), data_type), scientific_value)

    return extract


def whole(path: str = "") -> Field:
    """Extract a 64-bit integer from a JSON number or string. Scientific notation is not accepted in strings."""

    def extract(node: Node) -> Column:
        node = node.at(path)
        decimal_value = node.get("string").try_cast("decimal(20)")
        scientific_value = F.when(
            (node.kind() == "DOUBLE") & (node.get("double") % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
        return F.coalesce(parse_whole(node.get("string")), scientific_value)

    return extract


def instant(path: str = "") -> Field:
    """Extract an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return parsed(path, parse_instant)


def day(path: str = "") -> Field:
    """Extract an ISO 8601 date, or the UTC date of an ISO 8601 timestamp."""
    return lambda node: instant(path)(node).cast("date")


def compact_date(path: str = "") -> Field:
    """Extract a date in ``yyyyMMdd`` format."""
    return parsed(path, parse_compact_date)


def epoch(path: str = "", per_second: int = 1) -> Field:
    """Extract a timestamp from Unix epoch seconds, or milliseconds with ``per_second=1000``."""
    return lambda node: timestamp_from_epoch(number(path)(node), per_second)


def json_text(path: str = "") -> Field:
    """Extract an object as a JSON string with sorted keys."""
    return lambda node: F.when(node.at(path).is_object(), raw(path)(node))


def record(**fields: Field) -> Field:
    """Combine fields into a struct."""
    return lambda node: F.struct(*read_fields(node, fields))


def each(path: str, element_field: Field) -> Field:
    """Extract a JSON array, applying ``element_field`` to each element."""
    return lambda node: F.transform(
        node.at(path).get("array<variant>"), lambda value: element_field(Node(value))
    )


def members(
    path: str = "", skip: Sequence[str] = (), value_type: str = "variant"
) -> Field:
    """Extract a JSON object as a map, excluding the keys in ``skip``."""

    def extract(node: Node) -> Column:
        entries = node.at(path).get(f"map<string,{value_type}>")
        return drop_map_keys(entries, skip) if skip else entries

    return extract


def map_of(path: str, value_field: Field, skip: Sequence[str] = ()) -> Field:
    """Extract a JSON object with dynamic keys as a map, applying ``value_field`` to each value."""
    return lambda node: F.transform_values(
        members(path, skip)(node), lambda _, value: value_field(Node(value))
    )


def unmapped_json(mapped_keys: str, **nested_mapped_keys: str) -> Field:
    """Serialize an object's unmapped fields to JSON (null if there are none), so no source data is lost.

    ``mapped_keys`` is a whitespace-separated list of keys to exclude. Each keyword argument does the same
    for the nested object of that name, whose remaining fields are added with a ``<name>_`` prefix.
    """

    def extract_prefixed_entries(
        node: Node, name: str, existing_entries: Column
    ) -> Column:
        unmapped_entries = members(name, nested_mapped_keys[name].split())(node)
        prefixed_entries = F.transform_keys(
            unmapped_entries, lambda key, _: F.concat(F.lit(f"{name}_"), key)
        )
        non_conflicting_entries = F.map_filter(
            prefixed_entries, lambda key, _: ~F.map_contains_key(existing_entries, key)
        )
        return F.coalesce(
            non_conflicting_entries, F.create_map().cast("map<string,variant>")
        )

    def extract(node: Node) -> Column:
        top_level_entries = members("", mapped_keys.split())(node)
        entries = F.map_concat(
            top_level_entries,
            *[
                extract_prefixed_entries(node, name, top_level_entries)
                for name in nested_mapped_keys
            ],
        )
        return F.nullif(F.to_json(entries), F.lit("{}"))

    return extract
