"""Parse a column of JSON documents into typed records, with one scan and one parse for any number of feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.functions.labels import first_match
from millrace.operators.reshape import compute_once, explode_with_index, project
from millrace.sources.fields import Field, Node

# Sort key that orders records from landed files, oldest first.
FILE_ORDER = ("landed_at", "file_id", "record_index")

_PARSED_COLUMN = "_parsed"
_RECORD_COLUMN = "_record"
_END_SENTINEL = "millrace: end of document"

# Strict JSON, without Spark's default limits on string length, number length and nesting depth.
_UNLIMITED_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Values are built recursively, so deeper nesting could overflow an executor's stack.
MAX_NESTING_DEPTH = 3000


@dataclass(frozen=True, eq=False)
class Feed:
    """The declared schema of a document type.

    ``records`` is the path to the record array: empty for a top-level array, None if the document is a
    single record, or a function that extracts the array from the document. ``fields`` are read from each
    record. ``header`` fields are read from the document root and repeated on every record.
    """

    name: str
    records: str | Field | None
    fields: Mapping[str, Field]
    header: Mapping[str, Field] = field(default_factory=dict)


def _wrap_with_sentinel(json_col: ColumnOrName) -> Column:
    # Spark ignores trailing content after the first JSON value. Once wrapped in an array, the input is a
    # single complete value if and only if the sentinel is parsed as the second element.
    return F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))


def _is_complete(parsed_col: Column) -> Column:
    return Node(parsed_col, "$[1]").get("string").eqNullSafe(_END_SENTINEL)


def _is_well_formed(json_col: ColumnOrName) -> Column:
    """Check JSON syntax at any size or depth. Only a single value parses both in an array and as an object value."""
    wrapped_json = F.concat(
        F.lit('{"a":['),
        json_col,
        F.lit('],"b":'),
        json_col,
        F.lit(f',"{_END_SENTINEL}":true}}'),
    )
    return F.from_json(
        wrapped_json, f"`{_END_SENTINEL}` boolean", _UNLIMITED_PARSER_OPTIONS
    )[_END_SENTINEL].eqNullSafe(True)


def _parse_body(df: DataFrame) -> Column:
    """Parse the sentinel-wrapped ``body``, with relaxed limits as a fallback if the default parser rejects valid JSON."""
    wrapped_json = F.concat(F.lit('{"value":'), _wrap_with_sentinel("body"), F.lit("}"))
    fallback_value = F.from_json(
        wrapped_json,
        "value variant",
        _UNLIMITED_PARSER_OPTIONS | {"maxNestingDepth": str(MAX_NESTING_DEPTH)},
    )["value"]
    row_metadata = F.to_json(F.struct(*[name for name in df.columns if name != "body"]))
    limit_error = F.raise_error(
        F.concat(
            F.lit("A valid JSON document is too large or too deep for Spark: "),
            row_metadata,
        )
    )
    return F.coalesce(
        F.try_parse_json(_wrap_with_sentinel("body")),
        F.when(_is_well_formed("body"), F.coalesce(fallback_value, limit_error)),
    )


def is_json(json_col: ColumnOrName) -> Column:
    """Return whether the string is exactly one complete JSON value, regardless of size or depth."""
    return _is_complete(
        F.try_parse_json(_wrap_with_sentinel(json_col))
    ) | _is_well_formed(json_col)


def parse_documents(df: DataFrame) -> tuple[DataFrame, Node, Column]:
    """Parse the ``body`` of each row once.

    Returns the DataFrame, the document root node, and a column flagging valid JSON. The root is only
    meaningful for valid documents. Valid JSON is never flagged as unreadable: if it exceeds the ``VARIANT``
    size limit or ``MAX_NESTING_DEPTH``, the job fails with an error identifying the row.
    """
    parsed_col = F.col(_PARSED_COLUMN)
    return (
        compute_once(df, _PARSED_COLUMN, _parse_body(df)),
        Node(parsed_col, "$[0]"),
        _is_complete(parsed_col),
    )


def filter_by_feeds(
    documents_df: DataFrame, *feeds: Feed, route_by: str = "feed"
) -> DataFrame:
    """Return the documents whose ``route_by`` column matches the name of one of ``feeds``."""
    return documents_df.filter(F.col(route_by).isin([feed.name for feed in feeds]))


def read_records(
    documents_df: DataFrame,
    *feeds: Feed,
    route_by: str = "feed",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``body`` into one row per record, for documents whose ``route_by`` column matches one of ``feeds``.

    Each row has the document's other columns, a zero-based ``record_index`` and the declared fields. Feeds
    that declare the same field name share a column, which is null for other feeds. Malformed documents,
    documents with an unexpected structure and non-object array elements are skipped.

    With ``keep_empty`` nothing is dropped, so skipped input can be counted: a document with no elements
    yields one row with a null ``record_index``, and ``readable`` and ``is_record`` columns are added.
    """
    passthrough_cols = [name for name in documents_df.columns if name != "body"]
    reader = _build_reader(feeds, route_by)
    parsed_df = compute_once(
        filter_by_feeds(documents_df, *feeds, route_by=route_by),
        _PARSED_COLUMN,
        _parse_body(documents_df),
    )
    # Extract document-level values before exploding to avoid copying the whole document to each record.
    extracted_df = project(
        parsed_df,
        *passthrough_cols,
        readable=reader.readable,
        **reader.header,
        **{_RECORD_COLUMN: reader.elements},
    )
    explode_expr = F.posexplode_outer(_RECORD_COLUMN).alias(
        "record_index", _RECORD_COLUMN
    )
    records_df = extracted_df.select(
        *passthrough_cols, "readable", *reader.header, explode_expr
    )
    if keep_empty:
        passthrough_cols += ["readable", reader.is_record.alias("is_record")]
    else:
        records_df = records_df.filter(reader.is_record)
    return records_df.select(
        *passthrough_cols, "record_index", *reader.header, *reader.fields
    )


def read_fields_only(documents_df: DataFrame, feed: Feed) -> DataFrame:
    """Read a feed's records, selecting only the declared columns."""
    return read_records(documents_df, feed).select(*feed.header, *feed.fields)


def explode_inner_records(records_df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs, flatten their fields and add a zero-based ``inner_index``."""
    return (
        explode_with_index(records_df, array_col, "inner_index")
        .select("*", f"{array_col}.*")
        .drop(array_col)
    )


def is_first_document_row() -> Column:
    """Return true for exactly one row per document in the output of ``read_records`` with ``keep_empty``."""
    return F.coalesce("record_index", F.lit(0)) == 0


def compute_ingestion_counts(
    records_df: DataFrame,
    group_by: str | list[str],
    is_valid: ColumnOrName = "is_record",
) -> DataFrame:
    """Count read and skipped documents and items in the output of ``read_records`` with ``keep_empty``."""
    is_item = F.col("record_index").isNotNull()
    return records_df.groupBy(group_by).agg(
        F.count_if(is_first_document_row()).alias("documents"),
        F.count_if(~F.col("readable")).alias("unreadable_documents"),
        F.count_if(F.col("readable") & ~is_item).alias("documents_without_items"),
        F.count_if(is_item).alias("items"),
        F.count_if(is_item & ~as_column(is_valid)).alias("skipped_items"),
    )


class _FeedReader(NamedTuple):
    """Column expressions for reading a set of feeds."""

    readable: Column
    header: dict[str, Column]
    elements: Column
    is_record: Column
    fields: list[Column]


@cache
def _build_reader(feeds: tuple[Feed, ...], route_by: str) -> _FeedReader:
    root = Node(F.col(_PARSED_COLUMN), "$[0]")
    record = Node(F.col(_RECORD_COLUMN))

    def dispatch_by_feed(exprs_by_feed: Mapping[str, Column]) -> Column:
        if len(feeds) == 1:
            return exprs_by_feed[feeds[0].name]
        return first_match(
            (F.col(route_by) == name, expr) for name, expr in exprs_by_feed.items()
        )

    def build_columns(
        node: Node, fields_by_feed: Mapping[str, Mapping[str, Field]]
    ) -> dict[str, Column]:
        field_names = dict.fromkeys(
            name for fields in fields_by_feed.values() for name in fields
        )
        return {
            name: dispatch_by_feed(
                {
                    feed: fields[name](node)
                    for feed, fields in fields_by_feed.items()
                    if name in fields
                }
            )
            for name in field_names
        }

    def extract_record_array(records_spec: str | Field | None) -> Column:
        if records_spec is None:
            return F.array(root.get("variant"))
        return (
            root.at(records_spec).get("array<variant>")
            if isinstance(records_spec, str)
            else records_spec(root)
        )

    is_valid_json = _is_complete(root.value)
    field_exprs = build_columns(record, {feed.name: feed.fields for feed in feeds})
    return _FeedReader(
        readable=is_valid_json,
        header=build_columns(root, {feed.name: feed.header for feed in feeds}),
        elements=F.when(
            is_valid_json,
            dispatch_by_feed(
                {feed.name: extract_record_array(feed.records) for feed in feeds}
            ),
        ),
        is_record=record.is_object(),
        fields=[expr.alias(name) for name, expr in field_exprs.items()],
    )
