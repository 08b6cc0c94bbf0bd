"""Definitions of the three book tables: source topics, keys and columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import Dataset
from millrace.functions.nested import find_first, null_if_no_items
from millrace.functions.text import first_non_empty, is_filled
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once
from millrace.sources.documents import Feed
from millrace.sources.fields import (
    Field,
    Node,
    day,
    each,
    flag,
    json_text,
    number,
    record,
    text,
    map_field,
    unmapped_json,
    whole,
)
from millrace.sources.lake import MESSAGES_TABLE
from millrace.sources.messages import MESSAGE_ORDER, read_message_records

ISBN_LENGTH = 13


@dataclass(frozen=True)
class BookTable:
    """Spec for a table that keeps the latest item per key. ``details`` are stored but excluded from ``columns``."""

    topic: Feed
    keys: tuple[str, ...]
    details: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The warehouse table name."""
        return f"book_{self.topic.name}"

    @property
    def columns(self) -> list[str]:
        """The key columns followed by the remaining fields, excluding ``details``."""
        return [
            *self.keys,
            *[
                name
                for name in self.topic.fields
                if name not in (*self.keys, *self.details)
            ],
        ]


def _normalize_isbn(isbn: Column) -> Column:
    return first_non_empty(F.trim(F.translate(isbn, "-", "")))


def _queried_isbn(item: Node) -> Column:
    isbn = F.trim(text("_queried_isbn")(item))
    return F.when(F.length(isbn) == ISBN_LENGTH, isbn)


def _first_non_empty_text(*paths: str) -> Field:
    return lambda item: first_non_empty(*[text(path)(item) for path in paths])


def _volume_isbn(item: Node) -> Column:
    identifiers = each(
        "volumeInfo.industryIdentifiers",
        record(type=text("type"), isbn=text("identifier")),
    )(item)
    catalogue_isbn = find_first(identifiers, lambda entry: entry["type"] == "ISBN_13")[
        "isbn"
    ]
    return F.coalesce(_queried_isbn(item), _normalize_isbn(catalogue_isbn))


def _edition_isbn(item: Node) -> Column:
    catalogue_isbn = find_first(each("identifiers.isbn_13", text())(item), is_filled)
    return F.coalesce(_normalize_isbn(catalogue_isbn), _queried_isbn(item))


def _texts(path: str) -> Field:
    return map_field(each(path, text()), null_if_no_items)


def _name_list_field(path: str) -> Field:
    return map_field(
        each(path, text("name")),
        lambda names: null_if_no_items(F.filter(names, is_filled)),
    )


BESTSELLERS = BookTable(
    Feed(
        "bestsellers",
        records="[0].results.books",
        fields={
            "isbn13": map_field(
                _first_non_empty_text("primary_isbn13", "isbn13", "isbns[0].isbn13"),
                _normalize_isbn,
            ),
            "bestseller_date": day("_bestseller_date"),
            "list_name": lambda book: F.coalesce(
                first_non_empty(text("_list_name_from_api")(book)),
                text("_list_name_encoded")(book),
            ),
            "rank": whole("rank"),
            "weeks_on_list": whole("weeks_on_list"),
            "title": text("title"),
            "author": text("author"),
            "publisher": text("publisher"),
        },
    ),
    keys=("isbn13", "bestseller_date", "list_name", "rank", "ingest_date"),
)

VOLUMES = BookTable(
    Feed(
        "volumes",
        records="",
        fields={
            "isbn13": _volume_isbn,
            "title": text("volumeInfo.title"),
            "authors": _texts("volumeInfo.authors"),
            "published_date": text("volumeInfo.publishedDate"),
            "page_count": whole("volumeInfo.pageCount"),
            "categories": _texts("volumeInfo.categories"),
            "average_rating": number("volumeInfo.averageRating"),
            "ratings_count": whole("volumeInfo.ratingsCount"),
            "list_price": number("saleInfo.listPrice.amount"),
            "buy_link": text("saleInfo.buyLink"),
            "epub_available": flag("accessInfo.epub.isAvailable"),
            "additional_metadata": unmapped_json(
                "id _queried_isbn volumeInfo saleInfo accessInfo",
                volumeInfo="""title authors publishedDate description pageCount categories averageRating
                    ratingsCount industryIdentifiers""",
            ),
            "description": text("volumeInfo.description"),
            "sale_info": json_text("saleInfo"),
            "access_info": json_text("accessInfo"),
        },
    ),
    keys=("isbn13", "ingest_date"),
    details=("description", "sale_info", "access_info"),
)

EDITIONS = BookTable(
    Feed(
        "editions",
        records="",
        fields={
            "isbn13": _edition_isbn,
            "title": text("title"),
            "authors": _name_list_field("authors"),
            "publishers": _name_list_field("publishers"),
            "subjects": _name_list_field("subjects"),
            "publish_date": text("publish_date"),
            "number_of_pages": whole("number_of_pages"),
            "cover_url": _first_non_empty_text(
                "cover.large", "cover.medium", "cover.small"
            ),
            "additional_metadata": unmapped_json(
                "_queried_isbn title authors publishers subjects publish_date number_of_pages cover"
            ),
        },
    ),
    keys=("isbn13", "ingest_date"),
    details=("additional_metadata",),
)

_LISTED_ISBNS = Feed(
    BESTSELLERS.topic.name,
    BESTSELLERS.topic.records,
    fields={
        "isbn": map_field(
            _first_non_empty_text("primary_isbn13", "primary_isbn10"), F.trim
        )
    },
)


def items(
    messages: DataFrame, table: BookTable, *, keep_empty: bool = False
) -> DataFrame:
    """Parse all items from the table's topic, deriving ``ingest_date`` from the message's publish time.

    Items that should be skipped have a null ``isbn13``.
    """
    records = read_message_records(messages, table.topic, keep_empty=keep_empty)
    return compute_once(records, "isbn13").withColumn(
        "ingest_date", F.to_date("publish_time")
    )


def prepare_for_upsert(table_items: DataFrame, table: BookTable) -> DataFrame:
    """Drop items without an ISBN and select the table's columns plus the version columns used for ordering."""
    return table_items.dropna(subset="isbn13").select(
        *table.columns, *table.details, *MESSAGE_ORDER
    )


def _build_upsert_dataset(table: BookTable, summary: str) -> Dataset:
    def get_latest_items(messages: DataFrame) -> DataFrame:
        return newest_per_key(
            prepare_for_upsert(items(messages, table), table), table.keys, MESSAGE_ORDER
        )

    return Dataset(
        table.name,
        get_latest_items,
        [MESSAGES_TABLE],
        summary,
        "ingest_date",
        cluster_by=("isbn13",),
    )


bestsellers = _build_upsert_dataset(
    BESTSELLERS, "One row per book, list, date, rank and day of ingest."
)
volumes = _build_upsert_dataset(
    VOLUMES, "The retail catalogue, with one row per book and day of ingest."
)
editions = _build_upsert_dataset(
    EDITIONS, "The library catalogue, with one row per book and day of ingest."
)


def extract_bestseller_isbns(messages: DataFrame) -> DataFrame:
    """Return the distinct bestseller ISBNs, trimmed but not normalized, for catalogue lookups."""
    isbns = compute_once(read_message_records(messages, _LISTED_ISBNS), "isbn")
    return isbns.filter(is_filled("isbn")).select("isbn").distinct()
