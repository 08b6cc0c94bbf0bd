"""Book, artwork and music datasets normalized to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.parsing import parse_whole
from millrace.operators.reshape import compute_once, union_all
from millrace.sources.documents import Feed, read_fields_only
from millrace.sources.fields import identifier, parsed, text, whole
from millrace.sources.lake import FILES_TABLE

FIRST_YEAR = 1950

BOOK, ARTWORK, MUSIC = "book", "artwork", "music"
KINDS = (BOOK, ARTWORK, MUSIC)


def _parse_year_prefix(date_text: Column) -> Column:
    return parse_whole(F.regexp_extract(date_text, r"\A\d{4}", 0))


# The ``first_year`` filter applies to ``finished``, which differs from ``year`` only for artworks.
LIBRARY_WORKS = Feed(
    "library_works",
    records="docs",
    fields={
        "work_id": text("key"),
        "title": text("title"),
        "creator": text("author_name[0]"),
        "year": whole("first_publish_year"),
        "finished": whole("first_publish_year"),
    },
)

ARTWORKS = Feed(
    "artworks",
    records="",
    fields={
        "work_id": identifier("objectID"),
        "title": text("title"),
        "creator": text("artistDisplayName"),
        "year": whole("objectDate"),
        "finished": whole("objectEndDate"),
        "medium": text("medium"),
    },
)

RECORDINGS = Feed(
    "recordings",
    records="tracks.items",
    fields={
        "work_id": identifier("id"),
        "title": text("name"),
        "creator": text("artists[0].name"),
        "year": parsed("album.release_date", _parse_year_prefix),
        "finished": parsed("album.release_date", _parse_year_prefix),
    },
)


def _parse_recent_works(
    files: DataFrame, feed: Feed, kind: str, first_year: int
) -> DataFrame:
    recent = compute_once(read_fields_only(files, feed), "finished").filter(
        F.col("finished") >= first_year
    )
    return (
        compute_once(recent, "year")
        .select(F.lit(kind).alias("kind"), "*")
        .drop("finished")
    )


@dataset("culture_books", FILES_TABLE, cluster_by=("year",))
def books(files: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return books first published in ``first_year`` or later, including duplicates."""
    return _parse_recent_works(files, LIBRARY_WORKS, BOOK, first_year)


@dataset("culture_artworks", FILES_TABLE, cluster_by=("year",))
def artworks(files: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return artworks completed in ``first_year`` or later, including duplicates."""
    return _parse_recent_works(files, ARTWORKS, ARTWORK, first_year)


@dataset("culture_music", FILES_TABLE, cluster_by=("year",))
def music(files: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return recordings released in ``first_year`` or later, including duplicates."""
    return _parse_recent_works(files, RECORDINGS, MUSIC, first_year)


@dataset("culture_works", books, artworks, music)
def works(*kinds: DataFrame) -> DataFrame:
    """Union books, artworks and music, with ``kind`` as the discriminator column."""
    return union_all(kinds)
