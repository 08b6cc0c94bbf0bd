"""Now-playing and top-rated movies, enriched with genre names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.nested import or_no_items
from millrace.functions.parsing import parse_money
from millrace.operators.joins import map_array_via_lookup
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import drop_nulls, union_all
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import (
    day,
    each,
    identifier,
    number,
    parsed,
    record,
    text,
    map_field,
    whole,
)
from millrace.sources.lake import FILES_TABLE, MESSAGES_TABLE
from millrace.sources.messages import MESSAGE_ORDER, read_message_records

NOW_PLAYING = "Now Playing"
TOP_RATED = "Top Rated"

_SOURCE = record(
    source_id=whole("id"),
    source_name=text("name"),
    type=text("type"),
    region=text("region"),
)
_MOVIE_FIELDS = {
    "movie_id": lambda movie: F.coalesce(
        identifier("tmdb_id")(movie), identifier("movie_id")(movie)
    ),
    "title": text("title"),
    "release_date": day("release_date"),
    "genres": each("genre_ids", whole()),
    "box_office_value": parsed("box_office", parse_money),
    "imdb_rating": number("imdb_rating"),
    "awards": text("awards"),
    "streaming_sources": map_field(each("sources", _SOURCE), or_no_items),
}

# Source topic for each movie group.
TOPICS = {
    NOW_PLAYING: Feed("movies_now", "", _MOVIE_FIELDS),
    TOP_RATED: Feed("movies_top", "", _MOVIE_FIELDS),
}

GENRES = Feed(
    "genres", records="genres", fields={"genre_id": whole("id"), "genre": text("name")}
)


def _latest_movies_for_group(
    messages: DataFrame, files: DataFrame, group: str
) -> DataFrame:
    """Return the latest version of each movie in a group, preserving genre order and dropping unknown genre IDs."""
    records = drop_nulls(read_message_records(messages, TOPICS[group]), "movie_id")
    latest_movies = newest_per_key(records, ["movie_id"], MESSAGE_ORDER).select(
        *_MOVIE_FIELDS
    )
    genre_lookup = newest_per_key(read_records(files, GENRES), ["genre_id"], FILE_ORDER)
    enriched_movies = map_array_via_lookup(
        latest_movies, "genres", ["movie_id"], genre_lookup, "genre_id", "genre"
    )
    return enriched_movies.select(F.lit(group).alias("movie_group"), "*")


@dataset("movies_now", MESSAGES_TABLE, FILES_TABLE)
def now_playing(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per now-playing movie."""
    return _latest_movies_for_group(messages, files, NOW_PLAYING)


@dataset("movies_top", MESSAGES_TABLE, FILES_TABLE)
def top_rated(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per top-rated movie."""
    return _latest_movies_for_group(messages, files, TOP_RATED)


@dataset("movies", now_playing, top_rated)
def movies(*groups: DataFrame) -> DataFrame:
    """Union both movie groups; ``movie_group`` identifies each row's group."""
    return union_all(groups)
