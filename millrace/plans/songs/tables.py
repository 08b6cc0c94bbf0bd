"""Streamed plays with mood labels, and chart tracks enriched with lyrics and city weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.labels import map_code_to_label, classify_by_keywords
from millrace.functions.text import is_filled, leading_lines
from millrace.operators.joins import lookup_join
from millrace.operators.merges import null_key_discriminator
from millrace.operators.ranking import newest_per_key, oldest_per_key
from millrace.operators.reshape import drop_nulls, project
from millrace.operators.sequences import assign_round_robin, with_row_number
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import Node, number, raw, text, whole
from millrace.sources.lake import FILES_TABLE, MESSAGES_TABLE
from millrace.sources.messages import read_message_records
from millrace.storage import materialize

# Mood labels by lyrics keyword (the first matching mood takes precedence) and by weather condition.
SONG_MOODS = {
    "Romantic": ("love",),
    "Sad": ("cry", "tears"),
    "Energetic": ("dance", "party"),
    "Lonely": ("alone",),
    "Happy": ("happy", "smile"),
    "Mysterious": ("night", "dark"),
}
WEATHER_MOODS = {
    "Clear": "Happy",
    "Clouds": "Calm",
    "Rain": "Melancholy",
    "Snow": "Peaceful",
    "Thunderstorm": "Angry",
    "Drizzle": "Gloomy",
    "Mist": "Sleepy",
    "Fog": "Dreary",
    "Haze": "Dreamy",
}

# Phrases that identify a line as page boilerplate rather than lyrics.
BOILERPLATE_PHRASES = (
    "translation",
    "contributor",
    "read more",
    "lyrics",
    "embed",
    "you might also like",
)
NO_PREVIEW = "Lyrics preview unavailable."

SONG_KEYS = ("song_title", "artist")

# Plays are deduplicated by key, keeping the earliest message. The two helper columns are used only as keys.
DEDUP_HELPER_COLUMNS = ("minute", "unmatched_message_id")
PLAY_KEYS = (*SONG_KEYS, "city", *DEDUP_HELPER_COLUMNS)
PLAY_ORDER = ("ingested_at", "message_id")


def _extract_temperature(play: Node) -> Column:
    has_temperature_f = raw("temperature_F")(play).isNotNull()
    return F.when(has_temperature_f, number("temperature_F")(play)).otherwise(
        number("temperature")(play)
    )


PLAYS = Feed(
    "songs",
    records=None,
    fields={
        **{
            name: text(name)
            for name in (
                "song_title",
                "artist",
                "city",
                "weather_main",
                "lyrics_preview",
            )
        },
        "temperature": _extract_temperature,
    },
)

CHART_TRACKS = Feed(
    "chart_tracks",
    records="tracks.track",
    fields={
        "song_title": text("name"),
        "artist": text("artist.name"),
        "listeners": whole("listeners"),
    },
)

LYRICS = Feed(
    "lyrics",
    records="",
    fields={
        "song_title": text("title"),
        "artist": text("artist"),
        "lyrics": text("lyrics"),
    },
)

CITY_WEATHER = Feed(
    "city_weather",
    records="",
    fields={
        "city": text("city"),
        "temperature_f": number("temperature_F"),
        "weather_main": text("weather"),
    },
)


def parse_play_messages(messages: DataFrame) -> DataFrame:
    """Parse play messages that have a title, including duplicates, and add mood labels and ``PLAY_KEYS``.

    A play with a null artist or city is never a duplicate of another, so its key includes its message ID.
    """
    lyrics_mood = classify_by_keywords("lyrics_preview", SONG_MOODS, "Neutral")
    return project(
        drop_nulls(read_message_records(messages, PLAYS), "song_title"),
        "message_id",
        "song_title",
        "artist",
        "city",
        ingested_at="publish_time",
        weather_main="weather_main",
        temperature="temperature",
        song_mood=F.when(is_filled("lyrics_preview"), lyrics_mood).otherwise("Unknown"),
        weather_mood=map_code_to_label("weather_main", WEATHER_MOODS, "Neutral"),
        play_date=F.to_date("publish_time"),
        minute=F.date_trunc("minute", "publish_time"),
        unmatched_message_id=null_key_discriminator(
            ["artist", "city"], F.col("message_id")
        ),
    )


@dataset("song_plays", MESSAGES_TABLE, partition_by="play_date")
def plays(messages: DataFrame) -> DataFrame:
    """Return the earliest play per song, artist, city and clock minute."""
    return oldest_per_key(parse_play_messages(messages), PLAY_KEYS, PLAY_ORDER)


def _read_latest_records(files: DataFrame, feed: Feed, *keys: str) -> DataFrame:
    return newest_per_key(
        drop_nulls(read_records(files, feed), *keys), keys, FILE_ORDER
    ).select(*feed.fields)


@dataset("chart_tracks", FILES_TABLE)
def chart_tracks(files: DataFrame) -> DataFrame:
    """Return all chart entries, including duplicates, with their ingestion-order columns."""
    return read_records(files, CHART_TRACKS).drop("feed")


@dataset("chart_cities", FILES_TABLE)
def chart_cities(files: DataFrame) -> DataFrame:
    """Return the latest weather record for each city."""
    return _read_latest_records(files, CITY_WEATHER, "city")


@dataset("lyrics_previews", FILES_TABLE)
def lyrics_previews(files: DataFrame) -> DataFrame:
    """Return the first three non-boilerplate lines of each song's latest lyrics."""
    return project(
        _read_latest_records(files, LYRICS, *SONG_KEYS),
        *SONG_KEYS,
        lyrics_preview=leading_lines("lyrics", 3, BOILERPLATE_PHRASES)
    )


@dataset("chart_dataset", chart_tracks, chart_cities, lyrics_previews)
def chart_dataset(
    tracks: DataFrame, cities: DataFrame, previews: DataFrame
) -> DataFrame:
    """Number chart tracks in ingestion order, assign cities round-robin and join the lyrics previews."""
    numbered_tracks = with_row_number(materialize(tracks), "track_number", FILE_ORDER)
    tracks_with_city = assign_round_robin(
        numbered_tracks, "track_number", materialize(cities), ["city"]
    )
    return (
        lookup_join(tracks_with_city, previews, SONG_KEYS, "left")
        .fillna({"lyrics_preview": NO_PREVIEW})
        .select(
            "track_number", *CHART_TRACKS.fields, *CITY_WEATHER.fields, "lyrics_preview"
        )
    )
