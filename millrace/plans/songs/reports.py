"""Reports on song plays by weather condition. Temperatures are in degrees Fahrenheit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.operators.summaries import count_by, most_frequent
from millrace.plans.songs.tables import SONG_KEYS

COLD_THRESHOLD_F = 50.0
CLOUDY = "Clouds"


def summarize_plays_by_weather(plays: DataFrame) -> DataFrame:
    """Return play and distinct song counts and the top song per weather condition; break ties by title and artist."""
    play_counts = count_by(plays, ["weather_main", *SONG_KEYS], "plays")
    top_song = F.min(F.struct((-F.col("plays")).alias("rank"), *SONG_KEYS))
    return play_counts.groupBy("weather_main").agg(
        F.sum("plays").alias("play_count"),
        row_count("unique_songs"),
        top_song["song_title"].alias("top_title"),
        top_song["artist"].alias("top_artist"),
        F.max("plays").alias("top_plays"),
    )


def get_most_played_songs(plays: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top songs by play count, after deduplicating plays by song, time, city and weather."""
    distinct_plays = plays.select(
        *SONG_KEYS, "city", "temperature", "weather_main", "ingested_at"
    ).distinct()
    return most_frequent(distinct_plays, SONG_KEYS, "play_count", limit)


def get_cold_weather_songs(
    plays: DataFrame, threshold_f: float = COLD_THRESHOLD_F
) -> DataFrame:
    """Return distinct song, city and weather combinations for plays at temperatures below ``threshold_f``."""
    cold_plays = plays.filter(F.col("temperature") < threshold_f)
    return cold_plays.select(
        *SONG_KEYS, "city", "temperature", "weather_main"
    ).distinct()


def get_songs_for_weather(plays: DataFrame, weather: str = CLOUDY) -> DataFrame:
    """Return distinct song, city and temperature combinations for plays in the given weather condition."""
    return (
        plays.filter(F.col("weather_main") == weather)
        .select(*SONG_KEYS, "city", "temperature")
        .distinct()
    )


def count_repeated_songs_by_weather(plays: DataFrame) -> DataFrame:
    """Count the songs played more than once in each weather condition, omitting conditions with none."""
    repeated_songs = count_by(plays, ["weather_main", *SONG_KEYS], "plays").filter(
        F.col("plays") > 1
    )
    return count_by(repeated_songs, ["weather_main"], "repeated_songs")


def get_top_songs_by_listeners(tracks: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top songs by their maximum listener count across chart entries."""
    songs = tracks.groupBy(*SONG_KEYS).agg(F.max("listeners").alias("listeners"))
    return songs.orderBy(F.desc("listeners"), *SONG_KEYS).limit(limit)


def filter_cold_or_cloudy_tracks(
    tracks: DataFrame, threshold_f: float = COLD_THRESHOLD_F, weather: str = CLOUDY
) -> DataFrame:
    """Return chart tracks whose city is colder than ``threshold_f`` or whose condition contains ``weather``."""
    flagged_tracks = tracks.select(
        "track_number", *SONG_KEYS, "city", "temperature_f", "weather_main"
    ).withColumns(
        {
            "is_cold": (F.col("temperature_f") < threshold_f).eqNullSafe(True),
            "is_overcast": F.lower("weather_main")
            .contains(weather.lower())
            .eqNullSafe(True),
        }
    )
    return flagged_tracks.filter(F.col("is_cold") | F.col("is_overcast"))


def count_tracks_by_weather(tracks: DataFrame) -> DataFrame:
    """Count chart tracks per weather condition, both in total and with a non-null listener count."""
    counts = row_count("track_count"), F.count("listeners").alias(
        "tracks_with_listeners"
    )
    return tracks.groupBy("weather_main").agg(*counts)
