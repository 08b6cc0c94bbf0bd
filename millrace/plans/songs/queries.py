"""Query entry points for the song load jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.songs import jobs, reports, tables


def song_dataset_build(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export and return chart tracks enriched with a lyrics preview and city weather."""
    return run_in_scratch(jobs.export_chart_dataset, spark, lake_dir)


def song_stream_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the song topic and return the deduplicated plays with their mood labels."""
    return run_in_scratch(jobs.stream_song_plays, spark, lake_dir)


def song_hourly_plays_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the song topic and return hourly play counts per city."""
    return run_in_scratch(jobs.stream_hourly_plays, spark, lake_dir)


def songs_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count, distinct song count and top song per weather condition."""
    return reports.summarize_plays_by_weather(tables.plays.read(spark, data_dir))


def most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs."""
    return reports.get_most_played_songs(tables.plays.read(spark, data_dir))


def cold_weather_songs(
    spark: SparkSession, data_dir: str, *, below: float = reports.COLD_THRESHOLD_F
) -> DataFrame:
    """Return songs played below a temperature threshold."""
    return reports.get_cold_weather_songs(tables.plays.read(spark, data_dir), below)


def songs_under_weather(
    spark: SparkSession, data_dir: str, *, weather: str = reports.CLOUDY
) -> DataFrame:
    """Return songs played in the given weather condition (cloudy by default)."""
    return reports.get_songs_for_weather(tables.plays.read(spark, data_dir), weather)


def weather_with_repeat_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs played more than once in each weather condition."""
    return reports.count_repeated_songs_by_weather(tables.plays.read(spark, data_dir))


def most_listened_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chart songs by listener count."""
    return reports.get_top_songs_by_listeners(tables.chart_tracks.read(spark, data_dir))


def gloomy_weather_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart tracks whose assigned city is cold or cloudy."""
    return reports.filter_cold_or_cloudy_tracks(
        tables.chart_dataset.read(spark, data_dir)
    )


def tracks_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chart tracks by the weather condition in their assigned city."""
    return reports.count_tracks_by_weather(tables.chart_dataset.read(spark, data_dir))
