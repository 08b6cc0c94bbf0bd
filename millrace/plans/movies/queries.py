"""Movie loads and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.movies import jobs, reports, tables


def movies_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the now-playing and top-rated movies."""
    return run_in_scratch(jobs.load_movies, spark, lake_dir)


def movie_genre_mix(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Compare the genre distributions of now-playing and top-rated movies."""
    return reports.summarize_by_genre(tables.movies.read(spark, data_dir), today)


def movie_box_office_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box office revenue and ratings for now-playing movies."""
    return reports.get_box_office_and_ratings(tables.movies.read(spark, data_dir))


def movie_streaming_reach(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return the average number of streaming platforms per recent movie."""
    return reports.compute_streaming_reach(tables.movies.read(spark, data_dir), today)


def movie_rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating of top-rated movies per decade."""
    return reports.summarize_ratings_by_decade(tables.movies.read(spark, data_dir))
