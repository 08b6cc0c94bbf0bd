"""Reports comparing now-playing and top-rated movies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.labels import bucket
from millrace.plans.movies.tables import NOW_PLAYING, TOP_RATED

# Keys are the inclusive upper bounds of the release year buckets.
DECADES = {
    1969: "Other",
    1979: "1970s",
    1989: "1980s",
    1999: "1990s",
    2009: "2000s",
    2019: "2010s",
}


def _filter_by_group(movies: DataFrame, group: str) -> DataFrame:
    return movies.filter(F.col("movie_group") == group)


def _avg_platforms(today: date) -> Column:
    """Average the streaming source count of movies released in the last year, ignoring those with no sources."""
    platform_count = F.size("streaming_sources")
    is_recent = F.col("release_date") >= F.add_months(F.lit(today), -12)
    return F.avg(F.when(is_recent & (platform_count > 0), platform_count)).alias(
        "avg_platforms"
    )


def summarize_by_genre(movies: DataFrame, today: date) -> DataFrame:
    """Return movie counts (total and with awards), average rating and streaming reach per group and genre."""
    return (
        movies.withColumn("genre", F.explode("genres"))
        .groupBy("movie_group", "genre")
        .agg(
            row_count("genre_count"),
            F.count("awards").alias("award_count"),
            F.avg("imdb_rating").alias("avg_imdb_rating"),
            _avg_platforms(today),
        )
    )


def get_box_office_and_ratings(movies: DataFrame) -> DataFrame:
    """Return now-playing movies that have both a rating and positive box office revenue."""
    has_metrics = F.col("imdb_rating").isNotNull() & (F.col("box_office_value") > 0)
    return (
        _filter_by_group(movies, NOW_PLAYING)
        .filter(has_metrics)
        .select("movie_id", "title", "imdb_rating", "box_office_value")
    )


def compute_streaming_reach(movies: DataFrame, today: date) -> DataFrame:
    """Return one row with the average platform count of streamable now-playing movies released in the last year."""
    return _filter_by_group(movies, NOW_PLAYING).agg(_avg_platforms(today))


def summarize_ratings_by_decade(movies: DataFrame) -> DataFrame:
    """Average the ratings of top-rated movies per release decade. Pre-1970 and undated movies fall under ``Other``."""
    decade = bucket(F.year("release_date"), DECADES, "2020s", if_null="Other").alias(
        "decade"
    )
    rated_movies = _filter_by_group(movies, TOP_RATED).dropna(subset="imdb_rating")
    return rated_movies.groupBy(decade).agg(
        row_count("movie_count"), F.avg("imdb_rating").alias("avg_imdb_rating")
    )
