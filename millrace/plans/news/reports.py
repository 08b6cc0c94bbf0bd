"""News sentiment reports. ``scored_articles`` is the output of ``with_sentiment``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import in_last_days
from millrace.plans.news.tables import TEXT_COLUMNS

# Round statistics to this many decimal places so that scores that cancel out give exactly 0.
DECIMALS = 12


def _volume_and_sentiment_aggs() -> list[Column]:
    means = [
        F.round(F.avg(f"{part}_sentiment"), DECIMALS).alias(f"avg_{part}_sentiment")
        for part in TEXT_COLUMNS
    ]
    return [row_count("article_count"), *means]


def _sentiment_stddev(part: str) -> Column:
    return F.round(F.stddev_samp(f"{part}_sentiment"), DECIMALS).alias(
        f"{part}_sentiment_stddev"
    )


def _date() -> Column:
    return F.to_date("published_at").alias("date")


def summarize_by_source_and_day(scored_articles: DataFrame) -> DataFrame:
    """Return article count, average sentiment and title sentiment standard deviation per source and day."""
    return scored_articles.groupBy("source", _date()).agg(
        *_volume_and_sentiment_aggs(), _sentiment_stddev("title")
    )


def summarize_by_day(scored_articles: DataFrame) -> DataFrame:
    """Return article count and average sentiment per day across all sources."""
    return scored_articles.groupBy(_date()).agg(*_volume_and_sentiment_aggs())


def get_most_positive_sources(scored_articles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the sources with the highest average title sentiment."""
    source_stats = scored_articles.groupBy("source").agg(*_volume_and_sentiment_aggs())
    return source_stats.orderBy(F.desc("avg_title_sentiment"), "source").limit(limit)


def get_most_volatile_sources(scored_articles: DataFrame, limit: int = 3) -> DataFrame:
    """Return the sources with the highest standard deviation of title sentiment."""
    source_stats = scored_articles.groupBy("source").agg(
        *map(_sentiment_stddev, TEXT_COLUMNS)
    )
    return source_stats.orderBy(F.desc("title_sentiment_stddev"), "source").limit(limit)


def get_most_negative_titles(
    scored_articles: DataFrame, today: date, limit: int = 2
) -> DataFrame:
    """Return the titles with the lowest sentiment in the last week, breaking ties by latest publication time."""
    return (
        scored_articles.filter(in_last_days("published_at", 7, today))
        .select("title", "title_sentiment", "published_at")
        .orderBy("title_sentiment", F.desc("published_at"), "title")
        .limit(limit)
    )
