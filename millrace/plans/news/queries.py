"""News loads and reports. Reports use word-list scores, or polarity model scores when ``graded`` is set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.news import jobs, reports, tables


def _read_scored_articles(
    spark: SparkSession, data_dir: str, graded: bool
) -> DataFrame:
    return (tables.polarity if graded else tables.sentiment).read(spark, data_dir)


def news_clean_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the cleaned articles from all three sources."""
    return run_in_scratch(jobs.append_news_articles, spark, lake_dir)


def news_polarity_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return articles with title and description scored from -1 to 1 by the polarity model."""
    return run_in_scratch(jobs.score_news_articles, spark, lake_dir)


def news_daily_sentiment(
    spark: SparkSession, data_dir: str, *, graded: bool = False
) -> DataFrame:
    """Return article count and sentiment per source and day."""
    return reports.summarize_by_source_and_day(
        _read_scored_articles(spark, data_dir, graded)
    )


def news_sentiment_by_day(
    spark: SparkSession, data_dir: str, *, graded: bool = False
) -> DataFrame:
    """Return article count and sentiment per day across all sources."""
    return reports.summarize_by_day(_read_scored_articles(spark, data_dir, graded))


def news_positive_sources(
    spark: SparkSession, data_dir: str, *, graded: bool = False
) -> DataFrame:
    """Return the news sources with the highest average title sentiment."""
    return reports.get_most_positive_sources(
        _read_scored_articles(spark, data_dir, graded)
    )


def news_volatile_sources(
    spark: SparkSession, data_dir: str, *, graded: bool = False
) -> DataFrame:
    """Return the news sources whose title sentiment varies most."""
    return reports.get_most_volatile_sources(
        _read_scored_articles(spark, data_dir, graded)
    )


def news_most_negative_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = REPORT_DATE,
    graded: bool = False
) -> DataFrame:
    """Return the two titles with the lowest sentiment in the last week."""
    return reports.get_most_negative_titles(
        _read_scored_articles(spark, data_dir, graded), today
    )
