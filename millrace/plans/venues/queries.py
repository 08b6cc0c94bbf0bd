"""Local business loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.venues import jobs, reports
from millrace.plans.venues.tables import businesses, forecasts, venue_events


def businesses_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the businesses table."""
    return run_in_scratch(jobs.load_local_business, spark, lake_dir)


def venue_event_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five postal codes with the most events, along with their business counts."""
    return reports.get_event_hotspots(
        venue_events.read(spark, data_dir), businesses.read(spark, data_dir)
    )


def business_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten business categories by average rating."""
    return reports.rank_categories_by_rating(businesses.read(spark, data_dir))


def business_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by number of distinct business names."""
    return reports.rank_categories_by_business_count(businesses.read(spark, data_dir))


def category_reviews_near_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten combinations of business category and nearby forecast temperature by average review count."""
    return reports.summarize_reviews_near_forecasts(
        businesses.read(spark, data_dir), forecasts.read(spark, data_dir)
    )
