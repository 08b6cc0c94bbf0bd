"""Data quality queries for ingested files and messages."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.intake import jobs, reports
from millrace.sources.lake import FILES_TABLE, read_raw_table


def message_dead_letters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all topics and return the messages that could not be decoded."""
    return run_in_scratch(jobs.stream_dead_letters, spark, lake_dir)


def csv_conformity_report(
    spark: SparkSession, lake_dir: str, *, newest_only: bool = False
) -> DataFrame:
    """Report whether each landed CSV file has the expected columns, at least one row and no null IDs."""
    return reports.csv_conformity(
        read_raw_table(spark, lake_dir, FILES_TABLE), newest_only=newest_only
    )


def json_feed_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report freshness and the number of empty or malformed files for each JSON feed."""
    return reports.summarize_json_feed_health(
        read_raw_table(spark, lake_dir, FILES_TABLE)
    )
