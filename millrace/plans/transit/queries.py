"""Transit loads and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.transit import jobs, reports, tables


def transit_feed_stream_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all polls and count accepted polls, rejected polls and stored records per feed and day."""
    return run_in_scratch(jobs.stream_transit_feeds, spark, lake_dir)


def transit_integrated_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the unified table of all agencies' predictions and positions."""
    return run_in_scratch(jobs.load_transit_movements, spark, lake_dir).drop(
        *tables.MOVEMENT_DETAIL_COLUMNS
    )


def transit_warehouse_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build the feed tables, movements table and views from all polls, and return daily coverage per system."""
    return run_in_scratch(jobs.refresh_transit, spark, lake_dir)


def transit_quarter_hour_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all polls and return wait statistics per route and 15-minute window."""
    return run_in_scratch(jobs.stream_quarter_hours, spark, lake_dir)


def transit_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``transit_analysis``: movements with an arrival time, plus calendar and wait columns."""
    return tables.analysis.as_view(tables.analysis.read(spark, data_dir)).drop(
        "recorded_date"
    )


def transit_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each system's predicted wait times for peak and off-peak hours."""
    return reports.wait_times(tables.analysis.read(spark, data_dir))


def transit_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each system's predictions in each delay category."""
    return reports.delay_shares(tables.analysis.read(spark, data_dir))


def transit_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and status of each vehicle."""
    return reports.latest_positions(tables.movements.read(spark, data_dir))


def transit_busy_stations(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return the past week's five busiest stations per system at both rush hours and at midday."""
    return reports.get_busiest_stations(tables.analysis.read(spark, data_dir), today)


def transit_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variability of predicted wait times per system, hour and day type."""
    return reports.reliability(tables.analysis.read(spark, data_dir))
