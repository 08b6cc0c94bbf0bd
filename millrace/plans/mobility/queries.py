"""Mobility loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.mobility import jobs, reports, tables


def ridership_daily_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export one borough's daily ridership to CSV and return the exported rows."""
    return run_in_scratch(jobs.export_ridership, spark, lake_dir)


def traffic_daily_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export one borough's daily traffic volume to CSV and return the exported rows."""
    return run_in_scratch(jobs.export_traffic, spark, lake_dir)


def mobility_warehouse_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the ridership, traffic and weather tables, and return them joined on date."""
    return run_in_scratch(jobs.load_mobility, spark, lake_dir)


def table_safe_replace(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report the state of the traffic counts table after each of three atomic reloads; the second may fail."""
    return run_in_scratch(jobs.rehearse_traffic_reloads, spark, lake_dir).drop("cause")


def ridership_lowest_decile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in the lowest ridership decile, with their weather."""
    ridership = tables.daily_ridership.read(spark, data_dir)
    return reports.get_low_ridership_days(
        ridership, tables.daily_weather.read(spark, data_dir)
    )


def mobility_by_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average ridership and traffic per weather code."""
    return reports.summarize_by_weather_code(tables.mobility_days.read(spark, data_dir))


def mobility_sunny_vs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average ridership and traffic on sunny and non-sunny days."""
    daily_tables = (tables.daily_ridership, tables.daily_traffic, tables.daily_weather)
    return reports.compare_sunny_to_other_days(
        *[table.read(spark, data_dir) for table in daily_tables]
    )


def ridership_by_month_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total weekday and weekend ridership per month of the year."""
    return reports.sum_ridership_by_month_and_day_type(
        tables.daily_ridership.read(spark, data_dir)
    )


def busiest_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by traffic volume, with their weather."""
    return reports.get_busiest_days(
        tables.daily_traffic.read(spark, data_dir),
        tables.daily_weather.read(spark, data_dir),
    )
