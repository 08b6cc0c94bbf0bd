"""Entry points for crime load jobs and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.crime import jobs, reports, tables


def incidents_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the files from all three sources and return the incident table."""
    return run_in_scratch(jobs.stream_incidents, spark, lake_dir)


def incident_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five locations by incident count."""
    return reports.get_top_locations(tables.incidents.read(spark, data_dir))


def incident_city_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly incident counts in the two cities with the national source."""
    return reports.compare_cities_to_national(tables.incidents.read(spark, data_dir))


def incidents_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = reports.START_DATE,
    last_day: date = reports.END_DATE
) -> DataFrame:
    """Count incidents per city and month, from 2020 through 2024 by default."""
    return reports.count_by_month(
        tables.incidents.read(spark, data_dir), first_day, last_day
    )


def incidents_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday and weekend incidents per city."""
    return reports.count_by_day_type(tables.incidents.read(spark, data_dir))


def national_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common incident types in the national source."""
    return reports.get_top_national_types(tables.incidents.read(spark, data_dir))


def county_crime_rates(
    spark: SparkSession, data_dir: str, *, year: int = 2018
) -> DataFrame:
    """Compute each county's per capita crime rate for the given year."""
    population = tables.county_people.read(spark, data_dir)
    return reports.compute_crime_rates(
        population, tables.county_crime.read(spark, data_dir), year
    )
