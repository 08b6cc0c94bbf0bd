"""Incident counts by location and time period, and per capita crime rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import day_type, is_weekend, year_month
from millrace.functions.numbers import row_sum
from millrace.operators.ranking import top_per_group
from millrace.operators.reshape import drop_nulls, project
from millrace.operators.summaries import count_by, most_frequent
from millrace.plans.crime.tables import CRIMES, NATIONAL

# Default date range for monthly counts.
START_DATE = date(2020, 1, 1)
END_DATE = date(2024, 12, 31)


def get_top_locations(incidents: DataFrame, limit: int = 5) -> DataFrame:
    """Return the locations with the most incidents in each city, with total and weekend counts."""
    location_counts = (
        drop_nulls(incidents, "location")
        .groupBy("city", "location")
        .agg(
            row_count("total_incidents"),
            F.count_if(is_weekend("incident_date")).alias("weekend_incidents"),
        )
    )
    ranked = top_per_group(
        location_counts,
        ["city"],
        [F.desc("total_incidents"), "location"],
        limit,
        place="place",
    )
    return ranked.select(
        "city", "place", "location", "total_incidents", "weekend_incidents"
    )


def compare_cities_to_national(incidents: DataFrame) -> DataFrame:
    """Compute the ratio of combined city incidents to national incidents for each year that has both."""
    is_national = F.col("city") == NATIONAL
    return (
        incidents.dropna(subset="incident_date")
        .groupBy(F.year("incident_date").cast("bigint").alias("year"))
        .agg(
            F.count_if(~is_national).alias("city_total"),
            F.count_if(is_national).alias("national_total"),
        )
        .filter(F.least("city_total", "national_total") > 0)
        .withColumn(
            "contribution_ratio",
            F.round(F.try_divide("city_total", "national_total"), 3),
        )
    )


def count_by_month(
    incidents: DataFrame, first_day: date = START_DATE, last_day: date = END_DATE
) -> DataFrame:
    """Count incidents per city and month from ``first_day`` to ``last_day``, inclusive."""
    incidents_in_range = incidents.filter(
        F.col("incident_date").between(first_day, last_day)
    )
    return count_by(
        incidents_in_range,
        ["city", year_month("incident_date").alias("month")],
        "incident_count",
    )


def count_by_day_type(incidents: DataFrame) -> DataFrame:
    """Count weekday and weekend incidents per city. Incidents without a date have a null ``day_type``."""
    return count_by(
        incidents,
        ["city", day_type("incident_date").alias("day_type")],
        "incident_count",
    )


def get_top_national_types(incidents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most common incident descriptions in the national source."""
    return most_frequent(
        incidents.filter(F.col("city") == NATIONAL),
        ["description"],
        "incident_count",
        limit,
    )


def compute_crime_rates(
    population: DataFrame, crime: DataFrame, year: int
) -> DataFrame:
    """Compute per capita crime rates in ``year`` for counties in both tables. Null counts are treated as zero."""
    counties = population.join(crime, ["county", "year"]).filter(F.col("year") == year)
    totals = project(counties, "county", "population", total_crime=row_sum(*CRIMES))
    return totals.withColumn("crime_rate", F.try_divide("total_crime", "population"))
