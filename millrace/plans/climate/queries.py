"""Entry points for city climate load jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.climate import jobs, reports, tables


def climate_stream_routing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the climate topic and return the stored weather and air quality readings with their categories."""
    return run_in_scratch(jobs.stream_climate, spark, lake_dir).drop("pm25")


def gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP and its growth rate per country and year."""
    return tables.gdp_growth.read(spark, data_dir)


def climate_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``climate_cities`` view: latest weather, AQI, GDP and growth category per city."""
    return tables.cities.as_view(tables.cities.read(spark, data_dir))


def climate_readings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``climate_readings`` view: all weather and AQI reading pairs per city, with GDP."""
    return tables.readings.as_view(tables.readings.read(spark, data_dir))


def humidity_vs_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare air quality in high-humidity cities with other cities."""
    return reports.summarize_air_quality_by_humidity(
        tables.cities.read(spark, data_dir)
    )


def temperature_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GDP by city temperature category."""
    return reports.summarize_gdp_by_temperature(tables.cities.read(spark, data_dir))


def clean_growth_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities with good air quality, ranked by national GDP growth."""
    return reports.get_top_clean_growth_cities(tables.cities.read(spark, data_dir))
