"""Reports comparing climate and economic indicators. ``cities`` is the ``tables.cities`` view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.plans.climate.tables import SUSTAINABLE


def summarize_air_quality_by_humidity(cities: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of AQI for high-humidity cities and other cities."""
    return (
        cities.dropna(subset="aqi")
        .groupBy("high_humidity_flag")
        .agg(
            row_count("city_count"),
            F.avg("aqi").alias("avg_aqi"),
            F.stddev_samp("aqi").alias("aqi_stddev"),
        )
    )


def summarize_gdp_by_temperature(cities: DataFrame) -> DataFrame:
    """Aggregate national GDP by city temperature category. A country is counted once per city."""
    return (
        cities.dropna(subset="gdp_value")
        .groupBy("temperature_category")
        .agg(
            row_count("city_count"),
            F.avg("gdp_value").alias("avg_gdp"),
            F.min("gdp_value").alias("min_gdp"),
            F.max("gdp_value").alias("max_gdp"),
        )
    )


def get_top_clean_growth_cities(cities: DataFrame, limit: int = 10) -> DataFrame:
    """Return the sustainable-growth cities with the highest national GDP growth, breaking ties by city name."""
    return (
        cities.filter(F.col("classification") == SUSTAINABLE)
        .select("city", "country", "gdp_growth_rate", "aqi", "temperature_category")
        .orderBy(F.desc("gdp_growth_rate"), "city")
        .limit(limit)
    )
