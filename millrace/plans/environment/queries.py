"""Query entry points for environment loads and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.environment import jobs, reports, tables
from millrace.sources.lake import read_raw_table


def hourly_conditions_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return weather and air quality per location and hour."""
    return run_in_scratch(jobs.load_hourly_conditions, spark, lake_dir)


def streamflow_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load river gauge readings and return each with the site's previous flow."""
    return run_in_scratch(jobs.load_streamflow, spark, lake_dir)


def disaster_nearest_weather(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export and return disasters joined to the hourly weather reading nearest in time."""
    return run_in_scratch(
        partial(jobs.export_disaster_weather, allow_empty=True), spark, lake_dir
    )


def streamflow_largest_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest percentage increases in streamflow between consecutive readings."""
    return reports.get_largest_flow_increases(tables.flow_changes.read(spark, data_dir))


def wet_polluted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamflow for hours with both heavy rain and high air pollution."""
    flow = tables.flow_changes.read(spark, data_dir)
    return reports.find_wet_polluted_hours(
        tables.hourly_conditions.read(spark, data_dir), flow
    )


def rain_vs_streamflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly precipitation with the current and previous streamflow at each gauge."""
    weather = tables.hourly_weather.read(spark, data_dir)
    return reports.join_rain_and_flow(
        weather, tables.gauge_readings.read(spark, data_dir)
    )


def worst_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five days with the highest mean PM2.5 per location, with their weather."""
    return reports.get_most_polluted_days(
        tables.hourly_conditions.read(spark, data_dir)
    )


def worst_air_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the highest mean PM2.5."""
    return reports.get_most_polluted_hours(
        tables.hourly_air_quality.read(spark, data_dir)
    )


def disasters_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the most disasters."""
    return reports.get_top_disaster_locations(tables.disasters.read(spark, data_dir))


def disasters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disasters per month."""
    return reports.count_disasters_by_month(tables.disasters.read(spark, data_dir))


def disaster_mean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather conditions across all disasters."""
    return reports.summarize_disaster_weather(
        tables.disaster_weather.read(spark, data_dir)
    )


def disaster_wind_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wind speed by disaster type."""
    return reports.summarize_wind_by_type(tables.disaster_weather.read(spark, data_dir))


def disaster_strongest_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five disasters with the strongest wind gusts."""
    return reports.get_strongest_gusts(tables.disaster_weather.read(spark, data_dir))


def global_previous_reading(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each reading in ``events`` to the previous one, treating the table as a single time series."""
    return reports.compare_to_previous_reading(
        read_raw_table(spark, lake_dir, "events")
    )
