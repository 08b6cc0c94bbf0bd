"""Query entry points for emissions loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.emissions import jobs, reports, tables


def _read_carbon_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.carbon.read(spark, data_dir), tables.state_weather.read(
        spark, data_dir
    )


def emissions_fuel_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load emissions and return totals by state and year, with one column per fuel."""
    return run_in_scratch(jobs.load_emissions, spark, lake_dir)


def top_coal_states_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly coal emissions for the top five states by total coal emissions."""
    return reports.get_top_coal_trend(tables.fuel_summary.read(spark, data_dir))


def highest_coal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten state-year pairs with the highest share of emissions from coal."""
    return reports.get_highest_coal_shares(tables.fuel_summary.read(spark, data_dir))


def carbon_intensity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's carbon intensity (kg/MWh), deviation from the national average, and weather metrics."""
    return reports.compute_carbon_intensity(*_read_carbon_and_weather(spark, data_dir))


def clear_weather_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's average carbon estimate and number of clear-weather readings."""
    return reports.compare_carbon_to_clear_weather(
        *_read_carbon_and_weather(spark, data_dir)
    )
