"""Reports on air quality, precipitation, streamflow and disasters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import hour_of_day, year_month
from millrace.functions.numbers import percent_change
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import desc_rounded, top_per_group
from millrace.operators.sequences import with_lag
from millrace.operators.summaries import count_by, most_frequent
from millrace.plans.environment.tables import (
    LOCATION_KEYS,
    LOCATION_TIME_KEYS,
    flow_changes,
)

# Units: mm per hour for rain, micrograms per cubic metre for PM2.5.
HEAVY_RAIN_THRESHOLD = 2
AIR_POLLUTION_THRESHOLD = 25


def get_largest_flow_increases(flow: DataFrame, limit: int = 10) -> DataFrame:
    """Return the readings with the largest percentage increase over the site's previous reading."""
    return (
        flow.select("site_id", "observed_at", "streamflow_cfs", "previous_cfs")
        .withColumn("percent_change", percent_change("previous_cfs", "streamflow_cfs"))
        .dropna(subset="percent_change")
        .orderBy(desc_rounded("percent_change"), "site_id", "observed_at")
        .limit(limit)
    )


def find_wet_polluted_hours(conditions: DataFrame, flow: DataFrame) -> DataFrame:
    """Join hours with both heavy rain and high PM2.5 to gauge readings on location and timestamp."""
    matching_hours = conditions.filter(
        (F.col("precipitation_mm") > HEAVY_RAIN_THRESHOLD)
        & (F.col("pm2_5") > AIR_POLLUTION_THRESHOLD)
    )
    measure_cols = [
        "temperature_c",
        "precipitation_mm",
        "pm2_5",
        "ozone",
        "streamflow_cfs",
        "previous_cfs",
    ]
    return lookup_join(flow, matching_hours, LOCATION_TIME_KEYS).select(
        "site_id", "observed_at", *measure_cols
    )


def join_rain_and_flow(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Join precipitation and streamflow where both are non-null, adding the site's flow in the previous such hour."""
    measure_cols = ["precipitation_mm", "streamflow_cfs"]
    joined = lookup_join(readings, weather, LOCATION_TIME_KEYS).dropna(
        subset=measure_cols
    )
    return flow_changes(joined.select("site_id", "observed_at", *measure_cols))


def get_most_polluted_days(conditions: DataFrame, limit: int = 5) -> DataFrame:
    """Return each location's top days by mean PM2.5, using only hours with both weather and air quality data."""
    daily_averages = (
        conditions.filter(F.col("has_weather") & F.col("has_air"))
        .groupBy(*LOCATION_KEYS, F.to_date("observed_at").alias("date"))
        .agg(
            F.avg("pm2_5").alias("avg_pm2_5"),
            F.avg("temperature_c").alias("avg_temp"),
            F.avg("wind_speed").alias("avg_wind"),
        )
    )
    return top_per_group(
        daily_averages, LOCATION_KEYS, [desc_rounded("avg_pm2_5"), "date"], limit
    )


def get_most_polluted_hours(air_quality: DataFrame, limit: int = 5) -> DataFrame:
    """Return the hours of the day with the highest mean PM2.5 across all locations."""
    return (
        air_quality.filter(F.col("pm2_5").isNotNull())
        .groupBy(hour_of_day("observed_at").alias("hour_of_day"))
        .agg(F.avg("pm2_5").alias("avg_pm2_5"), F.avg("ozone").alias("avg_ozone"))
        .orderBy(desc_rounded("avg_pm2_5"), "hour_of_day")
        .limit(limit)
    )


def get_top_disaster_locations(disasters: DataFrame, limit: int = 10) -> DataFrame:
    """Return the coordinates with the most disasters."""
    return most_frequent(disasters, ["lat", "lng"], "disaster_count", limit)


def count_disasters_by_month(disasters: DataFrame) -> DataFrame:
    """Count disasters per month."""
    return count_by(
        disasters, [year_month("occurred_at").alias("month")], "disaster_count"
    )


def summarize_disaster_weather(disasters: DataFrame) -> DataFrame:
    """Return a single row with the disaster count and mean temperature, wind speed and precipitation."""
    return disasters.agg(
        row_count("disaster_count"),
        F.avg("temperature_c").alias("avg_temp"),
        F.avg("wind_speed").alias("avg_wind"),
        F.avg("precipitation_mm").alias("avg_precipitation"),
    )


def summarize_wind_by_type(disasters: DataFrame) -> DataFrame:
    """Compute the disaster count and the mean and maximum wind speed per disaster type."""
    return disasters.groupBy("event_type").agg(
        row_count("disaster_count"),
        F.avg("wind_speed").alias("avg_wind"),
        F.max("wind_speed").alias("max_wind"),
    )


def get_strongest_gusts(disasters: DataFrame, limit: int = 5) -> DataFrame:
    """Return the disasters with the strongest wind gusts, breaking ties by file ID and position."""
    return disasters.orderBy(F.desc("wind_gusts"), "file_id", "position").limit(limit)


def compare_to_previous_reading(readings: DataFrame) -> DataFrame:
    """Compare each finite, timestamped ``value`` in a file-backed table to the previous one in global time order.

    Ties are broken by ``event_id`` and ``value``. Exact duplicates are distinguished by their row index
    in the source file, so that heavily duplicated rows are spread across tasks instead of causing skew.
    """
    order_by = ["ts", "event_id", "value"]
    row_index = F.col("_metadata.row_index").alias("_copy")
    valid_readings = readings.filter(
        F.col("ts").isNotNull() & (F.abs("value") < float("inf"))
    )
    lagged = with_lag(
        valid_readings.select(*order_by, row_index),
        "value",
        "previous_value",
        [*order_by, "_copy"],
    )
    pct_change = percent_change("previous_value", "value").alias("percent_change")
    return lagged.select("event_id", "ts", "value", "previous_value", pct_change)
