"""Ridership and traffic reports by weather, month and day type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import day_type
from millrace.operators.summaries import with_global_aggregates

CLEAR_SKY = 0


def _weather_type() -> Column:
    return (
        F.when(F.col("weather_code") == CLEAR_SKY, "Sunny")
        .otherwise("Non-Sunny")
        .alias("weather_type")
    )


def get_low_ridership_days(
    ridership: DataFrame, weather: DataFrame, quantile: float = 0.1
) -> DataFrame:
    """Return days with weather data whose ridership is at or below the exact ``quantile`` of all days."""
    days = with_global_aggregates(
        ridership, threshold=F.percentile("ridership", quantile)
    )
    return (
        days.filter(F.col("ridership") <= F.col("threshold"))
        .join(weather, "date")
        .select(
            "date",
            "ridership",
            "threshold",
            "mean_temp",
            "precipitation_sum",
            "weather_code",
        )
    )


def summarize_by_weather_code(daily_mobility: DataFrame) -> DataFrame:
    """Average weather metrics, ridership and traffic per weather code, over days with weather and ridership data."""
    return (
        daily_mobility.filter(F.col("has_weather") & F.col("ridership").isNotNull())
        .groupBy("weather_code", _weather_type())
        .agg(
            row_count("day_count"),
            F.avg("mean_temp").alias("avg_temp"),
            F.avg("precipitation_sum").alias("avg_precip"),
            F.avg("ridership").alias("avg_ridership"),
            F.avg("vol").alias("avg_traffic"),
        )
    )


def compare_sunny_to_other_days(
    ridership: DataFrame, traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare average ridership and traffic on sunny and non-sunny days, using dates present in all three tables."""
    return (
        weather.join(ridership, "date")
        .join(traffic, "date")
        .groupBy(_weather_type())
        .agg(
            row_count("day_count"),
            F.avg("ridership").alias("avg_ridership"),
            F.avg("vol").alias("avg_traffic"),
        )
    )


def sum_ridership_by_month_and_day_type(ridership: DataFrame) -> DataFrame:
    """Sum ridership by month and day type (weekday or weekend) across all years."""
    return ridership.groupBy(
        F.date_format("date", "MM").alias("month"), day_type("date").alias("day_type")
    ).agg(F.sum("ridership").alias("total_ridership"))


def get_busiest_days(
    traffic: DataFrame, weather: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top days by traffic volume among those with weather data, breaking ties by earliest date."""
    return traffic.join(weather, "date").orderBy(F.desc("vol"), "date").limit(limit)
