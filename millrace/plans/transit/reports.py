"""Transit wait time, reliability and traffic reports. The ``view`` parameter is ``transit_analysis``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.aggregates import pooled_mean, row_count
from millrace.functions.dates import day_of_week
from millrace.functions.labels import bucket, first_match
from millrace.functions.nested import geo_point
from millrace.functions.numbers import percent
from millrace.operators.ranking import label_sort_order, newest_per_key, top_per_group
from millrace.operators.reshape import project
from millrace.streaming.windows import aggregate_tumbling_windows

# Longer waits are timetable entries rather than predictions, and would skew the averages.
MAX_WAIT_MINUTES = 60

# Morning rush, midday and evening rush.
PEAK_HOURS = (8, 12, 17)

# Bucket upper bounds: wait minutes for delay, and coefficient of variation (stddev / mean) for reliability.
DELAY_CLASSES = {
    1: "On Time (<=1 min)",
    5: "Minor Delay (2-5 min)",
    10: "Moderate Delay (6-10 min)",
}
WORST_DELAY_CLASS = "Significant Delay (>10 min)"
RELIABILITY_CLASSES = {
    0.1: "Very Reliable",
    0.25: "Reliable",
    0.5: "Moderately Reliable",
    1: "Less Reliable",
}

WINDOW_KEYS = ("transit_system", "route_id", "window_start")


def _is_prediction() -> Column:
    return F.col("data_type") == "prediction"


def _is_within_max_wait() -> Column:
    return F.col("wait_minutes") <= MAX_WAIT_MINUTES


def wait_times(view: DataFrame) -> DataFrame:
    """Compute wait statistics per system and time period, excluding waits over an hour."""
    return (
        view.filter(_is_within_max_wait())
        .groupBy("transit_system", "time_period")
        .agg(
            row_count("total_predictions"),
            F.avg("wait_minutes").alias("avg_wait_minutes"),
            F.min("wait_minutes").alias("min_wait_minutes"),
            F.max("wait_minutes").alias("max_wait_minutes"),
            F.stddev_samp("wait_minutes").alias("stddev_wait_minutes"),
        )
    )


def delay_shares(view: DataFrame) -> DataFrame:
    """Compute the percentage of each system's predictions per delay category, ordered by system and severity."""
    delay_category = bucket("wait_minutes", DELAY_CLASSES, WORST_DELAY_CLASS)
    category_counts = (
        view.filter(_is_prediction() & F.col("wait_minutes").isNotNull())
        .groupBy("transit_system", delay_category.alias("delay_category"))
        .agg(
            F.count_distinct("route_id").alias("route_count"),
            row_count("total_predictions"),
        )
    )
    system_total = F.sum("total_predictions").over(Window.partitionBy("transit_system"))
    shares = category_counts.withColumn(
        "percentage", F.round(percent("total_predictions", system_total), 2)
    )
    return shares.orderBy(
        "transit_system",
        label_sort_order(
            "delay_category", [*DELAY_CLASSES.values(), WORST_DELAY_CLASS]
        ),
    )


def latest_positions(movements: DataFrame) -> DataFrame:
    """Return each vehicle's latest positions, including ties.

    Positions without coordinates are dropped, with no fallback to an older position.
    """
    positions = movements.filter(
        (F.col("data_type") == "position") & F.col("vehicle_id").isNotNull()
    )
    latest = newest_per_key(
        positions, ["transit_system", "vehicle_id"], ["recorded_at"], with_ties=True
    )
    status = F.col("status")
    status_rules = [
        (status.contains("Approaching"), "Approaching Station"),
        (status.contains("Delayed"), "Delayed"),
    ]
    return project(
        latest.dropna(subset=["latitude", "longitude"]),
        "transit_system",
        "vehicle_id",
        "route_id",
        nearest_station="station_name",
        vehicle_status=first_match(status_rules, "In Transit"),
        geo_point=geo_point("longitude", "latitude"),
        recorded_at="recorded_at",
    )


def get_busiest_stations(
    view: DataFrame, today: date, hours: Sequence[int] = PEAK_HOURS, top_n: int = 5
) -> DataFrame:
    """Return the top stations by predicted arrivals per system, day type and hour since six days before ``today``.

    Each vehicle is counted once per day of the week on which it appears. Ties are included.
    """
    group_keys = ["transit_system", "day_type", "hour_of_day"]
    start_date = F.lit(today - timedelta(6))
    # The recorded_date predicate is logically redundant, but enables partition pruning on the stored table.
    in_past_week = (F.col("recorded_date") >= start_date) & (
        F.col("recorded_at") > start_date
    )
    station_counts = (
        view.filter(in_past_week & F.col("hour_of_day").isin(*hours))
        .dropna(subset=["arrival_time", "station_id"])
        .groupBy(
            *group_keys,
            F.concat_ws("-", "transit_system", "station_id").alias("station_code"),
            "station_name"
        )
        .agg(
            row_count("total_predictions"),
            F.count_distinct(F.weekday("recorded_at"), "vehicle_id").alias(
                "total_vehicles"
            ),
        )
    )
    order_by = [F.desc("total_predictions")]
    return top_per_group(
        station_counts,
        group_keys,
        order_by,
        top_n,
        place="station_rank",
        with_ties=True,
    )


def reliability(view: DataFrame, min_predictions: int = 11) -> DataFrame:
    """Classify each system, day type and hour by the coefficient of variation of its wait times."""
    variability = F.round("prediction_variability", 9)
    category = bucket(
        variability,
        RELIABILITY_CLASSES,
        "Unreliable",
        inclusive=False,
        if_null="Unreliable",
    )
    return (
        view.filter(_is_prediction() & _is_within_max_wait())
        .groupBy("transit_system", "day_type", "hour_of_day")
        .agg(
            row_count("prediction_count"),
            F.avg("wait_minutes").alias("avg_wait_minutes"),
            F.stddev_samp("wait_minutes").alias("stddev_wait_minutes"),
        )
        .filter(F.col("prediction_count") >= min_predictions)
        .withColumn(
            "prediction_variability",
            F.try_divide("stddev_wait_minutes", "avg_wait_minutes"),
        )
        .withColumn("reliability_category", category)
    )


def summarize_daily_coverage(movements: DataFrame) -> DataFrame:
    """Count rows, non-null arrival times, and distinct prediction IDs and headings per system, data type and day."""
    weekday = day_of_week("recorded_date").alias("day_of_week")
    return movements.groupBy(
        "transit_system", "data_type", "recorded_date", weekday
    ).agg(
        row_count("row_count"),
        F.count("arrival_time").alias("view_rows"),
        F.count_distinct("prediction_id").alias("prediction_ids"),
        F.count_distinct("heading").alias("headings"),
    )


def compute_partial_wait_aggregates(view: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of waits per route and 15-minute window, for merging across batches."""
    return aggregate_tumbling_windows(
        view.filter(_is_prediction() & _is_within_max_wait()),
        ["transit_system", "route_id"],
        "recorded_at",
        "15 minutes",
        row_count("prediction_count"),
        F.sum("wait_minutes").alias("total_wait_minutes"),
        F.max("wait_minutes").alias("max_wait_minutes"),
    )


def merge_partial_wait_aggregates(partials: DataFrame) -> DataFrame:
    """Merge the results of ``compute_partial_wait_aggregates`` into one row per route and 15-minute window."""
    return partials.groupBy(*WINDOW_KEYS).agg(
        F.sum("prediction_count").alias("prediction_count"),
        pooled_mean("total_wait_minutes", "prediction_count").alias("avg_wait_minutes"),
        F.max("max_wait_minutes").alias("max_wait_minutes"),
    )
