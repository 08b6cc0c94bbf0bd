"""The unified table of predictions and positions across agencies, and its derived views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.dates import (
    day_of_week,
    day_type,
    hour_of_day,
    minutes_until,
    peak_period,
)
from millrace.functions.labels import first_match, format_flags
from millrace.functions.parsing import matches_pattern
from millrace.operators.reshape import drop_nulls, project
from millrace.plans import REPORT_DATE
from millrace.plans.transit import reports
from millrace.plans.transit.feeds import (
    MOVEMENT_FEEDS,
    RAIL_PREDICTIONS,
    TRAIN_ARRIVALS,
    TRAIN_POSITIONS,
    read_accepted_records,
)

# Countdown values for a train that is arriving or boarding.
AT_PLATFORM_CODES = ("ARR", "BRD")

# Columns that are stored in the movements table but are not needed for analysis.
MOVEMENT_DETAIL_COLUMNS = ("prediction_id", "heading", "recorded_date")


def _derive_arrival_time() -> Column:
    countdown = F.col("minutes_away")
    minutes = first_match(
        [
            (countdown.isin(*AT_PLATFORM_CODES), 0),
            (matches_pattern(countdown, r"\d+"), countdown.try_cast("bigint")),
        ]
    )
    eta = F.timestamp_micros(
        F.try_add(
            F.unix_micros("polled_at"), F.try_multiply(minutes, F.lit(60_000_000))
        )
    )
    return F.when(F.col("feed") == RAIL_PREDICTIONS.name, eta).otherwise(
        F.col("arrival_time")
    )


def _derive_status() -> Column:
    is_approaching, is_scheduled, is_delayed = (
        F.col(flag) == "1" for flag in ("is_approaching", "is_scheduled", "is_delayed")
    )
    feed = F.col("feed")
    return (
        F.when(
            feed == TRAIN_ARRIVALS.name,
            format_flags({"Approaching": is_approaching, "Scheduled": is_scheduled}),
        )
        .when(
            feed == TRAIN_POSITIONS.name,
            format_flags({"Approaching": is_approaching, "Delayed": is_delayed}),
        )
        .otherwise(F.col("status"))
    )


def conform_movements(records: DataFrame) -> DataFrame:
    """Conform flattened movement feed records to a common schema, with one row per prediction or position."""
    return project(
        records.filter(
            (F.col("feed") != "predictions") | F.col("prediction_id").isNotNull()
        ),
        "poll_id",
        transit_system="agency",
        data_type=F.when(F.col("feed") == TRAIN_POSITIONS.name, "position").otherwise(
            "prediction"
        ),
        route_id="route_id",
        station_id="station_id",
        station_name="station_name",
        vehicle_id="vehicle_id",
        direction_id="direction_id",
        arrival_time=_derive_arrival_time(),
        departure_time="departure_time",
        status=_derive_status(),
        latitude="latitude",
        longitude="longitude",
        recorded_at="polled_at",
        prediction_id="prediction_id",
        heading="heading",
        recorded_date=F.to_date("polled_at"),
    )


@dataset(
    "transit_movements",
    "transit_polls",
    partition_by="recorded_date",
    cluster_by=("transit_system", "route_id"),
)
def movements(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and return the predictions and positions of all agencies."""
    # Duplicates match in every column; including more than poll_id in the key enables predicate pushdown.
    deduplicated_polls = polls.dropDuplicates(
        ["poll_id", "agency", "feed", "polled_at"]
    )
    return conform_movements(read_accepted_records(deduplicated_polls, MOVEMENT_FEEDS))


@dataset("transit_analysis", movements)
def analysis(rows: DataFrame) -> DataFrame:
    """Return movements with an arrival time, adding calendar columns and ``wait_minutes`` for upcoming arrivals."""
    calendar_columns = {
        "hour_of_day": hour_of_day("recorded_at"),
        "day_of_week": day_of_week("recorded_at"),
        "day_type": day_type("recorded_at"),
        "time_period": peak_period("recorded_at"),
    }
    arrivals = drop_nulls(rows, "arrival_time").withColumns(calendar_columns)
    return arrivals.withColumn(
        "wait_minutes", minutes_until("recorded_at", "arrival_time")
    )


waits = dataset("transit_waits", analysis)(reports.wait_times)
on_time_shares = dataset("transit_on_time_shares", analysis)(reports.delay_shares)
positions = dataset("transit_positions", movements)(reports.latest_positions)
reliability = dataset("transit_reliability", analysis)(reports.reliability)


@dataset("transit_busy_stations", analysis)
def busy_stations(view: DataFrame, today: date = REPORT_DATE) -> DataFrame:
    """Return the past week's busiest stations per system, day type and hour."""
    return reports.get_busiest_stations(view, today)
