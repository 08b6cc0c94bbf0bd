"""Daily ridership, traffic and weather tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.parsing import (
    ISO_DATE_PATTERN,
    date_from_parts,
    parse_instant,
    parse_number,
    parse_whole,
)
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once, zip_lists
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import day, each, number, whole
from millrace.sources.lake import FILES_TABLE

BOROUGH = "Manhattan"
RIDERSHIP_START = datetime(2023, 1, 1)
TRAFFIC_FIRST_YEAR = 2020

# Sum ridership as decimals so that the result does not depend on row order.
EXACT_COUNT_TYPE = "decimal(38,12)"

_HOUR_PATTERN = rf"{ISO_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{3}}"

DAILY_WEATHER = Feed(
    "daily_weather",
    records=None,
    fields={
        "date": each("daily.time", day()),
        "mean_temp": each("daily.temperature_2m_mean", number()),
        "weather_code": each("daily.weather_code", whole()),
        "precipitation_sum": each("daily.precipitation_sum", number()),
    },
)


def sum_ridership_by_date(counts: DataFrame) -> DataFrame:
    """Sum exact partial counts into one ``ridership`` total per non-null ``date``."""
    total = F.sum("ridership").cast("double").alias("ridership")
    return counts.dropna(subset="date").groupBy("date").agg(total)


def _hourly_counts(hours: DataFrame) -> DataFrame:
    """Pre-aggregate ridership into exact partial sums per hour.

    Decimal arithmetic is slow. Integers sum exactly as doubles, so only the rare fractional values are grouped
    separately.
    """
    riders = F.col("riders")
    fraction = F.when(riders != F.rint(riders), riders).alias("fraction")
    total = F.coalesce(F.col("fraction") * F.count("*"), F.sum(riders))
    return (
        hours.withColumn("riders", parse_number("ridership"))
        .groupBy("transit_timestamp", fraction)
        .agg(total.try_cast(EXACT_COUNT_TYPE).alias("ridership"))
    )


@dataset("daily_ridership", "ridership_hours")
def daily_ridership(
    hours: DataFrame, borough: str = BOROUGH, start: datetime = RIDERSHIP_START
) -> DataFrame:
    """Return daily ridership for ``borough`` (exact match), counting only hours after ``start``.

    The timestamp strings sort chronologically. Comparing them as strings allows predicate pushdown to skip older
    data, and lets each distinct hour be parsed once instead of once per station and fare.
    """
    if start.tzinfo:
        start = start.astimezone(UTC).replace(tzinfo=None)
    after_start = F.col("transit_timestamp") > start.isoformat(timespec="milliseconds")
    hourly_counts = _hourly_counts(
        hours.filter((F.col("borough") == borough) & after_start)
    )
    date = parse_instant("transit_timestamp", _HOUR_PATTERN).cast("date")
    return sum_ridership_by_date(compute_once(hourly_counts, "date", date))


@dataset("daily_traffic", "traffic_counts")
def daily_traffic(
    counts: DataFrame, borough: str = BOROUGH, first_year: int = TRAFFIC_FIRST_YEAR
) -> DataFrame:
    """Return traffic volume per valid date for ``borough`` (case-insensitive), from ``first_year`` onward."""
    totals_by_raw_date = (
        counts.filter(F.lower("boro") == borough.lower())
        .groupBy("yr", "m", "d")
        .agg(F.sum(parse_whole("vol")).alias("vol"))
    )
    parsed_totals = compute_once(
        totals_by_raw_date, "date", date_from_parts(*map(parse_whole, ("yr", "m", "d")))
    )
    return (
        parsed_totals.filter(F.year("date") >= first_year)
        .groupBy("date")
        .agg(F.sum("vol").alias("vol"))
    )


@dataset("daily_weather", FILES_TABLE)
def daily_weather(files: DataFrame) -> DataFrame:
    """Return the latest weather record per date. Fields from overlapping files are not merged."""
    array_columns = {name: name for name in DAILY_WEATHER.fields}
    records = zip_lists(
        read_records(files, DAILY_WEATHER), ["landed_at", "file_id"], array_columns
    )
    return newest_per_key(records.dropna(subset="date"), ["date"], FILE_ORDER).select(
        *array_columns
    )


@dataset("mobility_days", daily_ridership, daily_traffic, daily_weather)
def mobility_days(
    ridership: DataFrame, traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Combine the three daily tables with a full outer join on date."""
    days = ridership.join(traffic, "date", "full").join(
        weather.withColumn("has_weather", F.lit(True)), "date", "full"
    )
    return days.fillna({"has_weather": False}).select(
        "date",
        "ridership",
        "vol",
        "has_weather",
        "mean_temp",
        "weather_code",
        "precipitation_sum",
    )
