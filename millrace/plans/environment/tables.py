"""Tables for hourly conditions by location, river gauge readings and disasters enriched with weather."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.parsing import ISO_DATE_PATTERN, parse_instant
from millrace.operators.joins import nearest_join
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once, drop_nulls, project, zip_lists
from millrace.operators.sequences import with_lag
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import identifier, instant, number, text
from millrace.sources.lake import FILES_TABLE
from millrace.storage import materialize

LOCATION_KEYS = ("latitude", "longitude")
LOCATION_TIME_KEYS = (*LOCATION_KEYS, "observed_at")

# For each feed, maps measure columns to their source arrays in weather_pulls.
MEASURES = {
    "weather": {
        "temperature_c": "hourly.temperature_2m",
        "precipitation_mm": "hourly.precipitation",
        "wind_speed": "hourly.wind_speed_10m",
        "wind_gusts": "hourly.wind_gusts_10m",
        "weather_code": "hourly.weather_code",
    },
    "air": {"pm2_5": "hourly.pm2_5", "ozone": "hourly.ozone"},
}

_PULL_ORDER = ("fetched_at", "pull_id", "record_index")
_GAUGE = "value.timeSeries[0].sourceInfo"

STREAMFLOW = Feed(
    "streamflow",
    records="value.timeSeries[0].values[0].value",
    header={
        "site_id": identifier(f"{_GAUGE}.siteCode[0].value"),
        "site_name": text(f"{_GAUGE}.siteName"),
        "latitude": number(f"{_GAUGE}.geoLocation.geogLocation.latitude"),
        "longitude": number(f"{_GAUGE}.geoLocation.geogLocation.longitude"),
    },
    fields={"observed_at": instant("dateTime"), "streamflow_cfs": number("value")},
)

DISASTERS = Feed(
    "disasters",
    records="result",
    fields={
        "event_type": text("event_type"),
        "lat": number("lat"),
        "lng": number("lng"),
        "occurred_at": instant("date"),
    },
)


def _explode_hourly_entries(
    pulls: DataFrame, feeds: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Explode the given feeds into one row per pull and hour, dropping rows with unparseable timestamps."""
    array_cols = {
        name: source for measures in feeds.values() for name, source in measures.items()
    }
    id_cols = ["feed", *LOCATION_KEYS, "fetched_at", "pull_id"]
    entries = zip_lists(
        pulls.filter(F.col("feed").isin(*feeds)),
        id_cols,
        {"time": "hourly.time", **array_cols},
    )
    if "weather_code" in array_cols:
        entries = entries.withColumn(
            "weather_code", F.col("weather_code").cast("bigint")
        )
    observed_at = parse_instant("time", rf"{ISO_DATE_PATTERN}T\d\d:\d\d")
    return compute_once(entries, "observed_at", observed_at).dropna(
        subset="observed_at"
    )


def _latest_hourly_readings(pulls: DataFrame, feed: str) -> DataFrame:
    """Deduplicate overlapping ``weather`` or ``air`` pulls, keeping the entire latest row per location and hour."""
    entries = _explode_hourly_entries(pulls, {feed: MEASURES[feed]})
    return newest_per_key(entries, LOCATION_TIME_KEYS, _PULL_ORDER).select(
        *LOCATION_TIME_KEYS, *MEASURES[feed]
    )


@dataset("hourly_weather", "weather_pulls")
def hourly_weather(pulls: DataFrame) -> DataFrame:
    """Return the latest weather reading per location and hour."""
    return _latest_hourly_readings(pulls, "weather")


@dataset("hourly_air_quality", "weather_pulls")
def hourly_air_quality(pulls: DataFrame) -> DataFrame:
    """Return the latest PM2.5 and ozone reading per location and hour."""
    return _latest_hourly_readings(pulls, "air")


@dataset("hourly_conditions", "weather_pulls")
def hourly_conditions(pulls: DataFrame) -> DataFrame:
    """Combine weather and air quality per location and hour, using a single shuffle and no join."""

    def get_latest(feed: str) -> Column:
        return F.max(
            F.when(F.col("feed") == feed, F.struct(*_PULL_ORDER, *MEASURES[feed]))
        ).alias(feed)

    conditions = (
        _explode_hourly_entries(pulls, MEASURES)
        .groupBy(*LOCATION_TIME_KEYS)
        .agg(*map(get_latest, MEASURES))
    )
    return conditions.select(
        *LOCATION_TIME_KEYS,
        *[F.isnotnull(feed).alias(f"has_{feed}") for feed in MEASURES],
        *[f"{feed}.{name}" for feed, measures in MEASURES.items() for name in measures],
    )


@dataset("streamflow", FILES_TABLE)
def gauge_readings(files: DataFrame) -> DataFrame:
    """Deduplicate gauge readings by site and timestamp, keeping the entire latest row."""
    key_cols = ["site_id", "observed_at"]
    readings = drop_nulls(read_records(files, STREAMFLOW), *key_cols)
    return newest_per_key(readings, key_cols, FILE_ORDER).select(
        *key_cols, "site_name", *LOCATION_KEYS, "streamflow_cfs"
    )


@dataset("streamflow_changes", gauge_readings)
def flow_changes(readings: DataFrame) -> DataFrame:
    """Add ``previous_cfs``, the flow in the site's previous reading. Scales to arbitrarily long site histories."""
    return with_lag(
        materialize(readings),
        "streamflow_cfs",
        "previous_cfs",
        ["observed_at"],
        ["site_id"],
    )


@dataset("disasters", FILES_TABLE)
def disasters(files: DataFrame) -> DataFrame:
    """Return disasters that have coordinates and a timestamp, with a 1-based file ``position``. Keeps duplicates."""
    valid_records = drop_nulls(
        read_records(files, DISASTERS), "lat", "lng", "occurred_at"
    )
    position = (F.col("record_index").cast("bigint") + 1).alias("position")
    return valid_records.select("file_id", position, *DISASTERS.fields)


@dataset("disaster_weather", disasters, hourly_weather)
def disaster_weather(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Join disasters to weather on exact coordinates, using the nearest hour on the same or the next day."""
    measures = {name: name for name in MEASURES["weather"]}
    readings = project(
        weather, lat="latitude", lng="longitude", weather_at="observed_at", **measures
    )
    time_cols = ("occurred_at", "weather_at")
    joined = nearest_join(
        events,
        readings,
        ["lat", "lng"],
        time_cols,
        days=(0, 1),
        row_id=["file_id", "position"],
    )
    return joined.select(*events.columns, "weather_at", *measures)
