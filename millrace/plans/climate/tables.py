"""Weather, air quality and GDP tables parsed from one multi-schema topic, and the views that join them by city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.labels import bucket, first_match, indicator
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import project
from millrace.operators.series import with_pct_change
from millrace.sources.documents import (
    FILE_ORDER,
    Feed,
    filter_by_feeds,
    read_records,
    explode_inner_records,
)
from millrace.sources.fields import each, epoch, number, record, text, whole
from millrace.sources.lake import FILES_TABLE, MESSAGES_TABLE
from millrace.sources.messages import read_message_records

# Category upper bounds: degrees Celsius (exclusive) and air quality index (inclusive).
TEMPERATURE_CLASSES = {10: "Cold", 25: "Moderate"}
GOOD_AQI_MAX = 50
AQI_CLASSES = {
    GOOD_AQI_MAX: "Good",
    100: "Moderate",
    150: "Unhealthy for Sensitive Groups",
    200: "Unhealthy",
    300: "Very Unhealthy",
}
HIGH_HUMIDITY = 80
SUSTAINABLE = "Sustainable Growth"

_READING_FIELDS = {"city": text("data.city"), "observed_at": epoch("data.timestamp")}
_GDP_VALUE = record(
    country=text("country"),
    indicator=text("indicator"),
    year=whole("year"),
    gdp_value=number("value"),
)

# The message type determines which of the three payload schemas applies.
CLIMATE = Feed(
    "climate",
    records=None,
    fields={
        "reading_type": text("type"),
        "weather": record(
            **_READING_FIELDS,
            temperature=number("data.temperature"),
            humidity=whole("data.humidity"),
        ),
        "air_quality": record(
            **_READING_FIELDS, aqi=whole("data.aqi"), pm25=number("data.pm25")
        ),
        "gdp": each("data", _GDP_VALUE),
    },
)

_READING_COLUMNS = """
    weather_message_id air_message_id city country weather_time temperature temperature_category humidity
    high_humidity_flag air_time aqi aqi_category gdp_year gdp_value gdp_growth_rate""".split()

CITIES = Feed(
    "cities", records="", fields={"city": text("city"), "country": text("country_code")}
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse decodable climate messages; ``weather``, ``air_quality`` and ``gdp_values`` filter them by type."""
    return read_message_records(messages, CLIMATE)


@dataset("climate_messages", MESSAGES_TABLE)
def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate climate messages by ``message_id`` and parse them with ``parse_messages``."""
    return parse_messages(
        filter_by_feeds(messages, CLIMATE, route_by="topic").dropDuplicates(
            ["message_id"]
        )
    )


def _filter_by_type(typed: DataFrame, reading_type: str) -> DataFrame:
    return typed.filter(F.col("reading_type") == reading_type)


@dataset("city_weather", _deduplicate_messages)
def weather(typed: DataFrame) -> DataFrame:
    """Return weather readings with a temperature category and a high-humidity flag."""
    return project(
        _filter_by_type(typed, "weather").select(
            "message_id", "reading_type", "weather.*"
        ),
        "*",
        temperature_category=bucket(
            "temperature", TEMPERATURE_CLASSES, "Hot", inclusive=False
        ),
        high_humidity_flag=indicator(F.col("humidity") > HIGH_HUMIDITY),
    )


@dataset("city_air_quality", _deduplicate_messages)
def air_quality(typed: DataFrame) -> DataFrame:
    """Return air quality readings with an AQI category."""
    air_rows = _filter_by_type(typed, "air_quality").select(
        "message_id", "reading_type", "air_quality.*"
    )
    return air_rows.withColumn("aqi_category", bucket("aqi", AQI_CLASSES, "Hazardous"))


@dataset("gdp", _deduplicate_messages)
def gdp_values(typed: DataFrame) -> DataFrame:
    """Return all published GDP values with a non-null country and year, including revisions."""
    gdp_messages = _filter_by_type(typed, "gdp").select(
        "publish_time", "message_id", "gdp"
    )
    return explode_inner_records(gdp_messages, "gdp").dropna(subset=["country", "year"])


@dataset("gdp_growth", gdp_values)
def gdp_growth(values: DataFrame) -> DataFrame:
    """Return the latest GDP per country and year, with the percent change from the previous non-null value."""
    annual_gdp = newest_per_key(
        values, ["country", "year"], ["publish_time", "message_id", "inner_index"]
    )
    with_growth = with_pct_change(
        annual_gdp, ["country"], "year", "gdp_value", "growth"
    )
    return project(
        with_growth,
        "country",
        "year",
        "gdp_value",
        gdp_growth_rate=F.round("growth", 2),
    )


def _classify_growth() -> Column:
    growth = F.col("gdp_growth_rate")
    aqi = F.col("aqi")
    rules = [
        (growth.isNull() | aqi.isNull(), None),
        (growth <= 0, "Shrinking Economy"),
        (aqi <= GOOD_AQI_MAX, SUSTAINABLE),
    ]
    return first_match(rules, "Unsustainable Growth")


@dataset("city_countries", FILES_TABLE)
def countries(files: DataFrame) -> DataFrame:
    """Return the latest country mapping for each city."""
    return newest_per_key(read_records(files, CITIES), ["city"], FILE_ORDER).select(
        *CITIES.fields
    )


def _with_country_gdp(df: DataFrame, growth: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``country`` of each row's city, and that country's latest non-null GDP with its ``gdp_year``."""
    latest_gdp = newest_per_key(
        growth.dropna(subset="gdp_value"), ["country"], ["year"]
    )
    with_country = lookup_join(df, places, ["city"], "left")
    return lookup_join(
        with_country,
        latest_gdp.withColumnRenamed("year", "gdp_year"),
        ["country"],
        "left",
    )


@dataset("climate_readings", weather, air_quality, gdp_growth, countries)
def readings(
    weather_rows: DataFrame, air_rows: DataFrame, growth: DataFrame, places: DataFrame
) -> DataFrame:
    """Join each weather reading to the latest national GDP and all its city's AQI readings, regardless of time."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"message_id": f"{prefix}_message_id", "observed_at": f"{prefix}_time"}
        )

    # Run the many-to-many join last so that its output is never shuffled.
    weather_with_gdp = _with_country_gdp(
        prefix_columns(weather_rows, "weather"), growth, places
    )
    return weather_with_gdp.join(
        prefix_columns(air_rows, "air"), "city", "left"
    ).select(*_READING_COLUMNS)


@dataset("climate_cities", weather, air_quality, gdp_growth, countries)
def cities(
    weather_rows: DataFrame, air_rows: DataFrame, growth: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the latest weather, air quality and non-null national GDP for each city with weather data."""

    def get_latest_per_city(df: DataFrame, *columns: str) -> DataFrame:
        latest = newest_per_key(
            df.dropna(subset="city"), ["city"], ["observed_at", "message_id"]
        )
        return latest.select("city", *columns)

    latest_weather = get_latest_per_city(
        weather_rows, "temperature_category", "high_humidity_flag"
    )
    return project(
        _with_country_gdp(
            latest_weather.join(get_latest_per_city(air_rows, "aqi"), "city", "left"),
            growth,
            places,
        ),
        "city",
        "country",
        "temperature_category",
        "high_humidity_flag",
        "aqi",
        "gdp_year",
        "gdp_value",
        "gdp_growth_rate",
        gdp_per_aqi=F.try_divide("gdp_value", "aqi"),
        classification=_classify_growth(),
    )
