"""Firearm incidents from two cities and a national source in a common schema, and county statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.labels import map_code_to_label
from millrace.functions.numbers import first_nonzero
from millrace.functions.parsing import date_from_parts, parse_clock_time, parse_whole
from millrace.functions.text import prefixed_id
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once, project
from millrace.sources.csv_documents import CsvFeed, read_csv_records
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import (
    day,
    identifier,
    instant,
    number,
    parsed,
    raw,
    text,
    map_field,
    whole,
)
from millrace.sources.lake import FILES_TABLE

NATIONAL = "National"

# City label and incident ID prefix for each feed.
CITIES = {
    "incidents_dc": "Washington DC",
    "incidents_nyc": "New York City",
    "incidents_cdc": NATIONAL,
}
ID_PREFIXES = {"incidents_dc": "dc_", "incidents_nyc": "nyc_", "incidents_cdc": "cdc_"}

CRIMES = ("robbery", "assault", "burglary", "larceny", "vehicle_theft")
COUNTY_PEOPLE = CsvFeed(
    "county_people", ("county", "year", "population"), id_column="county"
)
COUNTY_CRIME = CsvFeed(
    "county_crime", ("", "county", "year", *CRIMES), id_column="county"
)


def _year_start_date(year: Column) -> Column:
    return date_from_parts(year, F.lit(1), F.lit(1))


INCIDENT_FEEDS = (
    Feed(
        "incidents_dc",
        records="features",
        fields={
            "content": raw(),
            "incident_date": day("properties.DATETIME"),
            "incident_time": map_field(
                instant("properties.DATETIME"), lambda ts: F.date_format(ts, "HH:mm:ss")
            ),
            "description": text("properties.TYPE"),
            "location": text("properties.SOURCE"),
            "latitude": number("properties.LATITUDE"),
            "longitude": number("properties.LONGITUDE"),
        },
    ),
    Feed(
        "incidents_nyc",
        records="",
        fields={
            "content": raw(),
            "complaint_number": identifier("cmplnt_num"),
            "incident_date": day("cmplnt_fr_dt"),
            "incident_time": parsed("cmplnt_fr_tm", parse_clock_time),
            "description": text("pd_desc"),
            "location": text("boro_nm"),
            "latitude": number("latitude"),
            "longitude": number("longitude"),
        },
    ),
    Feed(
        "incidents_cdc",
        records="",
        fields={
            "content": raw(),
            "incident_date": map_field(whole("period"), _year_start_date),
            "description": text("intent"),
            "location": text("name"),
        },
    ),
)


@dataset(
    "incidents",
    FILES_TABLE,
    partition_by="incident_date",
    cluster_by=("city", "location"),
)
def incidents(files: DataFrame) -> DataFrame:
    """Return all incident records, including duplicates. A coordinate of 0 means unknown and becomes null.

    Records without a source ID get one derived from their content, so IDs are stable across reruns.
    """
    return project(
        compute_once(read_records(files, *INCIDENT_FEEDS), "incident_date"),
        incident_id=prefixed_id(
            map_code_to_label("feed", ID_PREFIXES), "complaint_number", "content"
        ),
        city=map_code_to_label("feed", CITIES),
        **{
            name: name
            for name in ("incident_date", "incident_time", "description", "location")
        },
        latitude=first_nonzero("latitude"),
        longitude=first_nonzero("longitude"),
    )


def _latest_county_stats(files: DataFrame, feed: CsvFeed) -> DataFrame:
    """Return the latest row per county and year across a feed's shards, with numeric columns parsed."""
    numeric_columns = {
        name: parse_whole(name) for name in feed.named_columns if name != "county"
    }
    records = (
        read_csv_records(files, feed)
        .withColumns(numeric_columns)
        .dropna(subset=["county", "year"])
    )
    return newest_per_key(records, ["county", "year"], FILE_ORDER).select(
        *feed.named_columns
    )


@dataset("county_people", FILES_TABLE)
def county_people(files: DataFrame) -> DataFrame:
    """Return the population per county and year."""
    return _latest_county_stats(files, COUNTY_PEOPLE)


@dataset("county_crime", FILES_TABLE)
def county_crime(files: DataFrame) -> DataFrame:
    """Return the count of each crime type per county and year."""
    return _latest_county_stats(files, COUNTY_CRIME)
