"""Load jobs for the incident and county tables."""

from pyspark.sql import DataFrame

from millrace.loads import append_new_files, replace_tables
from millrace.plans.crime import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def stream_incidents(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append incidents from the newly landed files of all three sources to one table."""
    return append_new_files(lake, warehouse, tables.incidents, *tables.INCIDENT_FEEDS)


def load_counties(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the county crime and population tables from their CSV shards, and return the crime table."""
    return replace_tables(lake, warehouse, tables.county_crime, tables.county_people)[0]


ROUTINE = (stream_incidents, load_counties)
