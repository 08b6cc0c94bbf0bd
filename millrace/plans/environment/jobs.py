"""Load jobs for the environment tables."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.environment import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_hourly_conditions(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Create or replace the weather, air quality and combined hourly conditions tables."""
    (conditions,) = replace_tables(lake, warehouse, tables.hourly_conditions)

    def select_feed(feed: str) -> DataFrame:
        return conditions.filter(f"has_{feed}").select(
            *tables.LOCATION_TIME_KEYS, *tables.MEASURES[feed]
        )

    run_together(
        lake.spark,
        lambda: tables.hourly_weather.replace(warehouse, select_feed("weather")),
        lambda: tables.hourly_air_quality.replace(warehouse, select_feed("air")),
    )
    return conditions


def load_streamflow(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Create or replace the gauge readings table and return each reading with the site's previous flow."""
    return tables.flow_changes(*replace_tables(lake, warehouse, tables.gauge_readings))


def load_disasters(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Create or replace the disasters table."""
    return replace_tables(lake, warehouse, tables.disasters)[0]


def export_disaster_weather(
    lake: Lake, warehouse: Warehouse, *, allow_empty: bool = False
) -> DataFrame:
    """Export disasters and their nearest hourly weather as JSON, using a new directory for each run.

    An empty export suggests a broken feed, so it raises ``RuntimeError`` unless ``allow_empty`` is set.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    exported = warehouse.export_json(
        "disaster_weather", tables.disaster_weather.derive(lake), run_id
    )
    if not allow_empty and exported.isEmpty():
        raise RuntimeError(
            "No landed file holds a disaster with a readable place and time."
        )
    return exported


ROUTINE = (load_hourly_conditions, load_streamflow, load_disasters)
