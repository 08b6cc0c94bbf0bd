"""Jobs that route streamed climate messages to their tables and load the city-to-country lookup."""

from functools import partial

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.operators.reshape import union_all
from millrace.plans.climate import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import MESSAGES_TABLE, Lake
from millrace.streaming.deliveries import with_deduplication
from millrace.streaming.runner import route_batch, run_stream


def stream_climate(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Deduplicate new messages, append them to the weather, air quality or GDP table, and return all readings.

    Undecodable messages and unknown message types are skipped.
    """
    reading_datasets = (tables.weather, tables.air_quality)
    write_batch = partial(
        route_batch,
        routes={
            ds.table(warehouse): ds for ds in (*reading_datasets, tables.gdp_values)
        },
    )
    stream = tables.parse_messages(lake.stream(MESSAGES_TABLE))
    batch_handler = with_deduplication(
        write_batch, warehouse, "climate_seen_messages", "message_id", "publish_time"
    )
    run_stream(stream, warehouse, "climate", batch_handler)
    return union_all(
        [ds.table(warehouse).read(ds(stream).schema) for ds in reading_datasets]
    )


def load_city_countries(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the city-to-country lookup table."""
    return replace_tables(lake, warehouse, tables.countries)[0]


ROUTINE = (stream_climate, load_city_countries)
