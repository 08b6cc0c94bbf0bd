"""Job that loads the business, event and forecast tables."""

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.venues import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_local_business(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Flatten businesses, venue events and forecasts to CSV, overwrite their tables, and return the businesses."""
    datasets = (tables.businesses, tables.venue_events, tables.forecasts)
    return replace_tables(lake, warehouse, *datasets, through=Warehouse.export_csv)[0]


ROUTINE = (load_local_business,)
