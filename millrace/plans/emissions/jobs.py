"""Load job for the emissions tables."""

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.emissions import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_emissions(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Flatten the three feeds to CSV and overwrite their tables from the exports, using schema inference.

    Returns the fuel summary, which is also registered as the ``state_fuel_summary`` view.
    """
    datasets = (tables.fuel_emissions, tables.carbon, tables.state_weather)
    emissions, _, _ = replace_tables(
        lake, warehouse, *datasets, through=Warehouse.export_inferred_csv
    )
    return tables.fuel_summary.as_view(tables.fuel_summary(emissions))


ROUTINE = (load_emissions,)
