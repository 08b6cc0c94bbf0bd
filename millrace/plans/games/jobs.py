"""Load job for the game tables."""

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.games import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_game_catalog(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Export deals, cards and characters as CSV, replace their tables, and return the deals."""
    datasets = (tables.deals, tables.cards, tables.characters)
    return replace_tables(lake, warehouse, *datasets, through=Warehouse.export_csv)[0]


ROUTINE = (load_game_catalog,)
