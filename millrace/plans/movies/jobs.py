"""Job that loads the now-playing and top-rated movie tables."""

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.movies import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_movies(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Stage cleaned movies as JSON Lines, overwrite each group's table from them, and return the union."""
    groups = replace_tables(
        lake,
        warehouse,
        tables.now_playing,
        tables.top_rated,
        through=Warehouse.export_json,
    )
    return tables.movies(*groups)


ROUTINE = (load_movies,)
