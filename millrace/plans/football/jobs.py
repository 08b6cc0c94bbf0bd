"""Load jobs for the football tables."""

from pyspark.sql import DataFrame

from millrace.loads import append_new_files, replace_tables
from millrace.plans.football import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_clubs_and_matches(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Replace the club season and match tables, staging them as CSV with nested columns serialized to JSON."""
    return replace_tables(
        lake,
        warehouse,
        tables.club_seasons,
        tables.matches,
        through=Warehouse.export_csv,
    )[0]


def append_betting_events(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append one row per newly landed betting event, and return the quotes for all stored events."""
    return tables.quotes(
        append_new_files(lake, warehouse, tables.betting_events, tables.MATCH_ODDS)
    )


ROUTINE = (load_clubs_and_matches, append_betting_events)
