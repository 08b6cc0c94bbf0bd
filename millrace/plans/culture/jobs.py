"""Load job for the book, artwork and music tables."""

from functools import partial

from pyspark.sql import DataFrame

from millrace.loads import append_new_files
from millrace.plans.culture import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def append_culture_works(
    lake: Lake, warehouse: Warehouse, *, first_year: int = tables.FIRST_YEAR
) -> DataFrame:
    """Append newly landed works to the table for their medium, and return the union of the three tables."""
    append = partial(append_new_files, lake, warehouse, first_year=first_year)
    loaded_tables = run_together(
        lake.spark,
        lambda: append(tables.books, tables.LIBRARY_WORKS),
        lambda: append(tables.artworks, tables.ARTWORKS),
        lambda: append(tables.music, tables.RECORDINGS),
    )
    return tables.works(*loaded_tables)


ROUTINE = (append_culture_works,)
