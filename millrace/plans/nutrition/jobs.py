"""Load jobs for the food and exercise tables."""

from functools import partial

from pyspark.sql import DataFrame

from millrace.loads import append_new_files
from millrace.plans.nutrition import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def append_foods(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append new foods and food logs to their tables via CSV staging, and export the distinct lookup terms."""
    append = partial(append_new_files, lake, warehouse, through=Warehouse.export_csv)
    foods, _ = run_together(
        lake.spark,
        lambda: append(tables.foods, tables.FOODS),
        lambda: append(tables.food_logs, tables.FOOD_LOGS),
    )
    warehouse.export_csv(
        "food_lookup_terms", foods.select("lookup_term").dropna().distinct()
    )
    return foods


def append_exercises(
    lake: Lake, warehouse: Warehouse, *, language: int = tables.ENGLISH_LANGUAGE_ID
) -> DataFrame:
    """Append newly landed exercises in the given language to their table via CSV staging."""
    return append_new_files(
        lake,
        warehouse,
        tables.exercises,
        tables.EXERCISES,
        through=Warehouse.export_csv,
        language=language,
    )


ROUTINE = (append_foods, append_exercises)
