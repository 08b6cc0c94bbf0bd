"""Jobs that load the daily mobility tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_whole
from millrace.functions.text import is_filled
from millrace.loads import replace_table_strict
from millrace.operators.reshape import union_all
from millrace.plans.mobility import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.files import read_csv
from millrace.sources.lake import SCHEMAS, Lake


def export_ridership(
    lake: Lake,
    warehouse: Warehouse,
    *,
    borough: str = tables.BOROUGH,
    start: datetime = tables.RIDERSHIP_START,
    single_file: bool = False,
) -> DataFrame:
    """Export a borough's daily ridership as CSV, overwriting the previous export."""
    daily_totals = tables.daily_ridership(lake.table("ridership_hours"), borough, start)
    return warehouse.export_csv(
        tables.daily_ridership.name, daily_totals, single_file=single_file
    )


def export_traffic(
    lake: Lake,
    warehouse: Warehouse,
    *,
    borough: str = tables.BOROUGH,
    first_year: int = tables.TRAFFIC_FIRST_YEAR,
) -> DataFrame:
    """Export a borough's daily traffic volume as CSV sorted by date, overwriting the previous export."""
    daily_totals = tables.daily_traffic(
        lake.table("traffic_counts"), borough, first_year
    )
    return warehouse.export_csv(tables.daily_traffic.name, daily_totals.orderBy("date"))


def load_mobility(
    lake: Lake, warehouse: Warehouse, *, ridership_shards: str | None = None
) -> DataFrame:
    """Overwrite the ridership, traffic and weather tables, and return them joined on date.

    Ridership is read from CSV shards with columns ``date, ridership``. Pass ``ridership_shards`` to use shards
    exported by other runs; otherwise a new export is created. Ridership for the same date is summed across shards.
    """

    def load_ridership() -> DataFrame:
        if ridership_shards is None:
            export_ridership(lake, warehouse)
        path = ridership_shards or warehouse.path("csv", tables.daily_ridership.name)
        shards = read_csv(
            lake.spark, path, f"date date, ridership {tables.EXACT_COUNT_TYPE}"
        )
        return tables.daily_ridership.replace(
            warehouse, tables.sum_ridership_by_date(shards)
        )

    loaded_tables = run_together(
        lake.spark,
        load_ridership,
        lambda: tables.daily_traffic.replace(
            warehouse, export_traffic(lake, warehouse)
        ),
        lambda: tables.daily_weather.replace(
            warehouse, tables.daily_weather.derive(lake)
        ),
    )
    return tables.mobility_days(*loaded_tables)


def rehearse_traffic_reloads(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Run three strict loads to show that a failed reload leaves the typed traffic counts table unchanged.

    The inputs are, in order: rows with a valid or blank volume, all rows, and rows with a valid volume. Each load's
    status and the resulting table metrics are exported as JSON and returned.
    """
    counts = lake.table("traffic_counts")
    table = warehouse.table("typed_traffic_counts")
    schema = SCHEMAS["traffic_counts"].replace("vol string", "vol bigint")
    has_volume = parse_whole("vol").isNotNull()
    reports = []
    for load_number, predicate in enumerate(
        [has_volume | ~is_filled("vol"), F.lit(True), has_volume], 1
    ):
        result = replace_table_strict(counts.filter(predicate), schema, table)
        report = table.read(schema).agg(
            F.lit(load_number).cast("bigint").alias("load_number"),
            F.lit(result.status).alias("status"),
            F.lit(result.input_rows).cast("bigint").alias("input_rows"),
            F.count("*").alias("table_rows"),
            F.sum("vol").alias("total_vol"),
            F.lit(result.cause).cast("string").alias("cause"),
        )
        reports.append(warehouse.export_json("traffic_reloads", report, load_number))
    return union_all(reports)


ROUTINE = (load_mobility,)
