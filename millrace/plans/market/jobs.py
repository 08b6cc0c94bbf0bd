"""Streaming jobs that stage newly landed market files as JSON Lines and append them to their tables."""

from functools import partial

from pyspark.sql import DataFrame

from millrace.loads import append_new_files, replace_tables
from millrace.plans import Job
from millrace.plans.market import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def _append_bars(lake: Lake, warehouse: Warehouse) -> DataFrame:
    return append_new_files(
        lake,
        warehouse,
        tables.landed_bars,
        tables.STOCKS,
        through=Warehouse.export_json,
    )


def _append_headlines(lake: Lake, warehouse: Warehouse) -> DataFrame:
    target = tables.landed_headlines
    return append_new_files(
        lake, warehouse, target, tables.COMPANY_NEWS, through=Warehouse.export_json
    )


def _run(lake: Lake, warehouse: Warehouse, *jobs: Job) -> list[DataFrame]:
    return run_together(lake.spark, *[partial(job, lake, warehouse) for job in jobs])


def stream_stock_bars(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append newly landed daily bars, refresh the sector table, and return all bars with their sector."""
    return tables.stock_bars(*_run(lake, warehouse, _append_bars, load_sectors))


def stream_company_news(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append newly landed headlines, refresh the sector table, and return all headlines with their sector."""
    return tables.headlines(*_run(lake, warehouse, _append_headlines, load_sectors))


def stream_hot_searches(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append newly landed trending searches to the search table."""
    return append_new_files(
        lake,
        warehouse,
        tables.searches,
        tables.HOT_SEARCHES,
        through=Warehouse.export_json,
    )


def load_sectors(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ticker-to-sector lookup table."""
    return replace_tables(lake, warehouse, tables.sectors)[0]


def refresh_market(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Refresh bars, sectors, headlines and searches, and return the bars with their sector."""
    bars, sectors, *_ = _run(
        lake,
        warehouse,
        _append_bars,
        load_sectors,
        _append_headlines,
        stream_hot_searches,
    )
    return tables.stock_bars(bars, sectors)


ROUTINE = (refresh_market,)
