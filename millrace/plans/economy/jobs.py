"""Load jobs for the price and labor tables."""

from functools import partial

from pyspark.sql import DataFrame

from millrace.loads import replace_tables
from millrace.plans.economy import reports, tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake


def load_asset_prices(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stock, coin and CPI tables and their CSV exports, and return monthly prices."""
    stocks, coins, cpi = replace_tables(
        lake,
        warehouse,
        tables.stock_prices,
        tables.coin_prices,
        tables.price_index,
        through=Warehouse.export_csv,
    )
    return reports.compare_monthly_prices_to_inflation(
        tables.asset_prices(stocks, coins), cpi
    )


def load_labor_series(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the employment, consumer price and unemployment tables and return them joined on period."""
    (labor_values,) = replace_tables(lake, warehouse, tables.labor_values)
    indicators = (tables.employment, tables.consumer_prices, tables.unemployment)
    tasks = [
        partial(indicator.replace, warehouse, indicator(labor_values))
        for indicator in indicators
    ]
    return reports.join_labor_indicators(*run_together(lake.spark, *tasks))


ROUTINE = (load_asset_prices, load_labor_series)
