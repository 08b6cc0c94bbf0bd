"""Query entry points for economy loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.economy import jobs, reports, tables


def asset_prices_vs_inflation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load stock and coin prices and return each asset's monthly prices with the CPI."""
    return run_in_scratch(jobs.load_asset_prices, spark, lake_dir)


def labor_indicators_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the labor series and return monthly employment by industry with the CPI and unemployment rate."""
    return run_in_scratch(jobs.load_labor_series, spark, lake_dir)


def asset_prices_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock closing price and coin price with the CPI for its month."""
    prices = tables.asset_prices.read(spark, data_dir)
    return reports.join_price_index(prices, tables.price_index.read(spark, data_dir))


def stock_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-to-close price change for each stock and trading day."""
    return reports.compute_daily_changes(tables.stock_prices.read(spark, data_dir))


def stock_highest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's highest closing price."""
    return reports.get_highest_closes(tables.stock_prices.read(spark, data_dir))


def stocks_vs_coins_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    coin: str | None = None
) -> DataFrame:
    """Compare average stock and coin prices by month."""
    return reports.compare_stocks_to_coins(
        tables.asset_prices.read(spark, data_dir), ticker, coin
    )
