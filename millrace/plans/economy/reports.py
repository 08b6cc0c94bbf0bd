"""Reports comparing asset prices and employment with inflation. ``prices`` is the output of ``asset_prices``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count, time_of_peak
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import project


def compare_monthly_prices_to_inflation(prices: DataFrame, cpi: DataFrame) -> DataFrame:
    """Return each asset's average and maximum price for every month that has a CPI value."""
    monthly_prices = prices.groupBy("asset_type", "symbol", "month").agg(
        row_count("price_count"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        time_of_peak("price", F.to_date("priced_at")).alias("max_date"),
    )
    return lookup_join(monthly_prices, cpi, ["month"]).select(
        *monthly_prices.columns, "cpi_value"
    )


def join_price_index(prices: DataFrame, cpi: DataFrame) -> DataFrame:
    """Join each price to the CPI value for its month."""
    return lookup_join(prices, cpi, ["month"]).drop("month")


def compute_daily_changes(stocks: DataFrame) -> DataFrame:
    """Compute the open-to-close price change for each trading day."""
    change = F.col("price") - F.col("open")
    return project(
        stocks, "symbol", "priced_at", "open", close="price", daily_change=change
    )


def get_highest_closes(stocks: DataFrame) -> DataFrame:
    """Return each stock's highest closing price and the first date it was reached."""
    return stocks.groupBy("symbol").agg(
        time_of_peak("price", F.to_date("priced_at")).alias("date"),
        F.max("price").alias("close"),
    )


def compare_stocks_to_coins(
    prices: DataFrame, ticker: str | None = None, coin: str | None = None
) -> DataFrame:
    """Return average stock and coin prices for months that have both, optionally filtered by ticker or coin."""

    def avg_price(asset_type: str, symbol: str | None) -> Column:
        matches_type = F.col("asset_type") == asset_type
        return F.avg(
            F.when(
                matches_type & (F.col("symbol") == symbol) if symbol else matches_type,
                F.col("price"),
            )
        )

    averages = avg_price("stock", ticker).alias("avg_stock_close"), avg_price(
        "coin", coin
    ).alias("avg_coin_price")
    return prices.groupBy("month").agg(*averages).dropna()


def join_labor_indicators(
    employment: DataFrame, cpi: DataFrame, unemployment: DataFrame
) -> DataFrame:
    """Join employment by industry to the CPI and unemployment rate, keeping periods present in all three."""
    join_keys = ["year", "period"]
    return lookup_join(employment, cpi.join(unemployment, join_keys), join_keys).select(
        "series_id",
        *join_keys,
        "month",
        "industry",
        "employment_level",
        "cpi_value",
        "unemployment_rate"
    )
