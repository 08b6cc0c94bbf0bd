"""Market loads and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.market import jobs, reports, tables


def _read_news_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.headlines.read(spark, data_dir), tables.stock_bars.read(
        spark, data_dir
    )


def market_stocks_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all landed bars and return the stock table."""
    return run_in_scratch(jobs.stream_stock_bars, spark, lake_dir)


def market_news_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all landed headlines and return the news table."""
    return run_in_scratch(jobs.stream_company_news, spark, lake_dir)


def market_searches_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all landed trending searches and return the search table."""
    return run_in_scratch(jobs.stream_hot_searches, spark, lake_dir)


def news_coverage_vs_volatility(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return yesterday's top ten companies by article count, with their price changes."""
    return reports.compare_coverage_to_price_changes(
        *_read_news_and_bars(spark, data_dir), today
    )


def sector_rank_mismatch(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Compare each sector's news coverage rank with its price performance rank for yesterday."""
    return reports.rank_mismatch(*_read_news_and_bars(spark, data_dir), today)


def search_sector_matches(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Join today's trending searches to yesterday's price changes for stocks in matching sectors."""
    searches = tables.searches.read(spark, data_dir)
    return reports.join_searches_by_sector(
        searches, tables.stock_bars.read(spark, data_dir), today
    )


def shortest_search_today(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return the search that trended for the shortest time today."""
    return reports.get_shortest_trending_search(
        tables.searches.read(spark, data_dir), today
    )


def top_source_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news source with the most articles for each sector."""
    return reports.get_top_sources(tables.headlines.read(spark, data_dir))
