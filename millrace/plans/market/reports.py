"""Morning briefing reports on yesterday's prices and news and today's trending searches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import sum_if
from millrace.functions.dates import on_day
from millrace.functions.numbers import percent_change
from millrace.operators.joins import array_contains_join
from millrace.operators.ranking import newest_per_key, top_per_group
from millrace.operators.reshape import project, union_all
from millrace.operators.sequences import with_rank
from millrace.operators.summaries import count_by
from millrace.storage import materialize


def _yesterdays_bars(bars: DataFrame, today: date) -> DataFrame:
    """Return each ticker's most recently loaded bar for yesterday, with its open-to-close percent change."""
    yesterdays_bars = bars.filter(F.col("date") == today - timedelta(1))
    latest_bars = newest_per_key(yesterdays_bars, ["ticker"], ["loaded_at", "file_id"])
    return latest_bars.withColumn("percent_change", percent_change("open", "close"))


def _yesterdays_news(headlines: DataFrame, today: date) -> DataFrame:
    return headlines.filter(on_day("published_at", today - timedelta(1)))


def _todays_searches(searches: DataFrame, today: date) -> DataFrame:
    return searches.filter(on_day("start_date", today))


def compare_coverage_to_price_changes(
    headlines: DataFrame, bars: DataFrame, today: date, limit: int = 10
) -> DataFrame:
    """Return yesterday's most covered companies with their price changes, excluding those without a bar."""
    price_changes = _yesterdays_bars(bars, today).select(
        "ticker", "daily_range", "volume", "percent_change"
    )
    return (
        count_by(
            _yesterdays_news(headlines, today), ["ticker", "company"], "article_count"
        )
        .join(price_changes, "ticker")
        .orderBy(F.desc("article_count"), "ticker", "company")
        .limit(limit)
    )


def rank_mismatch(headlines: DataFrame, bars: DataFrame, today: date) -> DataFrame:
    """Compare each sector's coverage and performance ranks for yesterday. The highest value ranks first."""
    coverage = count_by(
        _yesterdays_news(headlines, today), ["category"], "num_articles"
    )
    performance = (
        _yesterdays_bars(bars, today)
        .groupBy("category")
        .agg(F.avg("percent_change").alias("avg_percent_change"))
    )
    sector_metrics = union_all([coverage, performance]).withColumn(
        "is_news", F.isnotnull("num_articles")
    )
    metric = F.coalesce("num_articles", "avg_percent_change")
    return (
        with_rank(
            materialize(sector_metrics), "rank", [metric.isNull(), -metric], ["is_news"]
        )
        .groupBy("category")
        .agg(
            F.max("num_articles").alias("num_articles"),
            sum_if(F.col("is_news"), "rank").alias("news_rank"),
            F.max("avg_percent_change").alias("avg_percent_change"),
            sum_if(~F.col("is_news"), "rank").alias("perf_rank"),
        )
        .dropna(subset=["news_rank", "perf_rank"])
        .withColumn("rank_mismatch", F.abs(F.col("news_rank") - F.col("perf_rank")))
    )


def join_searches_by_sector(
    searches: DataFrame, bars: DataFrame, today: date
) -> DataFrame:
    """Join today's searches to stocks whose sector matches one of the search categories, ignoring case."""
    todays_searches = _todays_searches(searches, today).select(
        "file_id", "query", "categories"
    )
    stocks = project(
        _yesterdays_bars(bars, today),
        "ticker",
        stock_category="category",
        percent_change="percent_change",
    )
    categories = F.transform("categories", lambda category: F.lower(F.trim(category)))
    return array_contains_join(
        todays_searches, stocks, categories, F.lower("stock_category")
    ).drop("categories")


def get_shortest_trending_search(searches: DataFrame, today: date) -> DataFrame:
    """Return the search that trended for the shortest time today, breaking ties by earliest start."""
    return (
        _todays_searches(searches, today)
        .dropna(subset="time_active_minutes")
        .select(
            "query", "categories", "time_active_minutes", "search_volume", "start_date"
        )
        .orderBy(
            "time_active_minutes", "start_date", "query", "search_volume", "categories"
        )
        .limit(1)
    )


def get_top_sources(headlines: DataFrame) -> DataFrame:
    """Return the source with the most articles for each sector, breaking ties by source name."""
    counts = count_by(headlines, ["category", "source"], "article_count")
    return top_per_group(counts, ["category"], [F.desc("article_count"), "source"], 1)
