"""Stock bars, company headlines and trending searches.

Sectors are joined at read time so that late-arriving or corrected sectors also apply to historical rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.nested import or_no_items
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once, drop_nulls, project
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import each, epoch, instant, number, text, map_field, whole
from millrace.sources.lake import FILES_TABLE

DEFAULT_SECTOR = "Other"

SECTORS = Feed(
    "sectors",
    records="",
    fields={"ticker": text("ticker"), "category": text("category")},
)

STOCKS = Feed(
    "stocks",
    records=None,
    fields={
        "ticker": text("ticker"),
        "date": map_field(epoch("results[0].t", per_second=1000), F.to_date),
        "open": number("results[0].o"),
        "high": number("results[0].h"),
        "low": number("results[0].l"),
        "close": number("results[0].c"),
        "volume": whole("results[0].v"),
    },
)

COMPANY_NEWS = Feed(
    "company_news",
    records="",
    fields={
        "company": text("company"),
        "ticker": text("ticker"),
        "title": text("title"),
        "source": text("source"),
        "url": text("url"),
        "published_at": instant("publishedAt"),
    },
)

HOT_SEARCHES = Feed(
    "hot_searches",
    records="trends",
    fields={
        "position": whole("position"),
        "query": text("query"),
        "search_volume": number("search_volume"),
        "start_date": instant("start_date"),
        "time_active_minutes": number("time_active_minutes"),
        "categories": map_field(each("categories", text()), or_no_items),
        "keywords": map_field(each("keywords", text()), or_no_items),
    },
)


@dataset("market_sectors", FILES_TABLE)
def sectors(files: DataFrame) -> DataFrame:
    """Return the latest sector for each tracked ticker."""
    return newest_per_key(read_records(files, SECTORS), ["ticker"], FILE_ORDER).select(
        *SECTORS.fields
    )


def _with_sector(df: DataFrame, watched: DataFrame) -> DataFrame:
    return lookup_join(df, watched, ["ticker"], "left").fillna(
        {"category": DEFAULT_SECTOR}
    )


@dataset("market_bars", FILES_TABLE, cluster_by=("date", "ticker"))
def landed_bars(files: DataFrame) -> DataFrame:
    """Parse the first bar from each file, dropping rows with a null ticker or date."""
    bars = drop_nulls(read_records(files, STOCKS), "ticker", "date")
    return project(
        bars,
        "file_id",
        *STOCKS.fields,
        daily_range=F.col("high") - F.col("low"),
        loaded_at="landed_at"
    )


@dataset("market_headlines", FILES_TABLE, cluster_by=("published_at",))
def landed_headlines(files: DataFrame) -> DataFrame:
    """Parse articles, dropping rows with a null company, ticker, title or publication time."""
    articles = drop_nulls(
        read_records(files, COMPANY_NEWS), "company", "ticker", "title", "published_at"
    )
    return articles.select("file_id", *COMPANY_NEWS.fields)


@dataset("market_stocks", landed_bars, sectors)
def stock_bars(bars: DataFrame, watched: DataFrame) -> DataFrame:
    """Enrich each bar with its ticker's current sector."""
    return _with_sector(bars, watched).select(
        "file_id", *STOCKS.fields, "daily_range", "category", "loaded_at"
    )


@dataset("market_news", landed_headlines, sectors)
def headlines(articles: DataFrame, watched: DataFrame) -> DataFrame:
    """Enrich each headline with its ticker's current sector."""
    return _with_sector(articles, watched).select(*articles.columns, "category")


@dataset("market_searches", FILES_TABLE, cluster_by=("start_date",))
def searches(files: DataFrame) -> DataFrame:
    """Parse trending searches. Invalid fields become null or an empty array, and the row is kept."""
    return compute_once(read_records(files, HOT_SEARCHES), "start_date").select(
        "file_id", *HOT_SEARCHES.fields
    )
