"""News articles from three providers, with normalized text and sentiment scores."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from millrace.datasets import dataset
from millrace.functions.sentiment import NEWS_MODEL, word_list_score
from millrace.functions.text import normalize_text
from millrace.operators.reshape import compute_once
from millrace.sources.documents import Feed, read_records
from millrace.sources.fields import instant, text
from millrace.sources.lake import FILES_TABLE

TEXT_COLUMNS = ("title", "description")
SENTIMENT_SOURCE_COLUMNS = {f"{column}_sentiment": column for column in TEXT_COLUMNS}


def _build_news_feed(name: str, records_path: str, published_field: str) -> Feed:
    return Feed(
        name,
        records_path,
        {
            **{column: text(column) for column in TEXT_COLUMNS},
            "published_at": instant(published_field),
        },
    )


NEWS_FEEDS = (
    _build_news_feed("news_a", "results", "pubDate"),
    _build_news_feed("news_b", "articles", "publishedAt"),
    _build_news_feed("news_c", "data", "published_at"),
)


@dataset("news_articles", FILES_TABLE, cluster_by=("published_at",))
def articles(files: DataFrame) -> DataFrame:
    """Return all articles, including duplicates, with normalized text and the provider as ``source``."""
    records = compute_once(
        read_records(files, *NEWS_FEEDS), "published_at"
    ).withColumnRenamed("feed", "source")
    return records.select(
        "source",
        *[normalize_text(column).alias(column) for column in TEXT_COLUMNS],
        "published_at",
    )


def with_sentiment(rows: DataFrame, score_fn: Callable[[str], Column]) -> DataFrame:
    """Add ``title_sentiment`` and ``description_sentiment`` columns computed by ``score_fn``."""
    return rows.withColumns(
        {name: score_fn(column) for name, column in SENTIMENT_SOURCE_COLUMNS.items()}
    )


@dataset("news_sentiment", articles)
def sentiment(rows: DataFrame) -> DataFrame:
    """Score article sentiment using positive and negative word lists."""
    return with_sentiment(rows, word_list_score)


@dataset("news_polarity", articles, cluster_by=("published_at",))
def polarity(rows: DataFrame) -> DataFrame:
    """Score article sentiment using the weighted model, which accounts for emphasis and negation."""
    return with_sentiment(rows, NEWS_MODEL.score)
