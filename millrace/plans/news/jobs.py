"""Jobs that load the article tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import matches_pattern
from millrace.functions.sentiment import NEWS_MODEL
from millrace.loads import append_new_files
from millrace.plans.news import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.files import read_csv
from millrace.sources.lake import Lake


def append_news_articles(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Stage newly landed articles as CSV, then append them to the article table using an inferred schema."""
    return append_new_files(
        lake,
        warehouse,
        tables.articles,
        *tables.NEWS_FEEDS,
        through=Warehouse.export_inferred_csv,
    )


def _read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    raw_entries = read_csv(spark, path, "word string, polarity double")
    valid_entries = raw_entries.filter(
        matches_pattern("word", r"\S+") & F.col("polarity").between(-1, 1)
    )
    if valid_entries.isEmpty():
        raise ValueError(f"{path} must list single words, each with its polarity.")
    return valid_entries


def score_news_articles(
    lake: Lake, warehouse: Warehouse, *, lexicon: str | None = None
) -> DataFrame:
    """Score cleaned articles with the polarity model and overwrite the polarity table.

    ``lexicon`` is the path to a CSV file of words and polarities (-1 to 1) that replaces the built-in lexicon.
    """
    articles = tables.articles.derive(lake)
    if lexicon:
        scored_articles = NEWS_MODEL.scored_by(
            _read_lexicon(lake.spark, lexicon),
            articles,
            tables.SENTIMENT_SOURCE_COLUMNS,
        )
    else:
        scored_articles = tables.polarity(articles)
    return tables.polarity.replace(warehouse, scored_articles)


ROUTINE = (append_news_articles, score_news_articles)
