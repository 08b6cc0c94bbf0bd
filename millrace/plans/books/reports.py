"""Reports on bestsellers enriched from both catalogues.

Each catalogue has one row per book and ingest date. Reports use each book's latest row so that joins never
fan out bestseller entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.labels import bucket
from millrace.functions.numbers import first_nonzero
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_key, oldest_per_key, top_per_group
from millrace.operators.reshape import project
from millrace.operators.summaries import compare_cohorts
from millrace.plans.books.tables import BESTSELLERS
from millrace.storage import materialize

# Inclusive upper bound of each page count bucket.
PAGE_RANGES = {
    100: "0-100",
    200: "101-200",
    300: "201-300",
    400: "301-400",
    500: "401-500",
}


def _latest_per_isbn(catalogue: DataFrame, *columns: str) -> DataFrame:
    return newest_per_key(catalogue, ["isbn13"], ["ingest_date"]).select(
        "isbn13", *columns
    )


def _with_edition(books: DataFrame, editions: DataFrame) -> DataFrame:
    """Add the edition's subjects, and fall back to its page count when ``page_count`` is null or zero."""
    joined = lookup_join(
        books,
        _latest_per_isbn(editions, "subjects", "number_of_pages"),
        ["isbn13"],
        "left",
    )
    return joined.withColumn(
        "page_count", first_nonzero("page_count", "number_of_pages")
    )


def _with_availability(books: DataFrame) -> DataFrame:
    is_for_sale = F.col("list_price").isNotNull() | F.col("buy_link").isNotNull()
    return books.withColumn(
        "is_available", is_for_sale | F.col("epub_available").eqNullSafe(True)
    )


def _build_book_summary(
    bestsellers: DataFrame, volumes: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return one row per book in the retail catalogue, with its page count and bestseller statistics."""
    bestseller_stats = bestsellers.groupBy("isbn13").agg(
        F.min("rank").alias("best_rank"),
        F.max("weeks_on_list").alias("max_weeks_on_list"),
    )
    latest = _latest_per_isbn(
        volumes, "title", "categories", "average_rating", "ratings_count", "page_count"
    )
    return _with_edition(latest, editions).join(bestseller_stats, "isbn13", "left")


def build_profiles(
    bestsellers: DataFrame, volumes: DataFrame, editions: DataFrame
) -> DataFrame:
    """Enrich every bestseller entry with subjects, ratings, price, page count and availability where known."""
    volume_columns = [
        "categories",
        "average_rating",
        "ratings_count",
        "list_price",
        "epub_available",
        "page_count",
    ]
    entries = lookup_join(
        bestsellers,
        _latest_per_isbn(volumes, *volume_columns, "buy_link"),
        ["isbn13"],
        "left",
    )
    return _with_availability(_with_edition(entries, editions)).select(
        *BESTSELLERS.keys,
        "weeks_on_list",
        "title",
        "author",
        "subjects",
        *volume_columns,
        "is_available",
    )


def get_available_bestsellers(
    bestsellers: DataFrame, volumes: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the newest, best-ranked entries that are for sale or in EPUB, with sale and access details."""
    offers = _latest_per_isbn(
        volumes, "list_price", "buy_link", "epub_available", "sale_info", "access_info"
    )
    entries = lookup_join(
        bestsellers, _with_availability(offers).filter("is_available"), ["isbn13"]
    )
    return project(
        entries.orderBy(
            F.desc("bestseller_date"), "rank", "isbn13", "list_name", "ingest_date"
        ).limit(limit),
        *BESTSELLERS.keys,
        "title",
        "author",
        "list_price",
        "buy_link",
        "epub_available",
        currency=F.get_json_object("sale_info", "$.listPrice.currencyCode"),
        saleability=F.get_json_object("sale_info", "$.saleability"),
        viewability=F.get_json_object("access_info", "$.viewability"),
    )


def _latest_work(catalogue: DataFrame, date_column: str, prefix: str) -> DataFrame:
    works = catalogue.select(F.explode("authors").alias("author"), "title", date_column)
    latest = top_per_group(works, ["author"], [F.desc(date_column), "title"], 1)
    return latest.withColumnsRenamed(
        {"title": f"{prefix}_title", date_column: f"{prefix}_date"}
    )


def get_author_debuts(
    bestsellers: DataFrame, volumes: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return each author's earliest first-week entry and their latest work in each catalogue.

    Publication dates are strings, so they are compared lexicographically.
    """
    new_entries = bestsellers.filter(F.col("weeks_on_list") == 1)
    debuts = oldest_per_key(
        new_entries, ["author"], ["bestseller_date", "title", "isbn13"]
    )
    return (
        project(
            debuts,
            "author",
            "isbn13",
            first_bestseller_date="bestseller_date",
            book_title="title",
        )
        .join(_latest_work(editions, "publish_date", "edition"), "author", "left")
        .join(_latest_work(volumes, "published_date", "volume"), "author", "left")
    )


def get_top_rated_books(
    bestsellers: DataFrame,
    volumes: DataFrame,
    editions: DataFrame,
    genre: str,
    limit: int = 100,
) -> DataFrame:
    """Return the top-rated books with a category that contains ``genre`` (case-insensitive)."""
    return (
        _build_book_summary(bestsellers, volumes, editions)
        .filter(
            F.exists(
                "categories", lambda category: F.lower(category).contains(genre.lower())
            )
        )
        .orderBy(F.desc("average_rating"), F.desc("ratings_count"), "isbn13")
        .limit(limit)
        .drop("categories", "subjects", "number_of_pages")
    )


def summarize_success_by_length(
    bestsellers: DataFrame, volumes: DataFrame, editions: DataFrame
) -> DataFrame:
    """Aggregate weeks on bestseller lists and reader ratings by page count bucket."""
    return (
        _build_book_summary(bestsellers, volumes, editions)
        .dropna(subset="page_count")
        .groupBy(bucket("page_count", PAGE_RANGES, ">500").alias("page_range"))
        .agg(
            row_count("number_of_books"),
            F.avg("max_weeks_on_list").alias("avg_weeks_on_list"),
            F.avg("average_rating").alias("avg_rating"),
            F.sum("ratings_count").alias("total_ratings"),
        )
    )


def compare_newest_to_rest(entries: DataFrame, num_newcomers: int = 3) -> DataFrame:
    """Compare the average rating and page count of each category's newest entries with the rest.

    ``entries`` is the output of ``build_profiles``. Categories with fewer than two distinct titles are excluded.
    """
    measures = ["average_rating", "page_count"]
    rated_entries = entries.dropna(subset=measures).select(
        F.explode("categories").alias("category"),
        "isbn13",
        "title",
        "weeks_on_list",
        *measures,
    )
    title_count = F.count_distinct("title").alias("num_books")
    order_by = ["weeks_on_list", "isbn13"]
    cohorts = compare_cohorts(
        materialize(rated_entries),
        ["category"],
        order_by,
        num_newcomers,
        measures,
        title_count,
    )
    return project(
        cohorts.filter(F.col("num_books") > 1),
        "category",
        "num_books",
        avg_rating_newcomers="first_average_rating",
        avg_rating_veterans="rest_average_rating",
        avg_pages_newcomers="first_page_count",
        avg_pages_veterans="rest_page_count",
    )
