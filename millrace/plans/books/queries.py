"""Entry points for book load jobs and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.books import jobs, reports, tables
from millrace.sources.lake import MESSAGES_TABLE, read_raw_table


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.read(spark, data_dir)
        for table in (tables.bestsellers, tables.volumes, tables.editions)
    ]


def bestseller_stream_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all bestseller list messages and return the upserted table."""
    return run_in_scratch(
        partial(jobs.stream_books, topic="bestsellers"), spark, lake_dir
    )


def book_volume_stream_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all retail catalogue messages and return the upserted table."""
    return run_in_scratch(partial(jobs.stream_books, topic="volumes"), spark, lake_dir)


def book_edition_stream_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all library catalogue messages and return the upserted table."""
    return run_in_scratch(partial(jobs.stream_books, topic="editions"), spark, lake_dir)


def book_warehouse_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all three topics and return received, skipped and stored counts per topic and day."""
    return run_in_scratch(jobs.stream_all_books, spark, lake_dir)


def bestseller_isbn_list(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the bestseller ISBNs to look up in the catalogues."""
    return tables.extract_bestseller_isbns(
        read_raw_table(spark, lake_dir, MESSAGES_TABLE)
    )


def bestseller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bestseller entry, enriched from both catalogues."""
    return reports.build_profiles(*_read_tables(spark, data_dir))


def bestseller_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent entries for available bestsellers, with sale and access details."""
    return reports.get_available_bestsellers(
        tables.bestsellers.read(spark, data_dir), tables.volumes.read(spark, data_dir)
    )


def emerging_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's bestseller debut and their latest work in each catalogue."""
    return reports.get_author_debuts(*_read_tables(spark, data_dir))


def top_rated_fiction(
    spark: SparkSession, data_dir: str, *, genre: str = "fiction"
) -> DataFrame:
    """Return the 100 top-rated books in a genre, with their bestseller statistics."""
    return reports.get_top_rated_books(*_read_tables(spark, data_dir), genre)


def book_length_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weeks on bestseller lists and ratings by book length."""
    return reports.summarize_success_by_length(*_read_tables(spark, data_dir))


def book_newcomers_vs_veterans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating and page count of each category's three newest entries with the rest."""
    return reports.compare_newest_to_rest(bestseller_profiles(spark, data_dir))
