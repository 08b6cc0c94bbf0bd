"""Entry points for culture load jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.culture import jobs, reports, tables


def culture_works_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return books, artworks and music from 1950 onward."""
    return run_in_scratch(jobs.append_culture_works, spark, lake_dir)


def creator_combinations(
    spark: SparkSession, data_dir: str, *, year: int = 2020
) -> DataFrame:
    """Return the ten most productive combinations of author, visual artist and musician in the given year."""
    return reports.get_top_combinations(tables.works.read(spark, data_dir), year)


def cross_medium_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creator names that appear in two media."""
    return reports.find_cross_medium_names(tables.works.read(spark, data_dir))


def culture_year_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize book, artwork and music output per year."""
    return reports.summarize_output_by_year(tables.works.read(spark, data_dir))


def books_of_busy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten books published in the years with the most artworks and music."""
    return reports.books_of_busy_years(tables.works.read(spark, data_dir))
