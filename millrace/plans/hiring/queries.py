"""Query entry points for hiring loads and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.hiring import jobs, reports, tables

REPORT_MONTH = f"{REPORT_DATE:%Y-%m}"


def job_postings_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream files from all three job boards and return the postings table."""
    return run_in_scratch(jobs.stream_job_postings, spark, lake_dir).drop("file_id")


def job_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count and mean advertised salary per company, board, category and month."""
    return reports.compute_monthly_trend(tables.postings.read(spark, data_dir))


def job_top_companies(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the ten companies with the most postings per category in the given month."""
    return reports.get_top_companies(tables.postings.read(spark, data_dir), month)


def job_companies_this_week(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Count postings per company over the past week."""
    return reports.count_past_week_by_company(
        tables.postings.read(spark, data_dir), today
    )


def job_boards_this_month(
    spark: SparkSession, data_dir: str, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Count postings per board in the given month."""
    return reports.count_month_by_board(tables.postings.read(spark, data_dir), month)


def job_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starting salary ranges per category, job type and pay period."""
    return reports.compute_salary_ranges(tables.postings.read(spark, data_dir))
