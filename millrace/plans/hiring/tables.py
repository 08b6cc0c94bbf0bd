"""Postings from three job boards, conformed to a common schema."""

from pyspark.sql import DataFrame

from millrace.datasets import dataset
from millrace.functions.text import format_money_range
from millrace.sources.documents import Feed, read_records
from millrace.sources.fields import text, whole
from millrace.sources.lake import FILES_TABLE

BOARDS = (
    Feed(
        "jobs_a",
        records="",
        fields={
            "job_title": text("title"),
            "job_description": text("description"),
            "job_url": text("redirect_url"),
            "posted_date": text("created"),
            "job_category": text("category.label"),
            "job_type": text("contract_time"),
            "company_name": text("company.display_name"),
            "salary": lambda job: format_money_range(
                whole("salary_min")(job), whole("salary_max")(job)
            ),
        },
    ),
    Feed(
        "jobs_b",
        records="",
        fields={
            "job_title": text("title"),
            "job_description": text("snippet"),
            "job_url": text("link"),
            "posted_date": text("updated"),
            "job_category": text("type"),
            "job_type": text("type"),
            "company_name": text("company"),
            "salary": text("salary"),
        },
    ),
    Feed(
        "jobs_c",
        records="",
        fields={
            "job_title": text("name"),
            "job_description": text("contents"),
            "job_url": text("refs.landing_page"),
            "posted_date": text("publication_date"),
            "job_category": text("categories[0].name"),
            "company_name": text("company.name"),
        },
    ),
)


@dataset("job_postings", FILES_TABLE)
def postings(files: DataFrame) -> DataFrame:
    """Return all postings, including duplicates, with their ``file_id`` and the board name as ``source``."""
    records = read_records(files, *BOARDS).withColumnRenamed("feed", "source")
    return records.select("file_id", "source", *BOARDS[0].fields)
