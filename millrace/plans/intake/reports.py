"""Data quality checks for landed files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.labels import first_match
from millrace.functions.text import is_filled
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import compute_once, project
from millrace.plans.crime.tables import COUNTY_CRIME, COUNTY_PEOPLE
from millrace.plans.economy.tables import STOCK_HISTORY
from millrace.sources.csv_documents import (
    CsvFeed,
    parse_cell,
    parse_header_names,
    extract_record_lines,
)
from millrace.sources.documents import is_json

CSV_FEEDS = (STOCK_HISTORY, COUNTY_PEOPLE, COUNTY_CRIME)


def _is_csv() -> Column:
    return F.col("feed").isin([feed.name for feed in CSV_FEEDS])


def _case_by_csv_feed(build_expr: Callable[[CsvFeed], Column]) -> Column:
    return first_match(
        (F.col("feed") == feed.name, build_expr(feed)) for feed in CSV_FEEDS
    )


def _lines_without_id(feed: CsvFeed) -> Column:
    return F.filter(
        "lines", lambda line: parse_cell(feed.cells(line)[feed.id_column]).isNull()
    )


def csv_conformity(files: DataFrame, *, newest_only: bool = False) -> DataFrame:
    """Validate each CSV file, reporting its missing and extra columns, row count and null ID count."""
    files = files.filter(_is_csv())
    newest_files = newest_per_key(files, ["feed"], ["landed_at", "file_id"]).select(
        "file_id"
    )
    is_newest = F.col("file_id").isin(
        [file_id for (file_id,) in newest_files.collect()]
    )
    parsed_files = project(
        files.filter(is_newest) if newest_only else files,
        "file_id",
        "feed",
        header=parse_header_names("body"),
        lines=extract_record_lines("body"),
        expected=_case_by_csv_feed(lambda feed: F.lit(feed.named_columns)),
    )
    results = project(
        parsed_files,
        "file_id",
        "feed",
        is_newest=is_newest,
        missing_columns=F.sort_array(F.array_except("expected", "header")),
        extra_columns=F.sort_array(F.array_except("header", "expected")),
        row_count=F.size("lines").cast("bigint"),
        null_ids=F.size(_case_by_csv_feed(_lines_without_id)).cast("bigint"),
    )
    error_count = (
        F.size("missing_columns") + F.size("extra_columns") + F.col("null_ids")
    )
    return results.withColumn("is_valid", (error_count == 0) & (F.col("row_count") > 0))


def summarize_json_feed_health(files: DataFrame) -> DataFrame:
    """Return total, empty and malformed file counts per JSON feed, and when its latest valid file landed."""
    validated_files = compute_once(
        files.filter(~_is_csv()), "readable", is_json("body")
    )
    return validated_files.groupBy("feed").agg(
        row_count("files"),
        F.count_if(~is_filled("body")).alias("empty_files"),
        F.count_if(is_filled("body") & ~F.col("readable")).alias("unreadable_files"),
        F.max(F.when(F.col("readable"), F.col("landed_at"))).alias("last_readable_at"),
    )
