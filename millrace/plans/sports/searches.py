"""Parse search interest and related queries from API responses keyed by keyword."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_instant, parse_percent, parse_whole
from millrace.functions.text import is_filled
from millrace.operators.reshape import project, unpivot_arrays, zip_lists
from millrace.operators.validation import (
    ValidationResult,
    with_rejection_reason,
    readable,
    required,
    rule,
    split_valid_rejected,
)
from millrace.sources.documents import Feed, parse_documents, read_records
from millrace.sources.fields import Node, each, map_of, raw, record, text, whole

OVER_TIME, BY_REGION = "over_time", "by_region"

# Metadata fields of a response record. All other keys are search keywords.
NON_KEYWORD_FIELDS = ("date", "geoName", "isPartial")

_RELATED_QUERY = record(related_query=text("query"), value=raw("value"))

RELATED_QUERIES = Feed(
    "related",
    records=None,
    fields={
        "lists": map_of(
            "",
            record(
                top=each("top", _RELATED_QUERY), rising=each("rising", _RELATED_QUERY)
            ),
        )
    },
)


def _format_score(value: Node) -> Column:
    """Convert a JSON value to a string, formatting integers without scientific notation."""
    return F.coalesce(whole()(value).cast("string"), raw()(value))


def validate_scores(pulls: DataFrame, kind: str) -> DataFrame:
    """Return one raw score row per pull, date or region, and keyword, with a rejection ``reason`` if invalid."""
    documents, root, is_parseable = parse_documents(pulls.filter(F.col("kind") == kind))
    explode_arrays = partial(
        zip_lists, documents.filter(is_parseable), pulls.drop("body").columns
    )
    entries = each("", map_of("", _format_score))(root)
    if kind == OVER_TIME:
        records = project(
            explode_arrays({"entries": entries}),
            "*",
            date="entries.date",
            region=F.lit(None).cast("string"),
        )
        dated_records = records.withColumn("day", F.to_date(parse_instant("date")))
        rules = [
            required("date", "score"),
            F.when(F.isnull("day"), "Unreadable date: date"),
        ]
    else:
        records = explode_arrays(
            {"entries": entries, "region": each("", text("geoName"))(root)}
        )
        dated_records = records.withColumn("day", F.to_date("fetched_at"))
        rules = [required("region", "score")]
    scores = dated_records.select(
        "*", F.explode_outer("entries").alias("keyword", "score")
    ).drop("entries")
    return with_rejection_reason(
        scores.filter(
            F.isnull("keyword") | ~F.col("keyword").isin(*NON_KEYWORD_FIELDS)
        ),
        rule("Missing required fields", F.isnull, "keyword"),
        *rules,
        readable("whole number", parse_whole, "score"),
    )


def interest(validated_scores: DataFrame) -> ValidationResult:
    """Split ``validate_scores`` output into typed valid rows and rejects. Regional scores use the fetch date."""
    valid, rejected = split_valid_rejected(validated_scores)
    typed = project(
        valid,
        "pull_id",
        "kind",
        "keyword",
        date="day",
        region="region",
        interest_score=F.col("score").try_cast("bigint"),
        related_event_id="related_event_id",
        related_team_id="related_team_id",
    )
    return ValidationResult(typed, rejected)


def related_queries(pulls: DataFrame) -> DataFrame:
    """Extract the top and rising queries for each keyword, parsing values such as ``250%`` as numbers."""
    keywords = read_records(pulls, RELATED_QUERIES, route_by="kind").select(
        "pull_id", "fetched_at", F.explode_outer("lists").alias("main_keyword", "lists")
    )
    query_arrays = {name: F.col("lists")[name] for name in ("top", "rising")}
    queries = unpivot_arrays(
        keywords, ["pull_id", "fetched_at", "main_keyword"], "query_type", query_arrays
    )
    return project(
        queries.filter(is_filled("related_query") & F.col("value").isNotNull()),
        "pull_id",
        "main_keyword",
        "query_type",
        "related_query",
        date=F.to_date("fetched_at"),
        interest_value=F.coalesce(parse_whole("value"), parse_percent("value")),
    )
