"""Validation and deduplication of event and team records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_date, parse_date_and_time, parse_whole
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import project
from millrace.operators.validation import (
    ValidationResult,
    parseable,
    required,
    validate,
)
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import text, whole

# Columns required for every event.
EVENT_IDENTITY_COLUMNS = ("event_id", "event_name", "event_date")
# Columns that are stored with an event but are not needed to analyse it.
EVENT_DETAIL_COLUMNS = ("status", "venue", "event_metadata")

TEAMS = Feed(
    "teams",
    records="teams",
    fields={
        "team_id": text("idTeam"),
        "team_name": text("strTeam"),
        "country": text("strCountry"),
        "founded": whole("intFormedYear"),
    },
)


def events(raw_events: DataFrame) -> ValidationResult:
    """Keep the latest valid record per event, rejecting records without an ID, a name or a parseable date."""
    renamed_events = raw_events.withColumnsRenamed(
        {"id_event": "event_id", "str_event": "event_name", "date_event": "event_date"}
    )
    date_rule = parseable("Invalid date format", parse_date, "event_date")
    valid, rejected = validate(
        renamed_events, required(*EVENT_IDENTITY_COLUMNS), date_rule
    )
    metadata = F.struct(
        F.col("str_sport").alias("sport"), F.col("str_description").alias("description")
    )
    typed_events = project(
        newest_per_key(valid, ["event_id"], ["fetched_at", "record_id"]),
        "event_id",
        "event_name",
        event_date=parse_date("event_date"),
        event_timestamp=parse_date_and_time("event_date", "str_time"),
        league_id="id_league",
        league_name="str_league",
        home_team_id="id_home_team",
        home_team_name="str_home_team",
        away_team_id="id_away_team",
        away_team_name="str_away_team",
        home_score=parse_whole("int_home_score"),
        away_score=parse_whole("int_away_score"),
        status="str_status",
        venue="str_venue",
        event_metadata=F.to_json(metadata),
    )
    return ValidationResult(typed_events, rejected)


def teams(files: DataFrame) -> ValidationResult:
    """Keep the latest valid record per team, rejecting records without an ID or a name."""
    valid, rejected = validate(
        read_records(files, TEAMS), required("team_id", "team_name")
    )
    return ValidationResult(
        newest_per_key(valid, ["team_id"], FILE_ORDER).select(*TEAMS.fields), rejected
    )
