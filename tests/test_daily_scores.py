"""Tests that events are joined to search scores without being exploded per day and broadcast."""

from datetime import date, timedelta

import pytest

from millrace.plans.sports import reports, timelines
from millrace.storage import materialize
from tests.compare import get_physical_plan, collect_rows

START_DATE = date(2025, 1, 1)
EVENT_IDS = range(32)


@pytest.fixture(scope="module")
def season(spark):
    """Build 32 daily events. On day ``n`` the home team's search score is ``n + 10`` and a video gains ``n`` views."""
    days = {n: START_DATE + timedelta(n) for n in range(-5, 70)}
    team_schema = "home_team_id string, away_team_id string, home_team_name string, away_team_name string"
    rows_by_schema = {
        f"event_id string, event_date date, {team_schema}": [
            (f"e{n:02}", days[n], "h", "a", "Owls", "Lynx") for n in EVENT_IDS
        ],
        "video_id string, title string, published_at timestamp": [
            ("v", "Owls vs Lynx", None)
        ],
        "video_id string, snapshot_date date, daily_views long, daily_likes long": [
            ("v", days[n], n, 1) for n in days
        ],
        "date date, interest_score long, related_team_id string, related_event_id string": [
            (days[n], n + 10, "h", "e00") for n in days
        ],
    }
    return [
        materialize(spark.createDataFrame(rows, schema).coalesce(1))
        for schema, rows in rows_by_schema.items()
    ]


def assert_events_are_partitioned(df):
    (join_line,) = [
        line
        for line in get_physical_plan(df).splitlines()
        if "Join" in line and "_turn" in line
    ]
    assert "SortMergeJoin" in join_line and "_period" in join_line


def test_daily_activity_covers_full_month_without_broadcasting_events(season):
    activity_df = timelines.aggregate_daily_activity(*season)
    assert_events_are_partitioned(activity_df)
    assert collect_rows(activity_df) == [
        (f"e{n:02}", day, n + day + 10, 0, n + day, 1)
        for n in EVENT_IDS
        for day in range(31)
    ]


def test_interest_decay_covers_full_month_without_broadcasting_events(season):
    decay_df = reports.compute_interest_decay(*season)
    assert_events_are_partitioned(decay_df)
    assert collect_rows(decay_df, "event_id", "daily_metrics") == [
        (
            f"e{n:02}",
            [
                {"day": day, "interest": n + day + 10, "views": n + day}
                for day in range(31)
            ],
        )
        for n in EVENT_IDS
    ]
