"""Dataset definitions for the sports tables (valid records only) and the integrated event table that joins them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.aggregates import row_count, time_of_peak
from millrace.functions.nested import or_no_items
from millrace.functions.numbers import log_scale, or_zero
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import project
from millrace.plans import REPORT_DATE
from millrace.plans.sports import fixtures, links, reports, searches, videos
from millrace.plans.sports.links import mean_score
from millrace.plans.sports.timelines import WEEK_AROUND
from millrace.sources.lake import FILES_TABLE

# Columns stored with an integrated event but not needed for analysis.
INTEGRATED_DETAIL_COLUMNS = ("event_name", "daily_scores")


@dataset(
    "sport_events",
    "sport_events",
    partition_by="event_date",
    cluster_by=("league_id", "home_team_id", "away_team_id"),
)
def sport_events(fetched: DataFrame) -> DataFrame:
    """One row per event."""
    return fixtures.events(fetched).accepted


@dataset("sport_teams", FILES_TABLE)
def sport_teams(files: DataFrame) -> DataFrame:
    """One row per team."""
    return fixtures.teams(files).accepted


@dataset("videos", "video_snapshots")
def video_catalog(snapshots: DataFrame) -> DataFrame:
    """One row per video, with its duration, content type and tags."""
    return videos.videos(snapshots).accepted


@dataset(
    "video_metrics",
    "video_snapshots",
    partition_by="snapshot_date",
    cluster_by=("video_id",),
)
def video_metrics(snapshots: DataFrame) -> DataFrame:
    """One row per video and day, with cumulative counts and daily deltas."""
    return videos.build_daily_metrics(snapshots).accepted


@dataset("latest_video_metrics", video_metrics)
def latest_video_metrics(metrics: DataFrame) -> DataFrame:
    """The latest metrics row for each video."""
    return newest_per_key(metrics, ["video_id"], ["snapshot_date"])


@dataset("comments", "video_comments", cluster_by=("published_at",))
def comments(raw_comments: DataFrame) -> DataFrame:
    """One row per comment, with its sentiment score."""
    return videos.comments(raw_comments)


@dataset("search_trends", "trend_pulls", cluster_by=("date",))
def search_trends(pulls: DataFrame) -> DataFrame:
    """Search interest per pull, keyword and date."""
    return searches.interest(
        searches.validate_scores(pulls, searches.OVER_TIME)
    ).accepted


@dataset("regional_interest", "trend_pulls", cluster_by=("date",))
def regional_interest(pulls: DataFrame) -> DataFrame:
    """Search interest per pull, keyword and region."""
    return searches.interest(
        searches.validate_scores(pulls, searches.BY_REGION)
    ).accepted


@dataset("related_queries", "trend_pulls")
def related_queries(pulls: DataFrame) -> DataFrame:
    """The top and rising related queries for each keyword."""
    return searches.related_queries(pulls)


@dataset("video_links", video_catalog, sport_teams, sport_events)
def video_links(
    all_videos: DataFrame, teams: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per video and team or event mentioned in its title."""
    return links.build_title_links(all_videos, teams, events)


@dataset("content_type_measures", sport_events, video_catalog, latest_video_metrics)
def content_measures(
    events: DataFrame,
    all_videos: DataFrame,
    latest: DataFrame,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Average views, likes, comments and engagement by content type, game type and result."""
    return reports.compute_content_performance(events, all_videos, latest, today)


def _aggregate_videos_by_matchup(matched_videos: DataFrame) -> DataFrame:
    video_struct = F.struct("video_id", "view_count", "like_count", "comment_count")
    return matched_videos.groupBy("matchup").agg(
        F.sort_array(F.collect_list(video_struct)).alias("videos"),
        row_count("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
    )


def _aggregate_interest_by_event(scores: DataFrame) -> DataFrame:
    daily_score_struct = F.struct("date", "score_count", "score_total", "peak_score")
    return scores.groupBy("event_id").agg(
        mean_score(F.col("day") < 0).alias("avg_pre_interest"),
        mean_score(F.col("day") > 0).alias("avg_post_interest"),
        F.max("peak_score").alias("peak_interest"),
        time_of_peak("peak_score", "date").alias("peak_date"),
        F.sort_array(F.collect_list(daily_score_struct)).alias("daily_scores"),
    )


@dataset(
    "integrated_events",
    sport_events,
    video_catalog,
    latest_video_metrics,
    search_trends,
    partition_by="event_date",
)
def integrated_events(
    events: DataFrame,
    all_videos: DataFrame,
    latest_metrics: DataFrame,
    interest: DataFrame,
) -> DataFrame:
    """One row per event, with its videos, search interest for the week before and after, and an engagement score.

    The score equally weights peak interest (normalized to 100) and log-scaled views (normalized to one million).
    """
    events = links.materialize_event_matchups(events, "event_name")
    matched_videos = links.link_videos_to_matchups(all_videos, events).join(
        latest_metrics, "video_id"
    )
    scores = links.daily_scores(events, interest, WEEK_AROUND)
    events_with_interest = events.join(
        _aggregate_interest_by_event(scores), "event_id", "left"
    )
    # Join the per-matchup video arrays last because they can be large.
    joined = lookup_join(
        events_with_interest,
        _aggregate_videos_by_matchup(matched_videos),
        ["matchup"],
        "left",
    )
    score = 0.5 * F.col("peak_interest") / 100 + 0.5 * log_scale("total_views") / 6
    has_videos_and_interest = (F.col("video_count") > 0) & (F.col("peak_interest") > 0)
    video_total_cols = ("video_count", "total_views", "total_likes", "total_comments")
    interest_cols = ("avg_pre_interest", "avg_post_interest", "peak_interest")
    return project(
        joined,
        "event_id",
        "event_date",
        videos=or_no_items("videos"),
        **{name: or_zero(name) for name in (*video_total_cols, *interest_cols)},
        peak_date="peak_date",
        engagement_score=F.when(has_videos_and_interest, score).otherwise(0.0),
        event_name="event_name",
        daily_scores=or_no_items("daily_scores"),
    )
