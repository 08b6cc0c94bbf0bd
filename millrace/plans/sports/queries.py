"""Query entry points for sports media load jobs and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.datasets import Dataset
from millrace.plans import REPORT_DATE, run_in_scratch
from millrace.plans.sports import jobs, reports, tables, timelines
from millrace.plans.sports.fixtures import EVENT_DETAIL_COLUMNS
from millrace.plans.sports.videos import COMMENT_DETAIL_COLUMNS, VIDEO_DETAIL_COLUMNS


def _read(
    sources: Sequence[Dataset], spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [source.read(spark, data_dir) for source in sources]


def sport_events_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the table of valid events."""
    return run_in_scratch(jobs.load_sport_events, spark, lake_dir).drop(
        *EVENT_DETAIL_COLUMNS
    )


def sport_teams_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return the table of valid teams."""
    return run_in_scratch(jobs.load_sport_teams, spark, lake_dir)


def videos_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return videos with their duration, content type and sports tags."""
    return run_in_scratch(jobs.load_videos, spark, lake_dir).drop(*VIDEO_DETAIL_COLUMNS)


def video_title_links(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return links from videos to the teams and events mentioned in their titles."""
    return run_in_scratch(jobs.load_video_links, spark, lake_dir)


def video_metrics_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return cumulative counts and deltas per video and day."""
    return run_in_scratch(jobs.load_video_metrics, spark, lake_dir)


def video_metrics_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream all snapshots and return cumulative counts and deltas per video and day."""
    return run_in_scratch(jobs.stream_video_metrics, spark, lake_dir)


def comments_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export and return comments with their sentiment scores."""
    return run_in_scratch(jobs.load_comments, spark, lake_dir).drop(
        *COMMENT_DETAIL_COLUMNS
    )


def search_interest_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return search interest scores per keyword, by date and by region."""
    return run_in_scratch(jobs.load_search_interest, spark, lake_dir)


def related_queries_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export and return the top and rising related queries for each keyword."""
    return run_in_scratch(jobs.load_related_queries, spark, lake_dir)


def event_integrated_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return integrated events, scored by video views and search interest."""
    events = run_in_scratch(jobs.load_integrated_events, spark, lake_dir).drop(
        *tables.INTEGRATED_DETAIL_COLUMNS
    )
    return events.withColumn("videos", events["videos.video_id"]).withColumnRenamed(
        "videos", "video_ids"
    )


def sports_rejects_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return all rejected event, team, video and metrics records with their source and rejection reason."""
    return run_in_scratch(jobs.report_sports_rejects, spark, lake_dir)


def sports_run_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the full sports media load and return rows written, status and run time per dataset."""
    return run_in_scratch(jobs.run_sports_media, spark, lake_dir)


def event_impact_ranking(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return the top 50 recent events by search interest, views and engagement."""
    sources = (
        tables.sport_events,
        tables.video_catalog,
        tables.latest_video_metrics,
        tables.search_trends,
    )
    return reports.rank_events_by_impact(*_read(sources, spark, data_dir), today)


def team_regional_affinity(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return each team's popularity per region, relative to its home market."""
    sources = (
        tables.sport_teams,
        tables.video_catalog,
        tables.video_metrics,
        tables.regional_interest,
    )
    return reports.compute_regional_affinity(*_read(sources, spark, data_dir), today)


def content_type_performance(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return video performance metrics by content type, game type and result."""
    sources = _read(tables.content_measures.inputs, spark, data_dir)
    return tables.content_measures(*sources, today=today).drop(
        *reports.CONTENT_DETAIL_COLUMNS
    )


def event_video_reception(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return engagement and sentiment per recent event and video, and register the ``content_type_measures`` view."""
    sources = _read(tables.content_measures.inputs, spark, data_dir)
    tables.content_measures.as_view(tables.content_measures(*sources, today=today))
    return reports.summarize_video_reception(
        *sources, tables.comments.read(spark, data_dir), today
    )


def event_interest_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decay metrics for search interest and views after each event."""
    sources = (
        tables.sport_events,
        tables.video_catalog,
        tables.video_metrics,
        tables.search_trends,
    )
    return reports.compute_interest_decay(*_read(sources, spark, data_dir))


def event_comment_sentiment(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return comment volume and sentiment for each recent event's videos."""
    sources = (tables.sport_events, tables.video_catalog, tables.comments)
    return reports.summarize_comment_sentiment(*_read(sources, spark, data_dir), today)


def comment_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment sentiment quartiles per video and day."""
    return reports.compute_sentiment_quartiles(tables.comments.read(spark, data_dir))


def event_search_curves(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return daily search interest per keyword for the week before and after each recent event."""
    events, trends = _read((tables.sport_events, tables.search_trends), spark, data_dir)
    trends = reports.filter_near_recent_events(
        trends, "date", today, timelines.WEEK_AROUND
    )
    return timelines.aggregate_daily_keyword_interest(
        reports.filter_recent_events(events, today), trends
    )


def event_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search interest, new videos, views and likes for the month after each event."""
    sources = (
        tables.sport_events,
        tables.video_catalog,
        tables.video_metrics,
        tables.search_trends,
    )
    return timelines.aggregate_daily_activity(*_read(sources, spark, data_dir))


def event_comment_days(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return daily comment volume and sentiment for the two weeks after each recent event."""
    events, videos, comments = _read(
        (tables.sport_events, tables.video_catalog, tables.comments), spark, data_dir
    )
    comments = reports.filter_near_recent_events(
        comments, "published_at", today, timelines.FORTNIGHT_AFTER
    )
    return timelines.aggregate_daily_event_comments(
        reports.filter_recent_events(events, today), videos, comments
    )
