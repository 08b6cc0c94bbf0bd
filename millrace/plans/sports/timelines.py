"""Daily time series around each event. ``day`` is the offset in days from the event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import pooled_mean, row_count
from millrace.functions.numbers import percent
from millrace.operators.joins import interval_join, lookup_join
from millrace.operators.reshape import compute_once, project, union_all
from millrace.plans.sports import links
from millrace.storage import materialize

# Inclusive (start, end) day offsets from the event date.
WEEK_AROUND = (-7, 7)
WEEK_AFTER = (0, 7)
FORTNIGHT_AFTER = (0, 14)
MONTH_AFTER = (0, 30)

# A comment is positive if score > threshold and negative if score < -threshold.
STRONG_SENTIMENT_THRESHOLD = 0.5


def aggregate_daily_keyword_interest(events: DataFrame, trends: DataFrame) -> DataFrame:
    """Compute daily mean and peak search interest per keyword for the week before and after each event."""
    scores = links.daily_scores(events, trends, WEEK_AROUND, by=["keyword"])
    return scores.select("event_id", "keyword", "day", "interest", "peak_score")


def aggregate_daily_activity(
    events: DataFrame, videos: DataFrame, metrics: DataFrame, trends: DataFrame
) -> DataFrame:
    """Aggregate interest, new videos, views and likes for each day with search data in the month after an event."""
    events = links.materialize_event_matchups(events)
    matched = materialize(
        links.link_videos_to_matchups(videos, events).select(
            "matchup", "video_id", "published_at"
        )
    )
    uploads = project(
        matched, "matchup", date=F.to_date("published_at"), new_video="video_id"
    )
    deltas = project(
        matched.join(metrics, "video_id"),
        "matchup",
        "daily_views",
        "daily_likes",
        date="snapshot_date",
    )
    daily_totals = (
        union_all([uploads, deltas])
        .groupBy("matchup", "date")
        .agg(
            F.count("new_video").alias("new_videos"),
            F.sum("daily_views").alias("views"),
            F.sum("daily_likes").alias("likes"),
        )
    )
    scores = links.daily_scores(events, trends, MONTH_AFTER, carried=["matchup"])
    daily_activity = lookup_join(
        scores, daily_totals, ["matchup", "date"], "left"
    ).fillna({"new_videos": 0})
    return daily_activity.select(
        "event_id", "day", "interest", "new_videos", "views", "likes"
    )


def filter_dated_comments(comments: DataFrame) -> DataFrame:
    """Add ``comment_date`` and drop comments with a null video ID or date."""
    dated_comments = comments.withColumn("comment_date", F.to_date("published_at"))
    return compute_once(
        dated_comments.dropna(subset=["video_id", "comment_date"]), "sentiment_score"
    )


def aggregate_daily_video_comments(
    events: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate comments by matchup, event date, video and day for the two weeks after each event.

    ``events`` must come from ``materialize_event_matchups``. ``mood`` is the daily mean sentiment score.
    """
    score = F.col("sentiment_score")
    daily_comments = (
        filter_dated_comments(comments)
        .groupBy("video_id", "comment_date")
        .agg(
            row_count("comments"),
            F.count_if(score > STRONG_SENTIMENT_THRESHOLD).alias("positive"),
            F.count_if(score < -STRONG_SENTIMENT_THRESHOLD).alias("negative"),
            F.sum("like_count").alias("likes"),
            F.avg(score).alias("mood"),
        )
        .join(
            links.link_videos_to_matchups(videos.select("video_id", "title"), events),
            "video_id",
        )
    )
    games = events.select(*links.GAME_KEYS).distinct()
    joined = interval_join(
        games,
        daily_comments,
        ["matchup"],
        "event_date",
        "comment_date",
        FORTNIGHT_AFTER,
    )
    return joined.withColumn(
        "day", F.datediff("comment_date", "event_date").cast("bigint")
    )


def aggregate_daily_event_comments(
    events: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate daily comment volume and sentiment for the two weeks after each event, weighting videos equally."""
    events = links.materialize_event_matchups(events)
    daily_stats = (
        aggregate_daily_video_comments(events, videos, comments)
        .groupBy(*links.GAME_KEYS, "day")
        .agg(
            row_count("videos"),
            F.sum("comments").alias("comments"),
            percent(F.sum("positive"), F.sum("comments")).alias("positive_percent"),
            percent(F.sum("negative"), F.sum("comments")).alias("negative_percent"),
            pooled_mean("likes", "comments").alias("avg_likes"),
            F.avg("mood").alias("avg_sentiment"),
        )
    )
    return (
        events.select("event_id", *links.GAME_KEYS)
        .join(daily_stats, list(links.GAME_KEYS))
        .drop(*links.GAME_KEYS)
    )
