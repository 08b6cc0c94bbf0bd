"""Reports on how events affect searches, views and comments. ``latest_metrics`` holds the latest row per video."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.aggregates import (
    pooled_mean,
    approx_quartiles,
    row_count,
    sum_if,
    weighted_mean,
)
from millrace.functions.dates import in_date_range, in_last_days
from millrace.functions.labels import first_match
from millrace.functions.numbers import log_scale, or_zero, percent
from millrace.operators.joins import interval_join, lookup_join
from millrace.operators.ranking import top_per_group
from millrace.operators.reshape import project
from millrace.operators.series import half_life, value_on_day
from millrace.operators.substrings import match_patterns, build_pattern
from millrace.operators.summaries import count_by
from millrace.plans.sports import links
from millrace.plans.sports.links import mean_score
from millrace.plans.sports.timelines import (
    STRONG_SENTIMENT_THRESHOLD,
    FORTNIGHT_AFTER,
    MONTH_AFTER,
    WEEK_AFTER,
    WEEK_AROUND,
    filter_dated_comments,
    aggregate_daily_video_comments,
)
from millrace.session import run_together
from millrace.storage import materialize

RECENT_DAYS = 90
SEASON_DAYS = 180

# Secondary metrics returned by ``compute_content_performance``.
CONTENT_DETAIL_COLUMNS = ("avg_views_first_week", "avg_likes", "avg_comments")


def filter_recent_events(
    events: DataFrame, today: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return events from the last ``lookback_days`` days."""
    return events.filter(in_last_days("event_date", lookback_days, today))


def filter_near_recent_events(
    df: DataFrame, date_col: str, today: date, offsets: tuple[int, int]
) -> DataFrame:
    """Filter to dates that can fall within the day ``offsets`` of a recent event, so scans can skip other data."""
    return df.filter(
        in_date_range(
            date_col,
            today + timedelta(offsets[0] - RECENT_DAYS),
            today + timedelta(offsets[1]),
        )
    )


def _label_game_result(home_win: Column | str, away_win: Column | str) -> Column:
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return first_match(
        [(home_score > away_score, home_win), (away_score > home_score, away_win)],
        "Draw",
    )


def rank_events_by_impact(
    events: DataFrame,
    videos: DataFrame,
    latest_metrics: DataFrame,
    interest: DataFrame,
    today: date,
    limit: int = 50,
) -> DataFrame:
    """Return the top recent events by a weighted score of peak search interest, first-week views and engagement."""
    winner = _label_game_result(F.col("home_team_name"), F.col("away_team_name")).alias(
        "winner"
    )
    events = links.materialize_event_matchups(
        filter_recent_events(events, today), winner
    )
    matched_videos = links.link_videos_to_matchups(videos, events).join(
        latest_metrics, "video_id"
    )
    scores = links.daily_scores(
        events,
        filter_near_recent_events(interest, "date", today, WEEK_AROUND),
        WEEK_AROUND,
    )
    event_interest = scores.groupBy("event_id").agg(
        mean_score(F.col("day") < 0).alias("avg_pre_interest"),
        mean_score(F.col("day") == 0).alias("event_day_interest"),
        mean_score(F.col("day") > 0).alias("avg_post_interest"),
        F.max("peak_score").alias("peak_interest"),
    )
    impact_score = (
        0.5 * F.col("peak_interest") / 100
        + 0.3 * log_scale("total_views") / 8
        + 0.2 * F.col("avg_engagement_rate")
    )
    return (
        events.select("event_id", "winner")
        .join(event_interest, "event_id", "left")
        .join(_aggregate_first_week_videos(events, matched_videos), "event_id", "left")
        .withColumns(
            {"video_count": or_zero("video_count"), "impact_score": impact_score}
        )
        .orderBy(F.desc("impact_score"), "event_id")
        .limit(limit)
    )


def _aggregate_first_week_videos(
    events: DataFrame, matched_videos: DataFrame
) -> DataFrame:
    daily_totals = matched_videos.groupBy(
        "matchup", F.to_date("published_at").alias("published")
    ).agg(
        row_count("videos"),
        F.sum("view_count").alias("views"),
        F.sum("engagement_rate").alias("rates"),
    )
    return (
        interval_join(
            events, daily_totals, ["matchup"], "event_date", "published", WEEK_AFTER
        )
        .groupBy("event_id")
        .agg(
            F.sum("videos").alias("video_count"),
            F.sum("views").alias("total_views"),
            pooled_mean("rates", "videos").alias("avg_engagement_rate"),
        )
    )


def compute_regional_affinity(
    teams: DataFrame,
    videos: DataFrame,
    metrics: DataFrame,
    interest: DataFrame,
    today: date,
    min_videos: int = 5,
) -> DataFrame:
    """Compute each team's recent search interest and video engagement per region, relative to its home country.

    A region's daily interest applies to every team video with metrics on that day. To avoid join fan-out,
    videos are pre-aggregated by team name and day, and the video count weights that day's interest.
    """

    def is_recent(date_col: str) -> Column:
        return in_last_days(date_col, RECENT_DAYS, today)

    team_patterns = materialize(
        project(teams, "team_id", "country", name=build_pattern("team_name"))
    )

    def materialize_team_video_metrics() -> DataFrame:
        matched_videos = match_patterns(
            videos.filter(is_recent("published_at")), "title", team_patterns, "name"
        )
        joined = matched_videos.join(
            metrics.filter(is_recent("snapshot_date")), "video_id"
        )
        reactions = F.col("like_count") + F.col("comment_count")
        passthrough_cols = ["name", "video_id", "view_count"]
        return materialize(
            project(
                joined, *passthrough_cols, date="snapshot_date", reactions=reactions
            )
        )

    def materialize_interest() -> DataFrame:
        scores = interest.filter(is_recent("date"))
        grouped = scores.groupBy(
            F.col("related_team_id").alias("team_id"), "region", "date"
        )
        return materialize(
            grouped.agg(F.avg("interest_score").alias("interest")).join(
                team_patterns, "team_id"
            )
        )

    team_metrics, team_interest = run_together(
        teams.sparkSession, materialize_team_video_metrics, materialize_interest
    )
    daily_totals = team_metrics.groupBy("name", "date").agg(
        row_count("videos"),
        F.sum("view_count").alias("views"),
        F.sum("reactions").alias("reactions"),
    )
    markets = (
        lookup_join(team_interest, daily_totals, ["name", "date"])
        .groupBy(
            "team_id",
            "region",
            F.col("region").eqNullSafe(F.col("country")).alias("is_home"),
        )
        .agg(
            weighted_mean("interest", "videos").alias("avg_interest"),
            F.sum("views").alias("views"),
            F.sum("reactions").alias("reactions"),
        )
        .join(
            _count_overlapping_videos(team_interest, team_metrics),
            ["team_id", "region"],
        )
    )
    home_interest = F.max(F.when(F.col("is_home"), F.col("avg_interest"))).over(
        Window.partitionBy("team_id")
    )
    return project(
        markets.filter(F.col("total_videos") >= min_videos),
        "team_id",
        "region",
        market_type=F.when(F.col("is_home"), "Home").otherwise("Away"),
        total_videos="total_videos",
        avg_interest="avg_interest",
        avg_views_per_video=F.try_divide("views", "total_videos"),
        engagement_rate=percent("reactions", "views"),
        affinity_factor=F.try_divide("avg_interest", home_interest),
    )


def _count_overlapping_videos(
    team_interest: DataFrame, team_metrics: DataFrame
) -> DataFrame:
    """Count videos per team and region whose metric dates overlap the region's search interest dates.

    Videos with the same set of dates are pre-aggregated. The lookback window bounds the size of those sets.
    """
    sorted_dates = F.sort_array(F.collect_list("date"))
    per_video = team_metrics.groupBy("name", "video_id").agg(
        sorted_dates.alias("video_dates")
    )
    return (
        team_interest.groupBy("team_id", "name", "region")
        .agg(sorted_dates.alias("region_dates"))
        .join(count_by(per_video, ["name", "video_dates"], "videos"), "name")
        .filter(F.arrays_overlap("region_dates", "video_dates"))
        .groupBy("team_id", "region")
        .agg(F.sum("videos").alias("total_videos"))
    )


def compute_content_performance(
    events: DataFrame,
    videos: DataFrame,
    latest_metrics: DataFrame,
    today: date,
    min_videos: int = 5,
) -> DataFrame:
    """Aggregate views and engagement by content type, game type and result.

    Only videos published in the two weeks after a game are included.
    """
    margin = F.abs(F.col("home_score").cast("decimal(20)") - F.col("away_score"))
    events = links.materialize_event_matchups(
        filter_recent_events(events, today, SEASON_DAYS),
        first_match(
            [(margin >= 3, "Blowout"), (margin <= 1, "Close Game")], "Standard Game"
        ).alias("game_type"),
        _label_game_result("Home Win", "Away Win").alias("result_type"),
    )
    game_counts = count_by(
        events, ["matchup", "event_date", "game_type", "result_type"], "games"
    )
    matched_videos = (
        links.link_videos_to_matchups(
            videos.filter(in_last_days("published_at", SEASON_DAYS, today)), events
        )
        .join(latest_metrics, "video_id")
        .withColumn("published", F.to_date("published_at"))
    )
    views_per_day = F.try_divide("view_count", F.datediff("snapshot_date", "published"))
    delay = F.datediff("published", "event_date")
    first_day_views, first_week_views = (
        F.when(delay.between(*days), F.col("view_count")) for days in [(0, 1), (2, 7)]
    )
    return (
        interval_join(
            game_counts,
            matched_videos,
            ["matchup"],
            "event_date",
            "published",
            FORTNIGHT_AFTER,
        )
        .groupBy("content_type", "game_type", "result_type")
        .agg(
            F.count_distinct("video_id").alias("num_videos"),
            weighted_mean("view_count", "games").alias("avg_views"),
            weighted_mean("engagement_rate", "games").alias("avg_engagement_rate"),
            weighted_mean(views_per_day, "games").alias("avg_views_per_day"),
            weighted_mean(first_day_views, "games").alias("avg_views_first_day"),
            weighted_mean(first_week_views, "games").alias("avg_views_first_week"),
            weighted_mean("like_count", "games").alias("avg_likes"),
            weighted_mean("comment_count", "games").alias("avg_comments"),
        )
        .filter(F.col("num_videos") >= min_videos)
        .withColumn(
            "popularity_index", F.col("avg_engagement_rate") * log_scale("avg_views")
        )
        .withColumn(
            "content_longevity",
            F.try_divide("avg_views_per_day", "avg_views_first_day"),
        )
    )


def compute_interest_decay(
    events: DataFrame, videos: DataFrame, metrics: DataFrame, interest: DataFrame
) -> DataFrame:
    """Compute half-life and 7-day retention of search interest and views for events with both on the event date."""
    events = links.materialize_event_matchups(events)
    matched_videos = links.link_videos_to_matchups(videos, events).join(
        metrics, "video_id"
    )
    scores = links.daily_scores(events, interest, MONTH_AFTER, carried=["matchup"])
    daily_views = matched_videos.groupBy(
        "matchup", F.col("snapshot_date").alias("date")
    ).agg(F.sum("daily_views").alias("views"))
    daily_metrics = F.col("daily_metrics")
    curves = (
        lookup_join(scores, daily_views, ["matchup", "date"], "left")
        .groupBy("event_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "interest", "views"))).alias(
                "daily_metrics"
            )
        )
        .withColumn("event_day_interest", value_on_day(daily_metrics, "interest", 0))
        .withColumn("event_day_views", value_on_day(daily_metrics, "views", 0))
    )
    return project(
        curves.dropna(subset=["event_day_interest", "event_day_views"]),
        "event_id",
        "event_day_interest",
        "event_day_views",
        interest_half_life_days=half_life(
            daily_metrics, "interest", F.col("event_day_interest")
        ),
        views_half_life_days=half_life(
            daily_metrics, "views", F.col("event_day_views")
        ),
        interest_retention_7d=F.try_divide(
            value_on_day(daily_metrics, "interest", 7), "event_day_interest"
        ),
        views_retention_7d=F.try_divide(
            value_on_day(daily_metrics, "views", 7), "event_day_views"
        ),
        daily_metrics=daily_metrics,
    )


def _aggregate_comments_by_video(
    events: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate comments from the two weeks after each event by matchup, event date and video."""
    return (
        aggregate_daily_video_comments(events, videos, comments)
        .groupBy(*links.GAME_KEYS, "video_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("comments", "positive", "negative", "mood")
            ],
            row_count("days"),
            sum_if(F.col("day") <= 1, "comments").alias("early"),
        )
    )


def summarize_comment_sentiment(
    events: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    today: date,
    min_comments: int = 100,
) -> DataFrame:
    """Summarize comment volume and sentiment for the two weeks after each recent event.

    Each row also lists the event's ten most-commented videos.
    """
    events = links.materialize_event_matchups(filter_recent_events(events, today))
    comments = filter_near_recent_events(
        comments, "published_at", today, FORTNIGHT_AFTER
    )
    per_video = materialize(_aggregate_comments_by_video(events, videos, comments))
    game_keys = list(links.GAME_KEYS)
    totals = per_video.groupBy(*game_keys).agg(
        row_count("total_videos"),
        F.sum("comments").alias("total_comments"),
        F.sum("positive").alias("positive_comments"),
        F.sum(F.col("comments") - F.col("positive") - F.col("negative")).alias(
            "neutral_comments"
        ),
        F.sum("negative").alias("negative_comments"),
        pooled_mean("mood", "days").alias("avg_sentiment"),
        or_zero(pooled_mean("early", "comments")).alias("first_day_ratio"),
    )
    top_videos = (
        top_per_group(
            per_video, game_keys, [F.desc("comments"), "video_id"], 10, place="place"
        )
        .groupBy(*game_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "video_id")))[
                "video_id"
            ].alias("top_videos")
        )
    )
    game_summaries = (
        totals.filter(F.col("total_comments") >= min_comments)
        .withColumn(
            "emotion_index", log_scale("total_comments") * (F.col("avg_sentiment") + 1)
        )
        .join(top_videos, game_keys)
    )
    return lookup_join(
        events.select("event_id", *game_keys), game_summaries, game_keys
    ).drop(*game_keys)


def summarize_video_reception(
    events: DataFrame,
    videos: DataFrame,
    latest_metrics: DataFrame,
    comments: DataFrame,
    today: date,
) -> DataFrame:
    """Summarize views, likes and two weeks of comment sentiment per recent event and video.

    Comments are pre-aggregated by video, day and score before joining to events, to limit skew from viral videos.
    """
    events = links.materialize_event_matchups(filter_recent_events(events, today))
    score = F.col("sentiment_score")
    count = F.col("comment_count")
    comment_counts = (
        filter_dated_comments(
            filter_near_recent_events(comments, "published_at", today, FORTNIGHT_AFTER)
        )
        .groupBy("video_id", "comment_date", "sentiment_score")
        .agg(row_count("comments"), F.sum("like_count").alias("likes"))
        .join(
            links.link_videos_to_matchups(
                videos.select("video_id", "title", "content_type"), events
            ),
            "video_id",
        )
    )
    mean_sentiment = F.sum(score * F.col("comments")) / F.sum("comments")
    per_video = (
        interval_join(
            events,
            comment_counts,
            ["matchup"],
            "event_date",
            "comment_date",
            FORTNIGHT_AFTER,
        )
        .groupBy("event_id", "video_id", "content_type")
        .agg(
            F.sum("comments").alias("comment_count"),
            pooled_mean("likes", "comments").alias("avg_comment_likes"),
            mean_sentiment.alias("mean"),
            F.collect_list(F.struct(score, "comments")).alias("scores"),
            or_zero(sum_if(score > STRONG_SENTIMENT_THRESHOLD, "comments")).alias(
                "positive"
            ),
            or_zero(sum_if(score < -STRONG_SENTIMENT_THRESHOLD, "comments")).alias(
                "negative"
            ),
        )
    )

    def add_sq_diff(acc: Column, bucket: Column) -> Column:
        return (
            acc + bucket["comments"] * (bucket["sentiment_score"] - F.col("mean")) ** 2
        )

    percents = [
        F.expr(f"(200 * {name} + comment_count) div (2 * comment_count)")
        for name in ("positive", "negative")
    ]
    return project(
        lookup_join(
            per_video,
            latest_metrics.select("video_id", "view_count", "like_count"),
            ["video_id"],
            "left",
        ),
        *(
            "event_id",
            "video_id",
            "content_type",
            "view_count",
            "like_count",
            "comment_count",
            "avg_comment_likes",
        ),
        avg_sentiment=F.round("mean", 12),
        sentiment_stddev=F.round(
            F.sqrt(
                F.try_divide(F.aggregate("scores", F.lit(0.0), add_sq_diff), count - 1)
            ),
            12,
        ),
        positive_comments="positive",
        neutral_comments=count - F.col("positive") - F.col("negative"),
        negative_comments="negative",
        sentiment_breakdown=F.format_string("%d%% pos, %d%% neg", *percents),
    )


def compute_sentiment_quartiles(comments: DataFrame) -> DataFrame:
    """Compute the exact comment count and approximate sentiment quartiles per video and day."""
    quartiles = approx_quartiles("sentiment_score")
    return (
        filter_dated_comments(comments)
        .groupBy("video_id", "comment_date")
        .agg(
            row_count("comment_count"),
            quartiles[0].alias("sentiment_p25"),
            quartiles[1].alias("sentiment_p75"),
        )
    )
