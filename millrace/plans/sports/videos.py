"""Transformations for video metadata, daily metrics and comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.labels import classify_by_keywords
from millrace.functions.nested import filter_by_keywords, null_if_no_items
from millrace.functions.numbers import or_zero
from millrace.functions.parsing import parse_duration, parse_instant, parse_whole
from millrace.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, word_list_score
from millrace.operators.ranking import newest_per_key, top_per_group
from millrace.operators.reshape import compute_once, flatten_structs, project
from millrace.operators.series import with_deltas
from millrace.operators.validation import (
    ValidationResult,
    parseable,
    required,
    validate,
)

# Keywords for each content type. The first matching type takes precedence.
CONTENT_KEYWORDS = {
    "highlight": ("highlight", "best moments"),
    "full_game": ("full game", "full match", "complete"),
    "interview": ("interview", "press", "conference"),
    "analysis": ("analysis", "breakdown", "review"),
    "preview": ("preview", "upcoming", "before"),
}

# Keywords that identify sports tags.
SPORTS_KEYWORDS = (
    """sport football soccer basketball baseball tennis golf rugby cricket hockey league
    championship tournament match game highlight goal score win""".split()
)

# Columns stored with a video or comment but not needed for analysis.
VIDEO_DETAIL_COLUMNS = ("channel_title", "description", "tags")
COMMENT_DETAIL_COLUMNS = ("author", "comment_text")

SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
METRIC_KEYS = ("video_id", "snapshot_date")
COUNT_COLUMNS = ("view_count", "like_count", "dislike_count", "comment_count")
DAILY_DELTA_COLUMNS = {
    "daily_views": "view_count",
    "daily_likes": "like_count",
    "daily_comments": "comment_count",
}


def videos(snapshots: DataFrame) -> ValidationResult:
    """Deduplicate to one row per video, using the latest snapshot that has an ID and a title."""
    valid, rejected = validate(
        flatten_structs(snapshots, "snippet"), required("video_id", "title")
    )
    typed = project(
        newest_per_key(valid, ["video_id"], SNAPSHOT_ORDER),
        "video_id",
        "channel_id",
        "title",
        published_at=parse_instant("published_at"),
        duration_seconds=parse_duration("duration"),
        # Keywords contain no newlines, so a match cannot span the title and description.
        content_type=classify_by_keywords(
            F.concat_ws("\n", "title", "description"), CONTENT_KEYWORDS, "unknown"
        ),
        sports_tags=null_if_no_items(filter_by_keywords("tags", SPORTS_KEYWORDS)),
        **{name: name for name in VIDEO_DETAIL_COLUMNS},
    )
    return ValidationResult(typed, rejected)


def validate_snapshots(snapshots: DataFrame) -> ValidationResult:
    """Validate video IDs and integer counts, cast counts (null becomes 0), and add the date and engagement rate."""
    valid, rejected = validate(
        snapshots.select("video_id", *SNAPSHOT_ORDER, "stats.*"),
        required("video_id"),
        *[
            parseable(f"Invalid numeric value for {name}", parse_whole, name)
            for name in COUNT_COLUMNS
        ],
    )
    typed = project(
        valid,
        *SNAPSHOT_ORDER,
        "video_id",
        snapshot_date=F.to_date("fetched_at"),
        **{name: or_zero(F.col(name).try_cast("bigint")) for name in COUNT_COLUMNS},
    )
    reactions = (
        F.col("like_count").cast("double")
        + F.col("dislike_count")
        + F.col("comment_count")
    )
    engagement_rate = F.when(
        F.col("view_count") > 0, reactions / F.col("view_count")
    ).otherwise(0.0)
    return ValidationResult(
        typed.withColumn("engagement_rate", engagement_rate), rejected
    )


def compute_daily_deltas(counted: DataFrame) -> DataFrame:
    """Keep the latest snapshot per video and day, and compute deltas from the video's previous snapshot date.

    ``counted`` holds the accepted rows from ``validate_snapshots``.
    """
    daily_snapshots = newest_per_key(counted, METRIC_KEYS, SNAPSHOT_ORDER)
    return with_deltas(
        daily_snapshots, ["video_id"], "snapshot_date", DAILY_DELTA_COLUMNS
    )


def build_daily_metrics(snapshots: DataFrame) -> ValidationResult:
    """Build one row per video and day with cumulative counts, engagement rate and daily deltas."""
    valid, rejected = validate_snapshots(snapshots)
    return ValidationResult(compute_daily_deltas(valid).drop(*SNAPSHOT_ORDER), rejected)


def last_two_days(known: DataFrame, counted: DataFrame) -> DataFrame:
    """Merge existing and new snapshots, keeping the latest for each of a video's two most recent dates.

    This is all the state needed to compute deltas for on-time snapshots.
    """
    daily_snapshots = newest_per_key(
        known.unionByName(counted), METRIC_KEYS, SNAPSHOT_ORDER
    )
    return top_per_group(daily_snapshots, ["video_id"], [F.desc("snapshot_date")], 2)


def classify_snapshot_arrivals(state: DataFrame, counted: DataFrame) -> DataFrame:
    """Flag late-arriving data for each video with new snapshots.

    ``first_day`` is the earliest new snapshot date. ``is_late`` is true if it precedes the latest date in ``state``.
    """
    first_new_dates = counted.groupBy("video_id").agg(
        F.min("snapshot_date").alias("first_day")
    )
    last_known_dates = state.groupBy("video_id").agg(
        F.max("snapshot_date").alias("last_day")
    )
    is_late = (F.col("first_day") < F.col("last_day")).eqNullSafe(True)
    return project(
        first_new_dates.join(last_known_dates, "video_id", "left"),
        "video_id",
        "first_day",
        is_late=is_late,
    )


def compute_on_time_deltas(
    state: DataFrame, counted: DataFrame, on_time_arrivals: DataFrame
) -> DataFrame:
    """Compute daily deltas for videos with no late snapshots, starting at their earliest new snapshot date.

    ``on_time_arrivals`` holds the rows from ``classify_snapshot_arrivals`` that are not late.
    """
    deltas = compute_daily_deltas(
        state.unionByName(counted).join(on_time_arrivals, "video_id")
    )
    return deltas.filter(F.col("snapshot_date") >= F.col("first_day")).drop(
        "first_day", "is_late"
    )


def compute_daily_delta_upserts(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the daily delta rows to upsert into the stored metrics for a batch of new snapshots.

    A late-arriving snapshot affects both its own date and the deltas of the next snapshot date.
    """
    history = stored.join(
        counted.select("video_id").distinct(), "video_id", "left_semi"
    )
    history = history.withColumn("_stored_changes", F.struct(*DAILY_DELTA_COLUMNS))
    deltas = compute_daily_deltas(
        history.unionByName(counted, allowMissingColumns=True)
    )
    return deltas.filter(
        ~F.col("_stored_changes").eqNullSafe(F.struct(*DAILY_DELTA_COLUMNS))
    ).select(*stored.columns)


def comments(
    raw_comments: DataFrame,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Score each comment's sentiment using the positive and negative word lists. Duplicates are retained."""
    return project(
        compute_once(raw_comments, "published_at", parse_instant("published_at")),
        "comment_id",
        "video_id",
        parent_id="reply_to_id",
        published_at="published_at",
        like_count=or_zero("like_count"),
        sentiment_score=word_list_score("comment_text", positive, negative),
        **{name: name for name in COMMENT_DETAIL_COLUMNS},
    )
