"""Link videos and search scores to teams and events.

A video is linked to every event between the two teams mentioned in its title. This pair of team names is a
*matchup*. Reports aggregate videos per matchup before joining events, which avoids a many-to-many join
explosion for matchups with many events and many videos.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import pooled_mean
from millrace.operators.joins import either_key_join
from millrace.operators.reshape import project, union_all
from millrace.operators.substrings import match_patterns, build_pattern
from millrace.storage import materialize

# Events that share these keys have the same videos on the same days.
GAME_KEYS = ("matchup", "event_date")

_SCORE_JOIN_KEYS = [
    ("home_team_id", "related_team_id"),
    ("away_team_id", "related_team_id"),
    ("event_id", "related_event_id"),
]


def matchup() -> Column:
    """Return an event's two team names, lowercased and in canonical order, or null if either is missing."""
    return build_pattern("home_team_name", "away_team_name")


def materialize_event_matchups(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the events' IDs, date, ``matchup`` and ``columns`` for plans that read them more than once."""
    key_columns = ["event_id", "event_date", "home_team_id", "away_team_id"]
    return materialize(project(events, *key_columns, *columns, matchup=matchup()))


def link_videos_to_matchups(videos: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per video and event ``matchup`` mentioned in its title."""
    return match_patterns(videos, "title", events, "matchup")


def build_title_links(
    videos: DataFrame, teams: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per video and team or event mentioned in its title, scanning the titles only once."""
    team_targets = project(
        teams,
        link_type=F.lit("team"),
        target_id="team_id",
        names=build_pattern("team_name"),
    )
    event_targets = project(
        events, link_type=F.lit("event"), target_id="event_id", names=matchup()
    )
    targets = materialize(union_all([team_targets, event_targets]))
    title_matches = match_patterns(
        videos.select("video_id", "title"), "title", targets, "names"
    )
    return title_matches.join(targets, "names").select(
        "video_id", "link_type", "target_id"
    )


def aggregate_links_by_video(links: DataFrame) -> DataFrame:
    """Return one row per linked video with ``team_ids`` and ``event_ids`` arrays in ascending order."""

    def collect_target_ids(link_type: str) -> Column:
        ids = F.collect_list(
            F.when(F.col("link_type") == link_type, F.col("target_id"))
        )
        return F.sort_array(ids).alias(f"{link_type}_ids")

    return links.groupBy("video_id").agg(
        collect_target_ids("team"), collect_target_ids("event")
    )


def daily_scores(
    events: DataFrame,
    trends: DataFrame,
    day_range: tuple[int, int],
    by: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the daily sum, count and max of the scores for each event or either team, within ``day_range``.

    ``day`` is the offset from the event date and ``interest`` is the daily mean. A score matching multiple join
    keys is counted once. ``by`` adds grouping columns, and ``carried`` lists event columns to pass through.
    """
    aggregations = [
        F.sum("score_total").alias("score_total"),
        F.sum("score_count").alias("score_count"),
        F.max("peak_score").alias("peak_score"),
    ]
    scores = project(
        trends,
        "*",
        score_total="interest_score",
        score_count=F.lit(1),
        peak_score="interest_score",
    )

    # Bin dates by the range length so each event explodes into at most two rows instead of one per day.
    def date_bin(date_column: str, offset: int = 0) -> Column:
        return F.floor(
            (F.unix_date(F.to_date(date_column)) + offset)
            / (day_range[1] - day_range[0] + 1)
        )

    binned_events = events.withColumn(
        "_period",
        F.explode(
            F.sequence(*[date_bin("event_date", offset) for offset in day_range])
        ),
    )
    scores = scores.withColumn("_period", date_bin("date"))
    day_offset = F.datediff("date", "event_date").cast("bigint").alias("day")
    matched_scores = either_key_join(
        binned_events,
        scores,
        _SCORE_JOIN_KEYS,
        ["_period"],
        aggregations,
        ["date", *by],
    )
    interest = pooled_mean("score_total", "score_count").alias("interest")
    return (
        matched_scores.filter(day_offset.between(*day_range))
        .groupBy("event_id", *carried, *by, "date", day_offset)
        .agg(*aggregations, interest)
    )


def mean_score(day_filter: Column) -> Column:
    """Return the pooled mean score over an event's ``daily_scores`` rows that match ``day_filter``."""
    return pooled_mean("score_total", "score_count", day_filter)
