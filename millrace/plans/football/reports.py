"""Reports on club results, attack and defence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.nested import find_first, join_struct_arrays
from millrace.functions.numbers import percent
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_key, top_per_group
from millrace.operators.reshape import project
from millrace.operators.sequences import with_ntile
from millrace.operators.summaries import with_group_aggregates
from millrace.sources.documents import FILE_ORDER
from millrace.storage import materialize

SEASON = 2023
LATE_SEGMENT = "76-90"


def compute_duel_win_rates(events: DataFrame) -> DataFrame:
    """Compute the duel win percentage per club and season, using the latest record for each event.

    Player statistics are joined to players within each event row, so only the sums go through a second shuffle.
    """
    latest = newest_per_key(events.dropna(subset="event_id"), ["event_id"], FILE_ORDER)
    players = latest.select(
        "league_id",
        "season",
        F.inline(join_struct_arrays("players", "player_stats", "player_id")),
    )
    return (
        players.select(
            "league_id",
            "season",
            "left.team_id",
            "right.duels_won",
            "right.duels_attempted",
        )
        .dropna(subset=["duels_won", "duels_attempted"])
        .groupBy("league_id", "season", "team_id")
        .agg(
            F.sum("duels_won").alias("duels_won"),
            F.sum("duels_attempted").alias("duels_attempted"),
        )
        .filter(F.col("duels_attempted") > 0)
        .withColumn(
            "duel_win_percentage", F.round(percent("duels_won", "duels_attempted"), 2)
        )
    )


def summarize_late_goals_by_quartile(
    clubs: DataFrame, season: int = SEASON
) -> DataFrame:
    """Average the percentage of goals scored in minutes 76-90 for each league's top and bottom win quartiles."""
    late_goals = find_first(
        "goal_minutes", lambda entry: entry["segment"] == LATE_SEGMENT
    )["total"]
    late_goal_shares = project(
        clubs.filter(
            (F.col("season") == season)
            & (F.col("played") > 0)
            & (F.col("goals_for") > 0)
        ),
        "league",
        "team_id",
        "wins",
        late_share=percent(late_goals, "goals_for"),
    )
    order_by_wins_desc = [F.isnull("wins"), F.bitwise_not("wins"), "team_id"]
    return (
        with_ntile(
            materialize(late_goal_shares),
            "win_quartile",
            4,
            order_by_wins_desc,
            ["league"],
        )
        .filter(F.col("win_quartile").isin(1, 4))
        .groupBy("league", "win_quartile")
        .agg(
            row_count("team_count"), F.avg("late_share").alias("avg_late_goal_percent")
        )
    )


def compare_attack_to_defence(
    clubs: DataFrame, matches: DataFrame, season: int = SEASON
) -> DataFrame:
    """Average goals per league over finished matches where a top-quartile attack hosts a top-quartile defence.

    The exact percentiles keep one counter per distinct goal total, regardless of the number of clubs in a league.
    """
    goals = clubs.filter(F.col("season") == season).select(
        "league", "team_name", "goals_for", "goals_against"
    )
    goals_with_thresholds = with_group_aggregates(
        materialize(goals),
        ["league"],
        strong_attack=F.percentile("goals_for", 0.75),
        strong_defence=F.percentile("goals_against", 0.25),
    )
    top_attacks = goals_with_thresholds.filter(
        F.col("goals_for") >= F.col("strong_attack")
    )
    top_defences = goals_with_thresholds.filter(
        F.col("goals_against") <= F.col("strong_defence")
    )
    in_season = F.col("season_start").between(
        date(season, 8, 1), date(season + 1, 7, 31)
    )
    finished = matches.filter((F.col("status") == "FINISHED") & in_season)
    home_teams = project(top_attacks, "league", home_team="team_name").distinct()
    away_teams = project(top_defences, "league", away_team="team_name").distinct()
    return (
        lookup_join(
            lookup_join(finished, home_teams, ["league", "home_team"]),
            away_teams,
            ["league", "away_team"],
        )
        .groupBy("league")
        .agg(
            row_count("match_count"),
            F.avg("home_goals").alias("avg_home_goals"),
            F.avg("away_goals").alias("avg_away_goals"),
            F.avg(F.col("home_goals").cast("double") + F.col("away_goals")).alias(
                "avg_total_goals"
            ),
        )
    )


def get_top_clubs(clubs: DataFrame, season: int = SEASON, limit: int = 5) -> DataFrame:
    """Return the clubs with the most wins in each league, with goals scored and conceded per game."""
    season_clubs = clubs.filter(F.col("season") == season)
    return project(
        top_per_group(
            season_clubs, ["league"], [F.desc("wins"), "team_id"], limit, place="place"
        ),
        "league",
        "place",
        "team_name",
        "wins",
        "played",
        "goals_per_game",
        conceded_per_game=F.try_divide("goals_against", "played"),
    )


def summarize_main_formations(clubs: DataFrame, season: int = SEASON) -> DataFrame:
    """Compute each club's win percentage and the percentage of games played in its main formation."""
    is_eligible = (
        (F.col("season") == season)
        & (F.col("played") > 0)
        & F.col("main_formation_games").isNotNull()
    )
    return project(
        clubs.filter(is_eligible),
        "league",
        "team_id",
        "team_name",
        "main_formation",
        "main_formation_games",
        "played",
        main_formation_percent=percent("main_formation_games", "played"),
        win_percent=percent("wins", "played"),
    )
