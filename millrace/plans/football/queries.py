"""Query entry points for football loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.football import jobs, reports, tables
from millrace.plans.football.reports import SEASON


def club_season_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return club season statistics, with goals and cards by match time segment."""
    return run_in_scratch(jobs.load_clubs_and_matches, spark, lake_dir).drop(
        *tables.SEASON_DETAILS
    )


def match_odds_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load betting events and return all bookmaker quotes."""
    return run_in_scratch(jobs.append_betting_events, spark, lake_dir)


def club_duel_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duel win rate per club and season."""
    return reports.compute_duel_win_rates(tables.betting_events.read(spark, data_dir))


def late_goals_by_win_quartile(
    spark: SparkSession, data_dir: str, *, season: int = SEASON
) -> DataFrame:
    """Return the mean late-goal percentage for each league's top and bottom win quartiles."""
    return reports.summarize_late_goals_by_quartile(
        tables.club_seasons.read(spark, data_dir), season
    )


def strong_attack_vs_strong_defence(
    spark: SparkSession, data_dir: str, *, season: int = SEASON
) -> DataFrame:
    """Return mean goals per match when a league's best attacking clubs host its best defensive clubs."""
    matches = tables.matches.read(spark, data_dir)
    return reports.compare_attack_to_defence(
        tables.club_seasons.read(spark, data_dir), matches, season
    )


def top_clubs_by_wins(
    spark: SparkSession, data_dir: str, *, season: int = SEASON
) -> DataFrame:
    """Return the five clubs with the most wins in each league."""
    return reports.get_top_clubs(tables.club_seasons.read(spark, data_dir), season)


def club_main_formations(
    spark: SparkSession, data_dir: str, *, season: int = SEASON
) -> DataFrame:
    """Return each club's main formation, its usage rate and the club's win rate."""
    return reports.summarize_main_formations(
        tables.club_seasons.read(spark, data_dir), season
    )
