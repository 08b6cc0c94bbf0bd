"""Query entry points for game loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.games import jobs, reports, tables


def game_catalog_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the game tables and return the deals with their value scores."""
    return run_in_scratch(jobs.load_game_catalog, spark, lake_dir)


def best_value_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five deals by rating-weighted savings."""
    return reports.get_best_value_deals(tables.deals.read(spark, data_dir))


def deals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per store."""
    return reports.count_deals_by_store(tables.deals.read(spark, data_dir))


def cards_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per rarity."""
    return reports.count_cards_by_rarity(tables.cards.read(spark, data_dir))


def card_mean_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean power and toughness for cards where both are unsigned integers."""
    return reports.compute_mean_strength(tables.cards.read(spark, data_dir))


def crossover_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return characters that appear in both a TV show and a video game."""
    return reports.find_crossover_characters(tables.characters.read(spark, data_dir))
