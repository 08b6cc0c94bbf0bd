"""Deal rankings and summary reports for cards and characters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import matches_pattern
from millrace.functions.text import is_filled
from millrace.operators.reshape import drop_nulls
from millrace.operators.summaries import most_frequent


def get_best_value_deals(deals: DataFrame, limit: int = 5) -> DataFrame:
    """Return the deals with the highest value score, breaking ties by the remaining columns."""
    return (
        drop_nulls(deals, "value_score")
        .orderBy(F.desc("value_score"), *deals.columns)
        .limit(limit)
    )


def count_deals_by_store(deals: DataFrame) -> DataFrame:
    """Count deals per store, sorted by descending count."""
    return most_frequent(deals, ["store_id"], "deal_count")


def count_cards_by_rarity(cards: DataFrame) -> DataFrame:
    """Count cards per rarity, sorted by descending count."""
    return most_frequent(cards, ["rarity"], "card_count")


def compute_mean_strength(cards: DataFrame) -> DataFrame:
    """Return a single row with mean power and toughness for cards where both are unsigned integers."""
    measure_cols = ("power", "toughness")
    numeric_cards = drop_nulls(cards, *measure_cols).filter(
        matches_pattern("power", r"\d+") & matches_pattern("toughness", r"\d+")
    )
    return numeric_cards.agg(
        *[
            F.avg(F.col(name).cast("double")).alias(f"avg_{name}")
            for name in measure_cols
        ]
    )


def find_crossover_characters(characters: DataFrame) -> DataFrame:
    """Return characters that appear in both a TV show and a video game."""
    non_null = drop_nulls(characters, "tv_shows", "video_games")
    return non_null.filter(is_filled("tv_shows") & is_filled("video_games")).select(
        "name", "tv_shows", "video_games"
    )
