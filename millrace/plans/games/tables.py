"""Deal, trading card and character tables. Records are not deduplicated."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.text import join_non_null
from millrace.sources.documents import Feed, read_fields_only
from millrace.sources.fields import (
    Field,
    each,
    identifier,
    number,
    text,
    map_field,
    whole,
)
from millrace.sources.lake import FILES_TABLE

MONEY_TYPE = "decimal(5,2)"


def _comma_separated_field(path: str) -> Field:
    return map_field(each(path, text()), lambda values: join_non_null(values, ", "))


DEALS = Feed(
    "game_deals",
    records="",
    fields={
        "title": text("title"),
        "store_id": identifier("storeID"),
        "normal_price": number("normalPrice", MONEY_TYPE),
        "sale_price": number("salePrice", MONEY_TYPE),
        "savings": number("savings", MONEY_TYPE),
        "rating": whole("ratingPercent"),
    },
)

# Keep power and toughness as strings because they can have non-numeric values such as "1+*".
CARDS = Feed(
    "game_cards",
    records="cards",
    fields={
        "name": text("name"),
        "colors": _comma_separated_field("colors"),
        "rarity": text("rarity"),
        "power": identifier("power"),
        "toughness": identifier("toughness"),
    },
)

CHARACTERS = Feed(
    "game_characters",
    records="data",
    fields={
        "name": text("name"),
        "films": _comma_separated_field("films"),
        "tv_shows": _comma_separated_field("tvShows"),
        "video_games": _comma_separated_field("videoGames"),
    },
)


@dataset("game_deals", FILES_TABLE)
def deals(files: DataFrame) -> DataFrame:
    """Return deals with a ``value_score``: the savings percentage weighted by the game's rating out of 100."""
    score = F.col("savings") * F.col("rating") * Decimal("0.01")
    return read_fields_only(files, DEALS).withColumn(
        "value_score", score.try_cast("decimal(9,2)")
    )


@dataset("game_cards", FILES_TABLE)
def cards(files: DataFrame) -> DataFrame:
    """Return cards with their colors as a comma-separated string."""
    return read_fields_only(files, CARDS)


@dataset("game_characters", FILES_TABLE)
def characters(files: DataFrame) -> DataFrame:
    """Return characters with their films, TV shows and video games as comma-separated strings."""
    return read_fields_only(files, CHARACTERS)
