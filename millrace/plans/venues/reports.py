"""Reports on event hotspots and business category performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import pooled_mean, row_count
from millrace.functions.numbers import or_zero
from millrace.operators.joins import band_join
from millrace.operators.ranking import desc_rounded
from millrace.operators.reshape import drop_nulls, project
from millrace.operators.summaries import count_by, most_frequent
from millrace.plans.venues.tables import explode_categories
from millrace.storage import materialize

# Weight of each event in a postal code's opportunity score.
EVENT_WEIGHT = 5.0

# Latitude and longitude tolerance, in degrees, for matching a forecast to a business.
NEARBY_THRESHOLD_DEGREES = 0.1


def get_event_hotspots(
    events: DataFrame, businesses: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the postal codes with the most events. Both sides are aggregated before the join."""
    top_zip_codes = most_frequent(
        drop_nulls(events, "zip_code"), ["zip_code"], "event_count", top_n
    )
    business_counts = count_by(businesses, ["zip_code"], "business_count")
    return project(
        top_zip_codes.join(business_counts, "zip_code", "left"),
        zip="zip_code",
        event_count="event_count",
        business_count=or_zero("business_count"),
        opportunity_score=F.col("event_count") * EVENT_WEIGHT,
    )


def rank_categories_by_rating(
    businesses: DataFrame, min_businesses: int = 5, top_n: int = 10
) -> DataFrame:
    """Return the top categories by average rating, breaking ties by higher business count."""
    return (
        explode_categories(businesses)
        .groupBy("category")
        .agg(
            row_count("num_businesses"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_pop("rating").alias("rating_stddev"),
        )
        .filter(F.col("num_businesses") >= min_businesses)
        .orderBy(desc_rounded("avg_rating"), F.desc("num_businesses"), "category")
        .limit(top_n)
    )


def rank_categories_by_business_count(
    businesses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top categories by number of distinct business names."""
    counts = (
        explode_categories(businesses)
        .groupBy("category")
        .agg(F.count_distinct("name").alias("num_businesses"))
    )
    return counts.orderBy(F.desc("num_businesses"), "category").limit(top_n)


def summarize_reviews_near_forecasts(
    businesses: DataFrame, forecasts: DataFrame, min_pairs: int = 3, top_n: int = 10
) -> DataFrame:
    """Return the top category and temperature combinations by average review count over business-forecast pairs.

    A business without a nearby forecast counts once, with a null temperature. To avoid materializing every
    pair, businesses are pre-aggregated per forecast location, then joined to that location's temperature counts.
    """
    location_keys = ["forecast_lat", "forecast_lon"]
    temperatures = project(
        forecasts, "temperature", forecast_lat="latitude", forecast_lon="longitude"
    )
    temperature_counts = materialize(
        count_by(temperatures, [*location_keys, "temperature"], "forecasts")
    )
    business_totals = (
        explode_categories(businesses)
        .groupBy("latitude", "longitude", "category")
        .agg(
            row_count("entries"),
            F.count("review_count").alias("reviewed"),
            F.sum(F.col("review_count").cast("double")).alias("reviews"),
        )
    )
    join_columns = [("latitude", "forecast_lat"), ("longitude", "forecast_lon")]
    location_totals = (
        band_join(
            business_totals,
            temperature_counts.select(*location_keys).distinct(),
            join_columns,
            NEARBY_THRESHOLD_DEGREES,
            "left",
        )
        .groupBy(*location_keys, "category")
        .agg(*[F.sum(name).alias(name) for name in ("entries", "reviewed", "reviews")])
    )

    def weight_by_forecast_count(name: str) -> Column:
        return F.col(name) * F.coalesce("forecasts", F.lit(1))

    return (
        location_totals.join(temperature_counts, location_keys, "left")
        .groupBy("category", "temperature")
        .agg(
            F.sum(weight_by_forecast_count("entries")).alias("num_businesses"),
            pooled_mean(
                weight_by_forecast_count("reviews"),
                weight_by_forecast_count("reviewed"),
            ).alias("avg_review_count"),
        )
        .filter(F.col("num_businesses") >= min_pairs)
        .orderBy(
            F.desc("avg_review_count"),
            F.desc("num_businesses"),
            "category",
            "temperature",
        )
        .limit(top_n)
    )
