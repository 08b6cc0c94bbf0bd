"""Reports on coal emissions, carbon intensity and weather by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import pooled_mean
from millrace.operators.ranking import desc_rounded
from millrace.operators.reshape import project, union_all
from millrace.operators.summaries import with_global_aggregates
from millrace.storage import materialize


def get_top_coal_trend(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return yearly coal emissions for the top states by total coal emissions, breaking ties by name."""
    coal = materialize(summary.select("state", "year", "coal_emissions")).dropna(
        subset="state"
    )
    totals = coal.groupBy("state").agg(F.sum("coal_emissions").alias("total"))
    return coal.join(
        totals.orderBy(desc_rounded("total"), "state").limit(limit),
        "state",
        "left_semi",
    )


def get_highest_coal_shares(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the state-year pairs with the highest share of emissions from coal."""
    return (
        summary.dropna(subset="coal_percent")
        .select("state", "year", "coal_emissions", "total_emissions", "coal_percent")
        .orderBy(desc_rounded("coal_percent"), "state", "year")
        .limit(limit)
    )


def _aggregate_by_state(carbon: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate both feeds by lowercased state, using a union and a single aggregation to avoid join fan-out."""
    intensity = F.try_divide("carbon_kg", "electricity_mwh")
    records = union_all(
        [
            project(carbon, "*", is_carbon=F.lit(True)),
            project(weather, "*", is_carbon=F.lit(False)),
        ]
    )
    in_both_feeds = F.bool_or("is_carbon") & ~F.bool_and("is_carbon")
    return records.groupBy(F.lower("state").alias("state")).agg(
        (in_both_feeds & (F.count("state") > 0)).alias("in_both"),
        F.sum(intensity).alias("intensity_total"),
        F.count(intensity).alias("intensity_count"),
        F.avg("carbon_kg").alias("avg_carbon_kg"),
        F.avg("temperature").alias("avg_temp"),
        F.count_if(F.col("condition") == "Clear").alias("clear_readings"),
    )


def compute_carbon_intensity(carbon: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each state's carbon intensity (kg/MWh), deviation from the national average, and weather metrics."""
    national_avg = pooled_mean("intensity_total", "intensity_count")
    state_avg = F.try_divide("intensity_total", "intensity_count")
    return project(
        with_global_aggregates(
            materialize(_aggregate_by_state(carbon, weather)), national_avg=national_avg
        ).filter("in_both"),
        "state",
        kg_per_mwh=state_avg,
        national_avg="national_avg",
        deviation=state_avg - F.col("national_avg"),
        avg_temp="avg_temp",
        clear_readings="clear_readings",
    )


def compare_carbon_to_clear_weather(carbon: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each state's average carbon estimate and number of clear-weather readings."""
    return (
        _aggregate_by_state(carbon, weather)
        .filter("in_both")
        .select("state", "clear_readings", "avg_carbon_kg")
    )
