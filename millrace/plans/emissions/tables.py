"""Fuel emissions, carbon estimates and state weather tables. Records are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset, feed_dataset
from millrace.functions.numbers import percent
from millrace.operators.summaries import pivot_sums
from millrace.sources.documents import Feed
from millrace.sources.fields import epoch, instant, number, text, whole

# Maps each summary column to its lowercase fuel ID.
FUELS = {
    "coal_emissions": "coal",
    "gas_emissions": "ng",
    "petroleum_emissions": "pet",
    "other_emissions": "oth",
}

FUEL_EMISSIONS = Feed(
    "fuel_emissions",
    records="",
    fields={
        "state": text("stateid"),
        "year": whole("period"),
        "fuel": text("fuelid"),
        "kilotons": number("co2-thousand-metric-tons"),
    },
)

CARBON = Feed(
    "carbon",
    records="",
    fields={
        "state": text("state"),
        "electricity_mwh": number("electricity_value"),
        "estimated_at": instant("estimated_at"),
        "carbon_kg": number("carbon_kg"),
    },
)

STATE_WEATHER = Feed(
    "state_weather",
    records="",
    fields={
        "state": text("state"),
        "observed_at": epoch("weather.dt"),
        "temperature": number("weather.main.temp"),
        "humidity": whole("weather.main.humidity"),
        "condition": text("weather.weather[0].main"),
    },
)

fuel_emissions = feed_dataset(
    FUEL_EMISSIONS, "Kilotons of CO2 per state, year and fuel."
)
carbon = feed_dataset(
    CARBON, "Estimates of the carbon behind an amount of electricity in a state."
)
state_weather = feed_dataset(STATE_WEATHER, "Weather readings per state.")


@dataset("state_fuel_summary", fuel_emissions)
def fuel_summary(emissions: DataFrame) -> DataFrame:
    """Pivot CO2 kilotons by fuel for each state and year, adding the total and coal's percentage of it."""
    summary = pivot_sums(
        emissions,
        ["state", "year"],
        F.lower("fuel"),
        "kilotons",
        FUELS,
        "total_emissions",
    )
    coal_percent = F.when(
        F.col("total_emissions") > 0, percent("coal_emissions", "total_emissions")
    )
    return summary.withColumn("coal_percent", coal_percent)
