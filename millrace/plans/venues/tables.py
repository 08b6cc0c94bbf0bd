"""Business, venue event and forecast datasets. Records are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import feed_dataset
from millrace.functions.text import join_non_null, or_empty, split_trimmed
from millrace.sources.documents import Feed
from millrace.sources.fields import each, flag, instant, number, text, map_field, whole

BUSINESSES = Feed(
    "businesses",
    records="businesses",
    fields={
        "name": text("name"),
        "rating": number("rating"),
        "review_count": whole("review_count"),
        "categories": map_field(
            each("categories", text("title")), lambda titles: join_non_null(titles, ",")
        ),
        "address": map_field(
            each("location.display_address", text()),
            lambda lines: join_non_null(lines, " "),
        ),
        "city": text("location.city"),
        "zip_code": text("location.zip_code"),
        "latitude": number("coordinates.latitude"),
        "longitude": number("coordinates.longitude"),
        "price": map_field(text("price"), or_empty),
        "is_closed": map_field(
            flag("is_closed"), lambda is_closed: is_closed.eqNullSafe(True)
        ),
    },
)

VENUE_EVENTS = Feed(
    "venue_events",
    records="_embedded.events",
    fields={
        "name": text("name"),
        "zip_code": text("_embedded.venues[0].postalCode"),
        "starts_at": instant("dates.start.dateTime"),
        "ends_at": instant("dates.end.dateTime"),
    },
)

FORECASTS = Feed(
    "forecasts",
    records="list",
    header={
        "city": text("city.name"),
        "latitude": number("city.coord.lat"),
        "longitude": number("city.coord.lon"),
    },
    fields={
        "forecast_for": instant("dt_txt"),
        "condition": text("weather[0].main"),
        "temperature": number("main.temp"),
        "humidity": whole("main.humidity"),
    },
)

businesses = feed_dataset(
    BUSINESSES, "Businesses with their categories, address and rating.", "file_id"
)
venue_events = feed_dataset(
    VENUE_EVENTS, "Events with the postal code of their venue.", "file_id"
)
forecasts = feed_dataset(FORECASTS, "Weather forecasts per city and time.", "file_id")


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode the comma-separated ``categories`` column into one row per business and ``category``."""
    return df.withColumn("category", F.explode(split_trimmed("categories")))
