"""Price history and labor series datasets. Later files revise earlier ones, so the latest value is kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.dates import year_month
from millrace.functions.labels import map_code_to_label
from millrace.functions.parsing import parse_instant, parse_number, parse_whole
from millrace.operators.ranking import newest_per_key
from millrace.operators.reshape import drop_nulls, project, union_all
from millrace.sources.csv_documents import CsvFeed, read_csv_records
from millrace.sources.documents import (
    FILE_ORDER,
    Feed,
    read_records,
    explode_inner_records,
)
from millrace.sources.fields import day, each, epoch, number, record, text, whole
from millrace.sources.lake import FILES_TABLE

# Labor series IDs and the industry label for each employment series.
PRICE_SERIES = "CPI0"
UNEMPLOYMENT_SERIES = "UNR3"
EMPLOYMENT_PREFIX = "EMP"
INDUSTRIES = {
    "EMP1": "Total Nonfarm Employment",
    "EMP6": "Manufacturing Employment",
    "EMP7": "Leisure and Hospitality Employment",
}

STOCK_HISTORY = CsvFeed(
    "stock_history", ("ticker", "Date", "Open", "Close", "Volume"), id_column="ticker"
)

COIN_PRICES = Feed(
    "coin_prices",
    records=None,
    fields={
        "symbol": text("id"),
        "prices": each(
            "prices",
            record(priced_at=epoch("[0]", per_second=1000), price=number("[1]")),
        ),
    },
)

PRICE_INDEX = Feed(
    "price_index",
    records="observations",
    fields={"cpi_date": day("date"), "cpi_value": number("value")},
)

LABOR_SERIES = Feed(
    "labor_series",
    records="Results.series",
    fields={
        "series_id": text("seriesID"),
        "data": each(
            "data",
            record(
                year=whole("year"),
                period=text("period"),
                month=text("periodName"),
                value=number("value"),
            ),
        ),
    },
)


@dataset("stock_prices", FILES_TABLE)
def stock_prices(files: DataFrame) -> DataFrame:
    """Return the latest record for each ticker and timestamp. ``price`` is the closing price."""
    records = project(
        read_csv_records(files, STOCK_HISTORY),
        *FILE_ORDER,
        symbol="ticker",
        priced_at=parse_instant("Date"),
        open=parse_number("Open"),
        price=parse_number("Close"),
        volume=parse_whole("Volume"),
    )
    valid_records = drop_nulls(records, "symbol", "priced_at", "price")
    return newest_per_key(valid_records, ["symbol", "priced_at"], FILE_ORDER).drop(
        *FILE_ORDER
    )


@dataset("coin_prices", FILES_TABLE)
def coin_prices(files: DataFrame) -> DataFrame:
    """Return the latest record for each coin and timestamp."""
    columns = ["symbol", "priced_at", "price"]
    prices = explode_inner_records(read_records(files, COIN_PRICES), "prices").dropna(
        subset=columns
    )
    return newest_per_key(
        prices, ["symbol", "priced_at"], [*FILE_ORDER, "inner_index"]
    ).select(*columns)


@dataset("asset_prices", stock_prices, coin_prices)
def asset_prices(stocks: DataFrame, coins: DataFrame) -> DataFrame:
    """Union stock and coin prices, adding ``asset_type`` and ``month`` columns."""
    price_dfs = [
        df.select(F.lit(asset_type).alias("asset_type"), "symbol", "priced_at", "price")
        for asset_type, df in {"stock": stocks, "coin": coins}.items()
    ]
    return union_all(price_dfs).withColumn("month", year_month("priced_at"))


@dataset("price_index", FILES_TABLE)
def price_index(files: DataFrame) -> DataFrame:
    """Return the latest consumer price index value per month. A missing-value marker never overwrites a number."""
    values = drop_nulls(read_records(files, PRICE_INDEX), *PRICE_INDEX.fields)
    with_month = values.withColumn("month", year_month("cpi_date"))
    return newest_per_key(with_month, ["month"], FILE_ORDER).select(
        "month", *PRICE_INDEX.fields
    )


@dataset("labor_values", FILES_TABLE)
def labor_values(files: DataFrame) -> DataFrame:
    """Return the latest value for each labor series, year and period."""
    keys = ["series_id", "year", "period"]
    values = explode_inner_records(read_records(files, LABOR_SERIES), "data").dropna(
        subset=[*keys, "value"]
    )
    return newest_per_key(values, keys, [*FILE_ORDER, "inner_index"]).select(
        *keys, "month", "value"
    )


@dataset("consumer_prices", labor_values)
def consumer_prices(values: DataFrame) -> DataFrame:
    """Return the CPI series from ``labor_values``."""
    return project(
        values.filter(F.col("series_id") == PRICE_SERIES),
        "year",
        "period",
        "month",
        cpi_value="value",
    )


@dataset("unemployment", labor_values)
def unemployment(values: DataFrame) -> DataFrame:
    """Return the unemployment rate series from ``labor_values``."""
    rates = values.filter(F.col("series_id") == UNEMPLOYMENT_SERIES)
    return project(rates, "year", "period", unemployment_rate="value")


@dataset("employment", labor_values)
def employment(values: DataFrame) -> DataFrame:
    """Return the employment series from ``labor_values``, labelled by industry."""
    return project(
        values.filter(F.col("series_id").startswith(EMPLOYMENT_PREFIX)),
        "series_id",
        "year",
        "period",
        industry=map_code_to_label("series_id", INDUSTRIES, "Unknown"),
        employment_level="value",
    )
