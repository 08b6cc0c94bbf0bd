"""Common table loading strategies. Each is idempotent and safe to rerun."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.datasets import Dataset
from millrace.functions.parsing import (
    parse_date,
    parse_instant,
    parse_number,
    parse_whole,
)
from millrace.functions.text import is_filled
from millrace.session import run_together
from millrace.sinks.tables import Table
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import Feed, filter_by_feeds
from millrace.sources.lake import FILES_TABLE, Lake
from millrace.streaming.runner import run_stream

log = logging.getLogger(__name__)

# String parser for each data type that a strict load supports.
_PARSERS = {
    "bigint": parse_whole,
    "double": parse_number,
    "date": parse_date,
    "timestamp": parse_instant,
}

# A method such as ``Warehouse.export_csv``, which writes rows in a text format and reads them back.
Export = Callable[..., DataFrame]


def replace_tables(
    lake: Lake, warehouse: Warehouse, *datasets: Dataset, through: Export | None = None
) -> list[DataFrame]:
    """Fully refresh tables concurrently from the lake and return the stored tables.

    If ``through`` is given, each dataset is exported first and then loaded from that export.
    """

    def load_dataset(target: Dataset) -> DataFrame:
        df = target.derive(lake)
        return target.replace(
            warehouse, through(warehouse, target.name, df) if through else df
        )

    return run_together(
        lake.spark, *[partial(load_dataset, target) for target in datasets]
    )


class LoadResult(NamedTuple):
    """Result of a strict load. ``status`` is either ``replaced``, or ``failed`` with the error in ``cause``."""

    status: str
    input_rows: int
    cause: str | None = None


def _cast_strict(column: StructField) -> Column:
    type_name = column.dataType.simpleString()
    if type_name == "string":
        return F.col(column.name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{column.name} is not a {type_name}: "), column.name)
    )
    return F.when(
        is_filled(column.name), F.coalesce(_PARSERS[type_name](column.name), cast_error)
    ).alias(column.name)


def replace_table_strict(raw_df: DataFrame, schema: str, target: Table) -> LoadResult:
    """Cast string columns to ``schema`` and overwrite the table, leaving it unchanged if any value fails to parse.

    Nulls and empty strings become null in non-string columns. Failures are logged and returned, not raised.
    """
    input_rows = raw_df.count()
    try:
        target.replace(raw_df.select(*map(_cast_strict, StructType.fromDDL(schema))))
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.error("%s was not replaced: %s", target.path, error)
        return LoadResult("failed", input_rows, str(error))
    return LoadResult("replaced", input_rows)


def append_new_files(
    lake: Lake,
    warehouse: Warehouse,
    target: Dataset,
    *feeds: Feed,
    through: Export | None = None,
    **options: Any,
) -> DataFrame:
    """Incrementally append rows from files that landed in ``feeds`` since the last run, and return the table."""
    table = target.table(warehouse)

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        df = target(files_df, **options)
        table.append_batch(
            through(warehouse, target.name, df, batch_id) if through else df, batch_id
        )

    run_stream(
        filter_by_feeds(lake.stream(FILES_TABLE), *feeds),
        warehouse,
        target.name,
        write_batch,
    )
    return table.read(target.derive(lake, **options).schema)
