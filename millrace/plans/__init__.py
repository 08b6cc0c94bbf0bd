"""Jobs and reports, with one package per domain. Every package has the same structure:

``tables``   the domain's tables and views, each a function from raw rows to typed rows;
``reports``  analyses of those tables, as functions from DataFrames to a DataFrame;
``jobs``     load jobs that take a ``Lake`` and a ``Warehouse``; ``ROUTINE`` lists those that populate all tables;
``queries``  every job and report as a function of a session and a directory. A ``lake_dir`` is a lake, and
             a ``data_dir`` is a lake or a loaded warehouse;
``sql/``     equivalent DuckDB SQL queries, used to verify the results independently.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake

# Default reference date for reports on relative periods such as "today" or "last week".
REPORT_DATE = date(2025, 5, 16)

Job = Callable[[Lake, Warehouse], DataFrame]


def run_in_scratch(job: Job, spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run a job over the whole lake, writing to a new scratch warehouse, and return its output table."""
    return job(Lake(spark, lake_dir), Warehouse.scratch(spark))
