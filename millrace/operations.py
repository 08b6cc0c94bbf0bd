"""Cross-subject operations: refreshing the whole warehouse and querying its tables with SQL."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace import catalog
from millrace.runs import (
    attempt,
    get_failed_datasets,
    extract_outcomes,
    summarize_outcomes,
)
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake

MAX_CONCURRENT_JOBS = 4


def _run_whole(job: catalog.Runnable, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Run a job and raise if its result reports any failed steps."""
    result = job(lake, warehouse)
    failed_datasets = get_failed_datasets(extract_outcomes(result))
    if failed_datasets:
        raise RuntimeError(
            f"{job.__name__} could not load {', '.join(failed_datasets)}."
        )
    return result


def refresh(
    lake: Lake,
    warehouse: Warehouse,
    *,
    subjects: Sequence[str] = (),
    jobs_at_once: int = MAX_CONCURRENT_JOBS,
) -> DataFrame:
    """Refresh the tables of the given subjects (all by default) from the lake.

    A failed job does not stop the others. Returns a summary of job outcomes, which is also written as JSON.
    """
    if warehouse.refresh_every:
        raise ValueError(
            "A refresh must end; run a stream that should keep going as a job of its own."
        )
    jobs = [
        job
        for subject in subjects or catalog.subjects()
        for job in catalog.routine_jobs(subject)
    ]
    attempts = [
        partial(attempt, job.__name__, partial(_run_whole, job, lake, warehouse))
        for job in jobs
    ]
    outcomes = run_together(lake.spark, *attempts, at_most=jobs_at_once)
    return warehouse.export_json(
        "refresh_summary", summarize_outcomes(lake.spark, outcomes)
    )


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against a warehouse's tables and views, or against those derived from a lake.

    Opening a table requires a file listing, so only tables named in the statement are opened.
    """
    datasets = catalog.datasets()
    warehouse = Warehouse(spark, data_dir)
    for name in set(re.findall(r"\w+", statement.lower())):
        if name in datasets:
            try:
                datasets[name].as_view(datasets[name].read(spark, data_dir))
            except FileNotFoundError:
                # The token may just be a column name. If it is not, Spark reports the missing table.
                spark.catalog.dropTempView(name)
        elif warehouse.table(name).exists():
            warehouse.table(name).read_evolved().createOrReplaceTempView(name)
    return spark.sql(statement)
