"""Track the load outcome of each dataset in a multi-step run."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SUCCESS = "success"
ERROR = "error"


class LoadOutcome(NamedTuple):
    """Row count, status and duration of a single dataset load."""

    dataset: str
    rows_written: int
    status: str
    seconds: float


def get_failed_datasets(outcomes: Sequence[LoadOutcome]) -> list[str]:
    """Return the names of the datasets that failed to load."""
    return [outcome.dataset for outcome in outcomes if outcome.status != SUCCESS]


def attempt(
    dataset: str, load: Callable[[], DataFrame], inputs: Sequence[LoadOutcome] = ()
) -> LoadOutcome:
    """Run ``load``, count the stored rows it returns, and report the outcome. Failures are logged, not raised.

    The load is skipped and marked as failed if any of its upstream ``inputs`` failed.
    """
    failed_inputs = get_failed_datasets(inputs)
    if failed_inputs:
        log.error(
            "Not loading %s, because %s failed.", dataset, ", ".join(failed_inputs)
        )
        return LoadOutcome(dataset, 0, ERROR, 0.0)
    start_time = time.monotonic()
    try:
        rows_written, status = load().count(), SUCCESS
    except Exception:
        log.exception("Loading %s failed.", dataset)
        rows_written, status = 0, ERROR
    return LoadOutcome(dataset, rows_written, status, time.monotonic() - start_time)


def summarize_outcomes(
    spark: SparkSession, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    """Build a run summary DataFrame with one row per load outcome."""
    rows = F.array(*[F.struct(*map(F.lit, outcome)) for outcome in outcomes])
    schema = "array<struct<dataset: string, rows_written: bigint, status: string, seconds: double>>"
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows.cast(schema)))


def extract_outcomes(result: DataFrame) -> list[LoadOutcome]:
    """Collect the load outcomes from a job's result, or return an empty list if it is not a run summary."""
    return (
        [LoadOutcome(*row) for row in result.collect()]
        if tuple(result.columns) == LoadOutcome._fields
        else []
    )
