"""Run streaming queries that write micro-batches to a warehouse."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from millrace.session import run_together
from millrace.sinks.tables import Table
from millrace.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Backoff delay in seconds before each retry of a failed batch.
RETRY_PAUSES = (1, 4)


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process each micro-batch of ``stream_df`` with ``handle``, resuming from the checkpoint called ``name``.

    A failed batch is retried and, if retries are exhausted, replayed after a restart, always with the
    same rows and batch ID. The handler must therefore be idempotent.
    """
    trigger_interval = warehouse.refresh_every
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .foreachBatch(partial(_handle_with_retries, name, handle))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _handle_with_retries(
    name: str, handle: BatchHandler, rows: DataFrame, batch: int
) -> None:
    log.info("Starting batch %s of %s.", batch, name)
    for delay in RETRY_PAUSES:
        try:
            handle(rows, batch)
        except Exception:
            log.exception(
                "Batch %s of %s failed; trying again in %s s.", batch, name, delay
            )
            time.sleep(delay)
        else:
            return
    handle(rows, batch)


def route_batch(
    rows: DataFrame,
    batch: int,
    routes: Mapping[Table, Callable[[DataFrame], DataFrame]],
) -> None:
    """Apply each route's transform to the batch and append the result to its table. ``rows`` should be cached."""

    def append_to_table(table: Table) -> None:
        table.append_batch(routes[table](rows), batch)

    run_together(
        rows.sparkSession, *[partial(append_to_table, table) for table in routes]
    )
