"""Deduplicate messages across micro-batches, regardless of how late or how often they are redelivered.

A watermark would evict old IDs, and streaming state grows unbounded without one, so IDs are stored in a ledger table.
Redelivered messages keep their original timestamp, so a batch only reads the ledger partitions for its own dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import run_together
from millrace.sinks.tables import BATCH_COLUMN, Table
from millrace.sinks.warehouse import Warehouse
from millrace.storage import cached
from millrace.streaming.runner import BatchHandler


def _build_ledger_entries(
    df: DataFrame, ledger: Table, key_col: str, time_col: str
) -> DataFrame:
    return df.select(key_col, F.to_date(time_col).alias(ledger.partition_by))


def deduplicate_against_ledger(
    df: DataFrame, batch_id: int, ledger: Table, key_col: str, time_col: str
) -> DataFrame:
    """Deduplicate a batch on ``key_col`` and drop keys that other batches have recorded in the ledger."""
    deduped_df = df.dropDuplicates([key_col])
    if not ledger.exists():
        return deduped_df
    entries_df = _build_ledger_entries(df, ledger, key_col, time_col).withColumn(
        BATCH_COLUMN, F.lit(str(batch_id))
    )
    seen_df = ledger.read_partitions(
        entries_df.schema, ledger.partitions_of(entries_df)
    ).filter(F.col(BATCH_COLUMN) != str(batch_id))
    return deduped_df.join(seen_df.select(key_col), key_col, "left_anti")


def with_deduplication(
    handler: BatchHandler,
    warehouse: Warehouse,
    ledger_name: str,
    key_col: str,
    time_col: str,
) -> BatchHandler:
    """Wrap ``handler`` to receive cached, deduplicated batches, recording their keys in the ``ledger_name`` table."""
    ledger = warehouse.table(ledger_name, partition_by="day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_against_ledger(batch_df, batch_id, ledger, key_col, time_col)
        ) as new_df:
            run_together(
                batch_df.sparkSession,
                lambda: handler(new_df, batch_id),
                lambda: ledger.append_within_partitions(
                    _build_ledger_entries(new_df, ledger, key_col, time_col), batch_id
                ),
            )

    return process_batch
