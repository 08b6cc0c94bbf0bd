"""Streaming and manual load jobs for the postings table. Each file is loaded once, by whichever job runs first."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.hiring.tables import BOARDS, postings
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import filter_by_feeds
from millrace.sources.lake import FILES_TABLE, Lake
from millrace.storage import cached
from millrace.streaming.runner import run_stream

# Each manual load writes its own batch, named with this prefix and the file ID. Nothing else records the load.
_MANUAL_LOAD_PREFIX = "file-"


def _store(warehouse: Warehouse, files: DataFrame, batch_id: int | str) -> None:
    with cached(postings(files)) as batch_df:
        export_tasks = [
            partial(
                warehouse.export_json,
                board.name,
                batch_df.filter(F.col("source") == board.name),
                batch_id,
            )
            for board in BOARDS
        ]
        run_together(files.sparkSession, *export_tasks)
        postings.table(warehouse).append_batch(batch_df, batch_id)


def _stored(lake: Lake, warehouse: Warehouse) -> DataFrame:
    return postings.table(warehouse).read(postings.derive(lake).schema)


def stream_job_postings(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append postings from newly landed files to the table, and export them as JSON per board."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        manually_loaded_ids = postings.table(warehouse).read_batches(
            "file_id bigint", f"{_MANUAL_LOAD_PREFIX}*"
        )
        _store(
            warehouse, files.join(manually_loaded_ids, "file_id", "left_anti"), batch_id
        )

    run_stream(
        filter_by_feeds(lake.stream(FILES_TABLE), *BOARDS),
        warehouse,
        postings.name,
        process_batch,
    )
    return _stored(lake, warehouse)


def load_job_file(lake: Lake, warehouse: Warehouse, *, file_id: int) -> DataFrame:
    """Manually load one landed file and return its stored postings. Run only while the stream is stopped."""
    is_target_file = F.col("file_id") == file_id
    file_df = filter_by_feeds(lake.table(FILES_TABLE), *BOARDS).filter(is_target_file)
    if file_df.isEmpty():
        raise ValueError(f"No job board has landed a file with id {file_id}.")
    if _stored(lake, warehouse).filter(is_target_file).isEmpty():
        _store(warehouse, file_df, f"{_MANUAL_LOAD_PREFIX}{file_id}")
    return _stored(lake, warehouse).filter(is_target_file)


ROUTINE = (stream_job_postings,)
