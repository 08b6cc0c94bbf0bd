"""Jobs that ingest and validate raw files and route undecodable messages to a dead-letter table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.intake import reports, tables
from millrace.sinks.tables import Table
from millrace.sinks.warehouse import Warehouse
from millrace.sources.files import stream_whole_files, with_path_parts
from millrace.sources.lake import FILES_TABLE, MESSAGES_TABLE, SCHEMAS, Lake
from millrace.sources.messages import decode_messages
from millrace.storage import exists
from millrace.streaming.deliveries import with_deduplication
from millrace.streaming.runner import route_batch, run_stream


def land_files(lake: Lake, warehouse: Warehouse, *, folder: str) -> DataFrame:
    """Ingest new files from ``folder/<feed>/<name>`` and return all files landed in the lake.

    A new lake is partitioned by feed; an existing one keeps its layout. Each warehouse tracks one source folder.
    """
    is_unpartitioned = exists(
        lake.spark, lake.path(FILES_TABLE)
    ) and not lake.is_partitioned_by(FILES_TABLE, "feed")
    table = Table(
        lake.spark,
        lake.path(FILES_TABLE),
        None if is_unpartitioned else "feed",
        cluster_by=("feed", "landed_at"),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Downstream streams track lake files by path, so a replayed batch must not rewrite any of them.
        table.append(
            batch_df.join(table.read("file_id bigint"), "file_id", "left_anti")
        )

    file_stream = with_path_parts(
        stream_whole_files(lake.spark, folder), {"feed": r"/([^/]+)/[^/]+\z"}
    )
    run_stream(
        file_stream.select("file_id", "feed", "landed_at", "body"),
        warehouse,
        "landed_files",
        write_batch,
    )
    return table.read(SCHEMAS[FILES_TABLE])


def check_csv_files(
    lake: Lake, warehouse: Warehouse, *, newest_only: bool = False
) -> DataFrame:
    """Validate all landed CSV files, or only the latest per feed, and export the results as JSON."""
    results = reports.csv_conformity(lake.table(FILES_TABLE), newest_only=newest_only)
    return warehouse.export_json("csv_conformity", results)


def stream_dead_letters(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Deduplicate new messages, route them to the decoded or dead-letter table, and return the dead letters."""
    routes = {
        target.table(warehouse): target
        for target in (tables.decoded, tables.dead_letters)
    }
    route = partial(route_batch, routes=routes)
    write_batch = with_deduplication(
        route, warehouse, "dead_letters_seen_messages", "message_id", "publish_time"
    )
    messages = decode_messages(lake.stream(MESSAGES_TABLE))
    # Only dead letters store the raw payload, so null it out for decoded messages to reduce shuffle size.
    pruned_messages = messages.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )
    run_stream(pruned_messages, warehouse, "dead_letters", write_batch)
    return tables.dead_letters.table(warehouse).read(
        tables.dead_letters(messages).schema
    )


ROUTINE = (check_csv_files, stream_dead_letters)
