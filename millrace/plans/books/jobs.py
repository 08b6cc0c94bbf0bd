"""Streaming jobs that upsert book messages into their tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merges import upsert
from millrace.operators.reshape import project, union_all
from millrace.plans.books import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import compute_ingestion_counts, filter_by_feeds
from millrace.sources.lake import MESSAGES_TABLE, Lake
from millrace.sources.messages import MESSAGE_ORDER
from millrace.storage import cached
from millrace.streaming.runner import run_stream

TOPICS = {
    table.topic.name: table
    for table in (tables.BESTSELLERS, tables.VOLUMES, tables.EDITIONS)
}

_TOPIC_DATE_KEYS = ["topic", "ingest_date"]
_COUNTS_SCHEMA = """
    topic string, ingest_date date, message_id bigint,
    documents bigint, unreadable_documents bigint, items bigint, skipped_items bigint"""


def stream_books(
    lake: Lake,
    warehouse: Warehouse,
    *,
    topic: str,
    keys: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert new messages from ``bestsellers``, ``volumes`` or ``editions`` into that topic's table.

    Rows are versioned by source message, so late or duplicate messages never overwrite newer data. ``keys``
    overrides the default merge key; if it includes ``ingest_date``, a batch rewrites only the affected
    partitions. Counts of read and skipped items go to ``book_<topic>_counts``, one row per message per batch.
    """
    if topic not in TOPICS:
        raise ValueError(
            f"Unknown book topic {topic!r}; choose from {', '.join(TOPICS)}."
        )
    spec = TOPICS[topic]
    keys = keys or spec.keys
    table = warehouse.table(
        spec.name,
        "ingest_date" if "ingest_date" in keys else None,
        cluster_by=("isbn13",),
    )
    counts_table = warehouse.table(f"{spec.name}_counts")
    merge_fn = partial(
        upsert,
        keys=keys,
        order=MESSAGE_ORDER,
        update_columns=update_columns,
        insert_columns=insert_columns,
    )

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            tables.items(messages.dropDuplicates(["message_id"]), spec, keep_empty=True)
        ) as items:
            counts = compute_ingestion_counts(
                items, [*_TOPIC_DATE_KEYS, "message_id"], F.isnotnull("isbn13")
            )
            run_together(
                items.sparkSession,
                lambda: table.merge_batch(
                    tables.prepare_for_upsert(items, spec), batch_id, merge_fn
                ),
                lambda: counts_table.append_batch(counts, batch_id),
            )

    stream = filter_by_feeds(lake.stream(MESSAGES_TABLE), spec.topic, route_by="topic")
    run_stream(stream, warehouse, spec.name, write_batch)
    return table.read(tables.items(stream, spec).select(*spec.columns).schema)


def stream_all_books(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert new messages from all three book topics and return daily ingestion counts across all runs.

    Redelivered messages are counted only once.
    """

    def load_topic(topic: str) -> DataFrame:
        books = stream_books(lake, warehouse, topic=topic)
        counts = (
            warehouse.table(f"{TOPICS[topic].name}_counts")
            .read(_COUNTS_SCHEMA)
            .distinct()
            .drop("message_id")
        )
        return union_all(
            [
                counts,
                project(books, "ingest_date", topic=F.lit(topic), rows_stored=F.lit(1)),
            ]
        )

    all_counts = union_all(
        run_together(lake.spark, *[partial(load_topic, topic) for topic in TOPICS])
    ).fillna(0)
    metrics = all_counts.withColumnsRenamed(
        {"documents": "messages", "unreadable_documents": "undecodable_messages"}
    )
    return metrics.groupBy(_TOPIC_DATE_KEYS).agg(
        *[
            F.sum(name).alias(name)
            for name in metrics.columns
            if name not in _TOPIC_DATE_KEYS
        ]
    )


ROUTINE = (stream_all_books,)
