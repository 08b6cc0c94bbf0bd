"""Batch and streaming jobs that load the transit tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import in_date_range
from millrace.functions.labels import indicator
from millrace.operators.reshape import project, map_keys_to_columns, union_all
from millrace.plans import REPORT_DATE
from millrace.plans.transit import feeds, reports, tables
from millrace.sinks.tables import BATCH_COLUMN, Table
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import Feed, is_first_document_row
from millrace.sources.lake import Lake
from millrace.storage import cached
from millrace.streaming.deliveries import with_deduplication
from millrace.streaming.runner import BatchHandler, route_batch, run_stream

_POLL_GROUP_KEYS = ("agency", "feed", "poll_date")
_POLL_COUNTS_SCHEMA = """
    agency string, feed string, poll_date date, accepted_polls bigint, rejected_polls bigint, records bigint"""
_QUARTER_HOURS_SCHEMA = """
    transit_system string, route_id string, window_start timestamp, prediction_count bigint,
    avg_wait_minutes double, max_wait_minutes bigint"""


def _stream_polls(
    polls: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    run_stream(
        polls,
        warehouse,
        name,
        with_deduplication(
            handler, warehouse, f"{name}_seen_polls", "poll_id", "polled_at"
        ),
    )


def _get_feed_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"transit_{feed.name}", partition_by="poll_date")


def _select_feed_records(feed: Feed, records: DataFrame) -> DataFrame:
    feed_records = records.filter(
        (F.col("feed") == feed.name) & F.col("record_index").isNotNull()
    )
    return feed_records.select(
        "poll_id",
        "agency",
        "polled_at",
        F.to_date("polled_at").alias("poll_date"),
        *feed.fields,
    )


def _build_feed_rows(feed: Feed, records: DataFrame) -> DataFrame:
    """Return one feed's flattened records, with a column for each undeclared field in the batch."""
    return map_keys_to_columns(
        _select_feed_records(feed, records),
        feeds.EXTRA_FIELDS_COLUMN,
        reserved=[BATCH_COLUMN],
    )


def _sum_poll_counts(counts: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name)
        for name in ("accepted_polls", "rejected_polls", "records")
    ]
    return counts.fillna(0).groupBy(*_POLL_GROUP_KEYS).agg(*totals)


def _count_polls(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Count accepted polls, rejected polls and records. Rejected polls are the total minus those in ``records``."""
    accepted_flag = indicator(is_first_document_row())
    adjustments = project(
        records,
        *_POLL_GROUP_KEYS,
        accepted_polls=accepted_flag,
        rejected_polls=-accepted_flag,
        records=indicator(F.col("record_index").isNotNull()),
    )
    return _sum_poll_counts(
        union_all(
            [project(polls, *_POLL_GROUP_KEYS, rejected_polls=F.lit(1)), adjustments]
        )
    )


def stream_transit_feeds(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append records from new polls to each feed's table and return daily poll and record counts."""
    counts_table = warehouse.table("transit_poll_counts")
    transforms_by_table = {
        _get_feed_table(warehouse, feed): partial(_build_feed_rows, feed)
        for feed in feeds.ALL_FEEDS
    }

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        polls = polls.withColumn("poll_date", F.to_date("polled_at"))
        with cached(
            feeds.read_accepted_records(polls, feeds.ALL_FEEDS, keep_empty=True)
        ) as records:
            route_batch(
                records,
                batch_id,
                {**transforms_by_table, counts_table: partial(_count_polls, polls)},
            )

    _stream_polls(
        lake.stream("transit_polls"), warehouse, "transit_feeds", process_batch
    )
    return _sum_poll_counts(counts_table.read(_POLL_COUNTS_SCHEMA))


def _replace_movements(
    warehouse: Warehouse, movements: DataFrame, since: date | None
) -> DataFrame:
    table = tables.movements.table(warehouse)
    if since:
        table.replace_partitions(movements)
    else:
        table.replace(movements)
    stored_movements = table.read(movements.schema)
    tables.analysis.as_view(tables.analysis(stored_movements))
    return stored_movements


def load_transit_movements(
    lake: Lake, warehouse: Warehouse, *, since: date | None = None
) -> DataFrame:
    """Create or replace the table of all predictions and positions, and the ``transit_analysis`` view.

    With ``since``, load incrementally: read only polls on or after that date and overwrite their partitions.
    """
    polls = lake.table("transit_polls").filter(in_date_range("polled_at", since, None))
    return _replace_movements(warehouse, tables.movements(polls), since)


def refresh_transit(
    lake: Lake,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Append new polls to the feed tables, rebuild the movements table from them, and register the views.

    With ``since``, rebuild only partitions on or after that date. Return the daily coverage per system.
    """
    stream_transit_feeds(lake, warehouse)
    schema_source = feeds.read_accepted_records(
        lake.table("transit_polls"), feeds.ALL_FEEDS
    )
    stored_feeds = [
        _get_feed_table(warehouse, feed)
        .read(_select_feed_records(feed, schema_source).schema)
        .withColumn("feed", F.lit(feed.name))
        for feed in feeds.MOVEMENT_FEEDS
    ]
    records = union_all(stored_feeds).filter(in_date_range("poll_date", since, None))
    movements = _replace_movements(warehouse, tables.conform_movements(records), since)
    analysis = tables.analysis(movements)
    for view in (tables.waits, tables.on_time_shares, tables.reliability):
        view.as_view(view(analysis))
    tables.positions.as_view(tables.positions(movements))
    tables.busy_stations.as_view(tables.busy_stations(analysis, today=today))
    return reports.summarize_daily_coverage(movements)


def stream_quarter_hours(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Incrementally update wait statistics per route and 15-minute window, with no cutoff for late polls.

    Each micro-batch writes its partial aggregates, then rebuilds the affected date partitions from the partials
    of all batches. Both steps are idempotent, read no other partitions, and keep no window state in memory.
    """
    partials_table = warehouse.table(
        "transit_quarter_hour_partials", partition_by="window_date"
    )
    windows_table = warehouse.table("transit_quarter_hours", partition_by="window_date")
    window_date = F.to_date("window_start")

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        analysis = tables.analysis(
            tables.conform_movements(
                feeds.read_accepted_records(polls, feeds.MOVEMENT_FEEDS)
            )
        )
        batch_partials = reports.compute_partial_wait_aggregates(analysis).withColumn(
            "window_date", window_date
        )
        partials_table.append_within_partitions(batch_partials, batch_id)
        affected_partitions = partials_table.partitions_of(
            polls.select(F.to_date("polled_at").alias("window_date"))
        )
        partials = partials_table.read_partitions(
            batch_partials.schema, affected_partitions
        )
        windows_table.replace_partitions(
            reports.merge_partial_wait_aggregates(partials).withColumn(
                "window_date", window_date
            )
        )

    is_prediction_feed = F.col("feed").isin(
        [feed.name for feed in feeds.PREDICTION_FEEDS]
    )
    _stream_polls(
        lake.stream("transit_polls").filter(is_prediction_feed),
        warehouse,
        "transit_quarter_hours",
        process_batch,
    )
    return windows_table.read(_QUARTER_HOURS_SCHEMA)


ROUTINE = (refresh_transit, stream_quarter_hours)
