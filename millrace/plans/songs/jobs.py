"""Load jobs for the song tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.loads import replace_tables
from millrace.operators.merges import upsert
from millrace.plans.songs import tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import MESSAGES_TABLE, Lake
from millrace.storage import cached
from millrace.streaming.runner import run_stream
from millrace.streaming.windows import (
    deduplicate_per_period,
    aggregate_tumbling_windows,
)

_PLAY_COLUMNS = (*tables.SONG_KEYS, "city")


def export_chart_dataset(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the track, city and lyrics tables, and export the joined dataset as JSON Lines."""
    sources = replace_tables(
        lake,
        warehouse,
        tables.chart_tracks,
        tables.chart_cities,
        tables.lyrics_previews,
    )
    return warehouse.export_json(
        tables.chart_dataset.name, tables.chart_dataset(*sources)
    )


def stream_song_plays(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert streamed plays, keeping the earliest per song, artist, city and minute.

    Deduplication uses the target table rather than watermarked state, so a late-arriving message
    with an earlier timestamp still replaces the stored row.
    """
    table = tables.plays.table(warehouse)
    merge = partial(
        upsert, keys=tables.PLAY_KEYS, order=tables.PLAY_ORDER, keep_oldest=True
    )
    plays = tables.parse_play_messages(lake.stream(MESSAGES_TABLE))
    run_stream(
        plays, warehouse, tables.plays.name, partial(table.merge_batch, merge=merge)
    )
    return table.read(plays.schema).drop("play_date", *tables.DEDUP_HELPER_COLUMNS)


def stream_hourly_plays(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Maintain hourly play counts per city, counting each song at most once per minute.

    Each micro-batch appends to a minute-level table and recomputes only the affected date partitions from it.
    No other partitions are read and no streaming state is kept, so messages are counted however late they arrive.
    """
    minute_table = warehouse.table("song_play_minutes", partition_by="play_date")
    hourly_table = warehouse.table("song_hourly_plays", partition_by="play_date")
    play_stream = tables.parse_play_messages(lake.stream(MESSAGES_TABLE)).select(
        *_PLAY_COLUMNS, "minute", "play_date"
    )

    def count_hourly_plays(plays: DataFrame) -> DataFrame:
        return aggregate_tumbling_windows(
            plays.distinct(),
            ["play_date", "city"],
            "minute",
            "1 hour",
            row_count("play_count"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as new_plays:
            minute_table.append_within_partitions(new_plays, batch_id)
            hourly_table.replace_partitions(
                count_hourly_plays(
                    minute_table.read_partitions(
                        new_plays.schema, minute_table.partitions_of(new_plays)
                    )
                )
            )

    run_stream(play_stream, warehouse, "song_hourly_plays", process_batch)
    return hourly_table.read(count_hourly_plays(play_stream).schema).drop("play_date")


def stream_live_plays(
    lake: Lake, warehouse: Warehouse, *, lateness: str = "10 minutes"
) -> DataFrame:
    """Count hourly plays per city from streaming state alone, for batches too frequent to recompute a full day.

    A watermark bounds the state by dropping messages more than ``lateness`` behind the latest event time.
    """
    table = warehouse.table("song_live_plays", partition_by="play_month")
    plays = deduplicate_per_period(
        tables.parse_play_messages(lake.stream(MESSAGES_TABLE)),
        _PLAY_COLUMNS,
        "ingested_at",
        "minute",
        lateness,
    )
    hourly_counts = aggregate_tumbling_windows(
        plays, ["city"], "period_start", "1 hour", row_count("play_count")
    )
    upsert_batch = partial(
        table.merge_batch,
        merge=partial(upsert, keys=["city", "window_start"], order=["play_count"]),
    )
    counts_with_month = hourly_counts.withColumn(
        "play_month", F.trunc("window_start", "month")
    )
    run_stream(
        counts_with_month,
        warehouse,
        "song_live_plays",
        upsert_batch,
        output_mode="update",
    )
    return table.read(hourly_counts.schema)


ROUTINE = (export_chart_dataset, stream_song_plays)
