"""Load jobs for the sports media tables. Each job reports its rejected records."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import Dataset
from millrace.functions.numbers import or_zero
from millrace.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from millrace.loads import replace_tables
from millrace.operators.merges import upsert
from millrace.operators.reshape import (
    nested_from_json,
    nested_to_json,
    project,
    union_all,
)
from millrace.operators.validation import (
    ValidationResult,
    with_rejection_reason,
    required,
    split_valid_rejected,
    valid_json,
    validate,
)
from millrace.plans.sports import fixtures, links, searches, tables, videos
from millrace.runs import attempt, summarize_outcomes
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.files import read_json_lines
from millrace.sources.lake import FILES_TABLE, Lake
from millrace.storage import cached
from millrace.streaming.runner import run_stream


def _store(
    warehouse: Warehouse,
    target: Dataset,
    validation: ValidationResult,
    *,
    csv: bool = False,
) -> DataFrame:
    """Overwrite a dataset's table, rejects and, optionally, its CSV export; return the stored table."""
    stored_df, _ = run_together(
        warehouse.spark,
        lambda: target.replace(warehouse, validation.accepted),
        lambda: warehouse.report_rejects(target.name, validation.rejected),
    )
    if csv:
        warehouse.export_csv(target.name, stored_df)
    return stored_df


def load_sport_events(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the event table and its CSV export."""
    return _store(
        warehouse,
        tables.sport_events,
        fixtures.events(lake.table("sport_events")),
        csv=True,
    )


def load_sport_teams(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the team table and its CSV export."""
    return _store(
        warehouse, tables.sport_teams, fixtures.teams(lake.table(FILES_TABLE)), csv=True
    )


def load_videos(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the video table and its CSV export, which stores tag arrays as validated JSON strings."""
    target = tables.video_catalog
    typed_videos, incomplete = videos.videos(lake.table("video_snapshots"))
    with cached(
        with_rejection_reason(
            nested_to_json(typed_videos), valid_json("tags", "sports_tags")
        )
    ) as flagged_videos:
        accepted, malformed = split_valid_rejected(flagged_videos)
        return run_together(
            lake.spark,
            lambda: target.replace(
                warehouse, nested_from_json(accepted, typed_videos.schema)
            ),
            lambda: warehouse.export_csv(target.name, accepted),
            lambda: warehouse.report_rejects(target.name, incomplete, malformed),
        )[0]


def load_video_metrics(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the daily video metrics table."""
    return _store(
        warehouse,
        tables.video_metrics,
        videos.build_daily_metrics(lake.table("video_snapshots")),
    )


def stream_video_metrics(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Incrementally update ``video_metrics_live`` from new snapshots, however late they arrive.

    A state table holds each video's last two days. A micro-batch reads the history only when a snapshot predates
    its video's latest day, and rewrites only the date partitions with changed rows.
    """
    table = warehouse.table(
        "video_metrics_live", partition_by="snapshot_date", cluster_by=("video_id",)
    )
    state_table = warehouse.table("video_metrics_last_days", cluster_by=("video_id",))
    valid_snapshots = videos.validate_snapshots(lake.stream("video_snapshots")).accepted
    schema = videos.compute_daily_deltas(valid_snapshots).schema
    merge = partial(upsert, keys=videos.METRIC_KEYS, order=videos.SNAPSHOT_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(batch_df.schema)
        with cached(batch_df), cached(
            videos.classify_snapshot_arrivals(state_df, batch_df)
        ) as arrivals:
            updates = videos.compute_on_time_deltas(
                state_df, batch_df, arrivals.filter("NOT is_late")
            ).select(schema.names)
            late_snapshots = batch_df.join(
                arrivals.filter("is_late"), "video_id", "left_semi"
            )
            if not late_snapshots.isEmpty():
                updates = updates.unionByName(
                    videos.compute_daily_delta_upserts(
                        table.read(schema), late_snapshots
                    )
                )
            table.merge_batch(updates, batch_id, merge)
            state_table.merge_batch(batch_df, batch_id, videos.last_two_days)

    run_stream(valid_snapshots, warehouse, "video_metrics_live", process_batch)
    return table.read(schema).drop(*videos.SNAPSHOT_ORDER)


def load_comments(
    lake: Lake,
    warehouse: Warehouse,
    *,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Score comment sentiment using the given word lists and overwrite the comment table and its CSV export."""
    stored_df = tables.comments.replace(
        warehouse, videos.comments(lake.table("video_comments"), positive, negative)
    )
    warehouse.export_csv(tables.comments.name, stored_df)
    return stored_df


def load_video_links(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table linking videos to teams and events, and its per-video aggregate."""
    (stored_df,) = replace_tables(lake, warehouse, tables.video_links)
    warehouse.replace_table(
        "video_link_lists", links.aggregate_links_by_video(stored_df)
    )
    return stored_df


def _load_interest(
    target: Dataset, kind: str, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    with cached(
        searches.validate_scores(lake.table("trend_pulls"), kind)
    ) as flagged_scores:
        return _store(warehouse, target, searches.interest(flagged_scores))


_load_search_trends = partial(_load_interest, tables.search_trends, searches.OVER_TIME)
_load_regional_interest = partial(
    _load_interest, tables.regional_interest, searches.BY_REGION
)


def load_search_interest(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the tables of search interest by date and by region, and return their union."""
    loaders = [
        partial(loader, lake, warehouse)
        for loader in (_load_search_trends, _load_regional_interest)
    ]
    return union_all(run_together(lake.spark, *loaders))


def load_related_queries(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Export the top and rising related searches as CSV, and overwrite their table."""
    return replace_tables(
        lake, warehouse, tables.related_queries, through=Warehouse.export_csv
    )[0]


def _integrate_events(
    warehouse: Warehouse, events: DataFrame, *enrichment_dfs: DataFrame
) -> DataFrame:
    """Validate events before joins widen the rows, then store the valid ones with videos and search interest."""
    accepted, rejected = validate(events, required(*fixtures.EVENT_IDENTITY_COLUMNS))
    return _store(
        warehouse,
        tables.integrated_events,
        ValidationResult(tables.integrated_events(accepted, *enrichment_dfs), rejected),
    )


def load_integrated_events(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of events enriched with videos and search interest, reading directly from the lake."""
    return _integrate_events(
        warehouse, *[source.derive(lake) for source in tables.integrated_events.inputs]
    )


def _integrate_stored_events(_: Lake, warehouse: Warehouse) -> DataFrame:
    readers = [
        partial(source.read, warehouse.spark, warehouse.root)
        for source in tables.integrated_events.inputs
    ]
    return _integrate_events(warehouse, *run_together(warehouse.spark, *readers))


def report_sports_rejects(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Write rejected events, teams, videos and metrics, and return each record's source and rejection reason."""
    snapshots = lake.table("video_snapshots")

    def report_dataset_rejects(
        name: str, target: Dataset, validation: ValidationResult, id_column: str
    ) -> DataFrame:
        warehouse.report_rejects(target.name, validation.rejected)
        reject_schema = (
            f"reason string, record struct<{id_column}: bigint, record_index: bigint>"
        )
        return project(
            read_json_lines(
                lake.spark, warehouse.path("rejects", target.name), reject_schema
            ),
            dataset=F.lit(name),
            source_id=f"record.{id_column}",
            position=or_zero("record.record_index") + 1,
            reason="reason",
        )

    sources = [
        (
            "events",
            tables.sport_events,
            fixtures.events(lake.table("sport_events")),
            "record_id",
        ),
        (
            "teams",
            tables.sport_teams,
            fixtures.teams(lake.table(FILES_TABLE)),
            "file_id",
        ),
        ("videos", tables.video_catalog, videos.videos(snapshots), "snapshot_id"),
        (
            "video_metrics",
            tables.video_metrics,
            videos.validate_snapshots(snapshots),
            "snapshot_id",
        ),
    ]
    return union_all(
        run_together(
            lake.spark,
            *[partial(report_dataset_rejects, *source) for source in sources],
        )
    )


# The datasets that each step writes. Integration reads the stored output of the other steps.
SOURCE_STEPS: dict[str, dict[str, Callable[[Lake, Warehouse], DataFrame]]] = {
    "sports": {"events": load_sport_events, "teams": load_sport_teams},
    "video": {
        "videos": load_videos,
        "video_metrics": load_video_metrics,
        "comments": load_comments,
    },
    "trends": {
        "search_trends": _load_search_trends,
        "regional_interest": _load_regional_interest,
        "related_queries": load_related_queries,
    },
}
STEPS = (*SOURCE_STEPS, "integration")
INTEGRATION_INPUTS = ("events", "videos", "video_metrics", "search_trends")


def run_sports_media(
    lake: Lake, warehouse: Warehouse, *, steps: Sequence[str] = STEPS
) -> DataFrame:
    """Run the selected steps (by default ``sports``, ``video``, ``trends`` and ``integration``).

    Returns each dataset's row count, status and duration in seconds, and exports them as JSON. A failed dataset
    does not stop the others, but integration is skipped if any of its inputs failed.
    """
    unknown_steps = set(steps) - set(STEPS)
    if unknown_steps:
        raise ValueError(
            f"Unknown steps {', '.join(sorted(unknown_steps))}; choose from {', '.join(STEPS)}."
        )
    loaders = {
        name: loader
        for step in steps
        for name, loader in SOURCE_STEPS.get(step, {}).items()
    }
    tasks = [
        partial(attempt, name, partial(loader, lake, warehouse))
        for name, loader in loaders.items()
    ]
    outcomes = run_together(lake.spark, *tasks)
    if "integration" in steps:
        upstream_outcomes = [
            outcome for outcome in outcomes if outcome.dataset in INTEGRATION_INPUTS
        ]
        outcomes.append(
            attempt(
                "integrated_events",
                partial(_integrate_stored_events, lake, warehouse),
                upstream_outcomes,
            )
        )
    return warehouse.export_json(
        "sports_run_summary", summarize_outcomes(lake.spark, outcomes)
    )


ROUTINE = (run_sports_media, load_video_links)
