"""Failed, interrupted and rerun loads match a single clean run, and each batch reads only the dates it affects.

All records here are synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.loads import replace_table_strict
from millrace.plans.books import jobs as books
from millrace.plans.drugs import jobs as drugs
from millrace.plans.hiring import jobs as hiring
from millrace.plans.intake import jobs as intake
from millrace.plans.market import jobs as market
from millrace.plans.market.queries import top_source_per_sector
from millrace.plans.mobility.queries import table_safe_replace
from millrace.plans.songs import jobs as songs
from millrace.plans.sports import jobs as sports
from millrace.plans.sports.tables import comments
from millrace.plans.transit import jobs as transit
from millrace.sinks import tables
from millrace.sinks.tables import Table, UnfinishedTableError
from millrace.sources.lake import MESSAGES_TABLE
from millrace.storage import rename, get_checkpoint_dir, workspace
from tests.compare import collect_rows
from tests.lakes import to_json_text, at, make_df, make_message


def corrupt_files(warehouse, dir_pattern):
    """Corrupt matching Parquet files so that any job reading them fails, and return a callback that restores them."""
    contents = {
        file: file.read_bytes()
        for file in Path(warehouse.root).glob(f"{dir_pattern}/**/*.parquet")
    }
    assert contents
    for file in contents:
        file.write_text("spoilt")
    return lambda: [file.write_bytes(content) for file, content in contents.items()]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_replace_keeps_existing_rows_and_reports_cause(
    spark, warehouse, partition_by
):
    table = warehouse.table("counts", partition_by)
    schema = "day date, n bigint"

    def load(*counts):
        raw_df = make_df(
            spark, "day string, n string", [("2025-01-01", n) for n in counts]
        )
        return replace_table_strict(raw_df, schema, table)

    assert load("1,5").status == "failed"
    with pytest.raises(UnfinishedTableError):
        table.read(schema)
    assert load("7", "", None) == ("replaced", 3, None)
    assert "n is not a bigint: 2.5" in load("8", "2.5").cause
    assert collect_rows(table.read(schema), "n") == [(None,), (None,), (7,)]
    assert load().status == "replaced" and collect_rows(table.read(schema)) == []


@pytest.mark.parametrize(("renames", "expected"), [(0, 1), (1, 1), (2, 2)])
def test_replace_recovers_from_failure_between_renames(
    spark, warehouse, monkeypatch, renames, expected
):
    table = warehouse.table("numbers")
    allowed_renames = iter(range(renames))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        rename(*args)

    table.replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "rename", rename_or_fail)
        table.replace(spark.range(2))
    assert table.read().count() == expected
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_reading_unfinished_table_raises(spark, warehouse):
    Path(comments.table(warehouse).path).mkdir(parents=True)
    with pytest.raises(UnfinishedTableError):
        comments.read(spark, warehouse.root)


def test_table_safe_replace_reports_each_strict_load(spark, small):
    small.land(
        "traffic_counts", *[{"vol": vol} for vol in ("5", "5", "-1", "", None, "N/A")]
    )
    expected = [
        (1, "replaced", 5, 5, 9),
        (2, "failed", 6, 5, 9),
        (3, "replaced", 3, 3, 9),
    ]
    assert collect_rows(table_safe_replace(spark, small.root)) == expected


def test_workspace_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    entries_before = set(checkpoint_dir.iterdir())
    with workspace(spark) as materialize:
        assert collect_rows(
            materialize(spark.range(9).groupBy(F.col("id") % 2).count())
        ) == [(0, 5), (1, 4)]
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_reload_clears_empty_day_unless_a_file_was_skipped(small, warehouse, tmp_path):
    small.land(
        "drug_reports",
        *[{"safetyreportid": day, "receivedate": f"2025010{day}"} for day in (1, 2)],
    )
    small.land("drug_reports")
    Path(small.lake.path("drug_reports"), "bro ken.parquet").write_text("not a table")
    drugs.load_drug_reports(small.lake, warehouse)
    json_file = tmp_path / "page.json"
    for body, expected in [('{"results": [', [(1,), (2,)])] * 2 + [
        (json.dumps({"results": []}), [(1,)])
    ]:
        json_file.write_text(body)
        df = drugs.load_drug_reports(
            small.lake, warehouse, first_day=date(2025, 1, 2), json_files=str(json_file)
        )
        assert collect_rows(df, "safetyreportid") == expected
    skipped = collect_rows(warehouse.table("drug_skipped_files").read())
    assert [Path(path).name for (path,) in skipped] == ["bro ken.parquet", "page.json"]


def test_late_and_corrected_sectors_apply_to_existing_rows(spark, small, warehouse):
    small.land_files("stocks", {"ticker": "T", "results": [{"t": 0}]})
    small.land_files(
        "company_news",
        [{"company": "c", "ticker": "T", "title": "t", "publishedAt": "2025-01-01"}],
    )
    assert collect_rows(market.refresh_market(small.lake, warehouse), "category") == [
        ("Other",)
    ]
    for sector in ("Tech", "Energy"):
        small.land_files("sectors", [{"ticker": "T", "category": sector}])
        assert collect_rows(
            market.stream_stock_bars(small.lake, warehouse), "category"
        ) == [(sector,)]
        assert collect_rows(
            top_source_per_sector(spark, warehouse.root), "category"
        ) == [(sector,)]


@pytest.mark.parametrize("is_written", [False, True])
def test_failed_manual_load_does_not_lose_or_duplicate_postings(
    small, warehouse, monkeypatch, is_written
):
    small.land_files("jobs_a", [{"title": "once"}])
    original_append_batch = Table.append_batch

    def failing_append_batch(*args):
        if is_written:
            original_append_batch(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append_batch", failing_append_batch)
        hiring.load_job_file(small.lake, warehouse, file_id=1)
    assert collect_rows(
        hiring.stream_job_postings(small.lake, warehouse), "job_title"
    ) == [("once",)]


def test_book_counts_accumulate_across_runs_and_ignore_redeliveries(small, warehouse):
    first = make_message(
        1, "editions", "2025-01-01", [{"_queried_isbn": "9990000000001"}, {}, 7]
    )
    small.land(
        MESSAGES_TABLE, first, first, make_message(2, "editions", "2025-01-01", "[{")
    )
    books.stream_all_books(small.lake, warehouse)
    small.land(
        MESSAGES_TABLE,
        first,
        {**first, "message_id": 3},
        make_message(4, "volumes", "2025-01-02", {"error": "busy"}),
    )
    assert collect_rows(books.stream_all_books(small.lake, warehouse)) == [
        ("editions", date(2025, 1, 1), 3, 1, 6, 4, 1),
        ("volumes", date(2025, 1, 2), 1, 0, 0, 0, 0),
    ]


def play(number, time):
    return make_message(
        number, "songs", time, {"song_title": f"song {number}", "city": "c"}
    )


def poll(number, time):
    body = to_json_text({"Trains": [{"Line": "r", "Min": str(number)}]})
    return {
        "poll_id": number,
        "agency": "a",
        "feed": "rail_predictions",
        "polled_at": at(time),
        "body": body,
    }


def snapshot(number, time):
    return {
        "snapshot_id": number,
        "video_id": "v",
        "fetched_at": at(time),
        "stats": {"view_count": str(number**2)},
    }


def poison(number, time):
    return make_message(number, "songs", time, "{")


@pytest.mark.parametrize(
    ("job", "table", "row", "column", "expected"),
    [
        (songs.stream_hourly_plays, MESSAGES_TABLE, play, "play_count", [1, 2, 2]),
        (
            transit.stream_quarter_hours,
            "transit_polls",
            poll,
            "avg_wait_minutes",
            [2, 3, 3.5],
        ),
        (
            sports.stream_video_metrics,
            "video_snapshots",
            snapshot,
            "daily_views",
            [-21, 0, 12],
        ),
        (
            intake.stream_dead_letters,
            MESSAGES_TABLE,
            poison,
            "message_id",
            [1, 2, 3, 4, 5],
        ),
    ],
)
def test_old_partitions_are_read_and_updated_only_for_late_rows(
    small, warehouse, job, table, row, column, expected
):
    small.land(table, row(1, "2025-05-01T08:00"), row(2, "2025-05-02T08:00"))
    job(small.lake, warehouse)
    restore = corrupt_files(warehouse, "tables/*/*=2025-05-0[12]")
    small.land(table, row(3, "2025-05-03T08:00"))
    small.land(table, row(4, "2025-05-03T08:05"))
    job(small.lake, warehouse)
    restore()
    small.land(table, row(5, "2025-05-01T08:05"), row(1, "2025-05-01T08:00"))
    assert collect_rows(job(small.lake, warehouse), column) == [
        (value,) for value in expected
    ]
    assert not list(Path(warehouse.root).glob("checkpoints/*/state"))


def test_video_metrics_recover_from_failed_state_write(small, warehouse, monkeypatch):
    small.land("video_snapshots", snapshot(1, "2025-05-01"))
    sports.stream_video_metrics(small.lake, warehouse)
    small.land("video_snapshots", snapshot(2, "2025-05-02"))
    original_write = Table._write
    pending_errors = [OSError("stopped after clearing the folder")]

    def fail_once(table, df, *args, **kwargs):
        should_fail = table.path.endswith("last_days") and pending_errors
        original_write(table, df.limit(0) if should_fail else df, *args, **kwargs)
        if should_fail:
            raise pending_errors.pop()

    monkeypatch.setattr(Table, "_write", fail_once)
    assert collect_rows(
        sports.stream_video_metrics(small.lake, warehouse), "daily_views"
    ) == [(0,), (3,)]
    assert not pending_errors
