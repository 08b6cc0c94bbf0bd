"""End-to-end tests of a warehouse loaded incrementally from dirty data, with a simulated crash between runs."""

from concurrent.futures import Future
from functools import partial
from pathlib import Path

import pytest

from millrace import catalog, operations, statements
from millrace.runs import get_failed_datasets, extract_outcomes
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import SCHEMAS, Lake
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    collect_rows,
    run_duckdb_statement,
)
from tests.lakes import LakeBuilder
from tests.rough import make_dirty_batches

DATASETS = catalog.datasets()
REPORTS = catalog.reports()


def delete_last_commits(warehouse: Warehouse) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between writing and committing a batch."""
    commit_dirs = list(Path(warehouse.root).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def refresh(lake: Lake, warehouse: Warehouse) -> None:
    outcomes = extract_outcomes(operations.refresh(lake, warehouse, jobs_at_once=6))
    assert outcomes and get_failed_datasets(outcomes) == []


@pytest.fixture(scope="module")
def loaded(spark, samples, tmp_path_factory) -> tuple[Lake, Warehouse]:
    base_dir = tmp_path_factory.mktemp("rough")
    builder = LakeBuilder(spark, base_dir / "lake")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    batches = {
        table: make_dirty_batches(samples / "sf0.01", table, 2) for table in SCHEMAS
    }
    for table, (first_batch, _) in batches.items():
        builder.land(table, *first_batch)
    refresh(builder.lake, warehouse)
    delete_last_commits(warehouse)
    for table, (_, second_batch) in batches.items():
        builder.land(table, *second_batch)
    refresh(builder.lake, warehouse)
    return builder.lake, warehouse


@pytest.fixture(scope="module")
def table_checks(spark, loaded, in_background) -> dict[str, Future]:
    lake, warehouse = loaded

    def check_table(name: str) -> None:
        stored = DATASETS[name].read(spark, warehouse.root)
        recomputed = DATASETS[name].derive(lake)
        assert dict(stored.dtypes) == dict(recomputed.dtypes)
        if DATASETS[name].table(warehouse).exists():
            assert_same_rows(stored.select(*recomputed.columns), recomputed)

    return in_background(
        test_table_holds_what_one_pass_over_the_lake_gives, check_table
    )


@pytest.fixture(scope="module")
def report_checks(spark, loaded, in_background) -> dict[str, Future]:
    lake, warehouse = loaded

    def check_report(name: str) -> None:
        assert_same_rows(
            REPORTS[name](spark, warehouse.root), run_duckdb_statement(name, lake.root)
        )

    return in_background(
        test_report_on_stored_tables_matches_its_statement, check_report
    )


@pytest.mark.parametrize("name", DATASETS)
def test_table_holds_what_one_pass_over_the_lake_gives(table_checks, name):
    table_checks[name].result()


@pytest.mark.parametrize("name", sorted(set(REPORTS) & statements.names()))
def test_report_on_stored_tables_matches_its_statement(report_checks, name):
    report_checks[name].result()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("stream_transit_feeds", "transit_feed_stream_load"),
        ("stream_quarter_hours", "transit_quarter_hour_stream"),
        ("refresh_transit", "transit_warehouse_refresh"),
        ("stream_all_books", "book_warehouse_refresh"),
        ("refresh_drugs", "drug_warehouse_refresh"),
    ],
)
def test_rerun_is_idempotent(loaded, job, statement):
    lake, warehouse = loaded
    assert_same_rows(
        catalog.jobs()[job](lake, warehouse), run_duckdb_statement(statement, lake.root)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("stream_video_metrics", "video_metrics_stream"),
        ("stream_hourly_plays", "song_hourly_plays_stream"),
    ],
)
def test_streaming_tables_handle_late_data_and_batch_replay(
    loaded, warehouse, job, statement
):
    lake, _ = loaded
    expected = run_duckdb_statement(statement, lake.root)
    assert_same_rows(catalog.jobs()[job](lake, warehouse), expected)
    delete_last_commits(warehouse)
    assert_same_rows(catalog.jobs()[job](lake, warehouse), expected)


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("incidents_by_month", "incidents", ">= 2020-01-01"),
        (
            "shortest_search_today",
            "market_searches",
            "GreaterThanOrEqual(start_date,2025-05-16",
        ),
        (
            "search_sector_matches",
            "market_searches",
            "GreaterThanOrEqual(start_date,2025-05-16",
        ),
        (
            "news_most_negative_titles",
            "news_articles",
            "GreaterThanOrEqual(published_at,2025-05-09",
        ),
        ("creator_combinations", "culture_books", "EqualTo(year,"),
        ("event_impact_ranking", "search_trends", "GreaterThanOrEqual(date,2025-02-08"),
        ("event_search_curves", "search_trends", "GreaterThanOrEqual(date,2025-02-08"),
        (
            "event_comment_sentiment",
            "comments",
            "GreaterThanOrEqual(published_at,2025-02-15",
        ),
        (
            "event_comment_days",
            "comments",
            "GreaterThanOrEqual(published_at,2025-02-15",
        ),
        (
            "event_video_reception",
            "comments",
            "GreaterThanOrEqual(published_at,2025-02-15",
        ),
    ],
)
def test_report_date_filter_is_pushed_down(spark, loaded, name, table, pushed):
    with recorded_writes() as write_plans:
        plans = [get_physical_plan(REPORTS[name](spark, loaded[1].root)), *write_plans]
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"/tables/{table}]" in line
    ]
    assert scans and all(pushed in scan for scan in scans)


def test_transit_view_has_no_shuffle(spark, loaded):
    assert "Exchange" not in get_physical_plan(
        REPORTS["transit_analysis_view"](spark, loaded[1].root)
    )


def test_sql_results_match_on_lake_and_warehouse(spark, loaded):
    statement = """
        SELECT transit_system, time_period, count(*) AS comments, max(wait_minutes) AS longest
        FROM Transit_Analysis GROUP BY ALL"""
    lake_df, warehouse_df = (
        operations.sql(spark, source.root, statement) for source in loaded
    )
    assert all(
        "/tables/transit_movements/" in file for file in warehouse_df.inputFiles()
    )
    assert collect_rows(lake_df) == collect_rows(warehouse_df) != []


def test_empty_lake_produces_empty_tables(spark, small, warehouse):
    for table in SCHEMAS:
        small.land(table)
    refresh(small.lake, warehouse)

    def count_rows(name: str) -> int:
        return DATASETS[name].read(spark, warehouse.root).count()

    assert set(
        run_together(
            spark, *[partial(count_rows, name) for name in DATASETS], at_most=6
        )
    ) == {0}


def test_report_error_names_missing_table(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="neither the table transit_movements"):
        REPORTS["transit_wait_times"](spark, warehouse.root)
