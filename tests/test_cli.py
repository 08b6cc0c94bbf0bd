"""Tests for the command-line interface."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from millrace import catalog
from millrace.cli import build_parser, main
from tests.compare import load_csv_records


@pytest.fixture
def folders(small, warehouse) -> list[str]:
    small.land_files("game_deals", [{"title": "Made-up Quest", "storeID": "7"}])
    return ["--lake", small.root, "--warehouse", warehouse.root]


def test_list_prints_all_datasets_jobs_and_queries(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {*catalog.datasets(), *catalog.jobs(), *catalog.queries()} <= set(listed)


def test_keyword_arguments_become_typed_options():
    path_args = ["--lake", "a", "--warehouse", "b"]
    parse = build_parser().parse_args
    args = parse(
        [
            "run",
            "export_ridership",
            *path_args,
            "--start",
            "2024-01-01T06:00",
            "--single-file",
        ]
    )
    assert (args.borough, args.start, args.single_file) == (
        "Manhattan",
        datetime(2024, 1, 1, 6),
        True,
    )
    assert parse(
        ["run", "stream_books", *path_args, "--topic", "volumes", "--keys", "a", "b"]
    ).keys == ["a", "b"]
    with pytest.raises(SystemExit):
        parse(["run", "load_job_file", *path_args])


def test_query_and_sql_commands_read_loaded_warehouse(
    folders, warehouse, tmp_path, capsys
):
    assert main(["run", "load_game_catalog", *folders]) == 0
    assert main(["sql", "SELECT title FROM game_deals", "--data", warehouse.root]) == 0
    assert "Made-up Quest" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path), "--format", "csv"]
    assert (
        main(["query", "deals_by_store", "--data", warehouse.root, *output_args]) == 0
    )
    assert load_csv_records(tmp_path / "csv" / "deals_by_store") == [
        {"store_id": "7", "deal_count": "1"}
    ]


def test_refresh_continues_after_job_failure_and_exits_with_1(small, folders, capsys):
    # Simulate a corrupt Parquet file.
    Path(small.lake.path("drug_files"), "broken.parquet").write_text("not a table")
    assert main(["refresh", *folders, "--subjects", "drugs", "games"]) == 1
    statuses = dict(line.split()[:2] for line in capsys.readouterr().out.splitlines())
    assert statuses == {
        "load_drug_reports": "success",
        "merge_drug_files": "error",
        "load_game_catalog": "success",
    }


def test_refresh_fails_when_job_step_fails(small, folders, capsys):
    # Simulate a corrupt Parquet file.
    Path(small.lake.path("sport_events"), "broken.parquet").write_text("not a table")
    assert main(["refresh", *folders, "--subjects", "sports"]) == 1
    assert re.search(r"run_sports_media +error", capsys.readouterr().out)
