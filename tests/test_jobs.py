"""Tests for job options and secondary outputs: exports, rejected records, counts and partition layout.

All test records are synthetic.
"""

import json
import os
import random
import re
from datetime import date
from pathlib import Path

import pytest

from millrace.plans.books import jobs as books
from millrace.plans.drugs import jobs as drugs
from millrace.plans.environment import jobs as environment
from millrace.plans.football import jobs as football
from millrace.plans.hiring import jobs as hiring
from millrace.plans.intake import jobs as intake
from millrace.plans.mobility import jobs as mobility
from millrace.plans.mobility.tables import daily_ridership
from millrace.plans.news import jobs as news
from millrace.plans.nutrition import jobs as nutrition
from millrace.plans.nutrition.tables import exercises
from millrace.plans.songs import jobs as songs
from millrace.plans.sports import jobs as sports
from millrace.plans.transit import jobs as transit
from millrace.plans.transit.queries import transit_busy_stations
from millrace.sinks.tables import Table
from millrace.sources.lake import MESSAGES_TABLE, Lake
from millrace.streaming import runner
from tests.compare import (
    load_csv_records,
    load_json_lines,
    get_physical_plan,
    collect_rows,
)
from tests.lakes import to_json_text, at, make_df, make_message


def test_ridership_export_filters_by_borough_and_start_time(small, warehouse):
    hours = [
        ("2024-01-01T00", "9"),
        ("2024-01-01T01", "1.5"),
        ("2024-01-01T02", "2"),
        ("2024-01-02T00", "N/A"),
    ]
    rows = [
        {"transit_timestamp": f"{hour}:00:00.000", "borough": "Queens", "ridership": n}
        for hour, n in hours
    ]
    small.land("ridership_hours", *rows, {**rows[1], "borough": "queens"})
    for _ in range(2):
        mobility.export_ridership(
            small.lake,
            warehouse,
            borough="Queens",
            start=at("2024-01-01"),
            single_file=True,
        )
    (file,) = Path(warehouse.path("csv", "daily_ridership")).glob("*.csv")
    assert sorted(file.read_text().splitlines()) == [
        "2024-01-01,3.5",
        "2024-01-02,",
        "date,ridership",
    ]


def test_ridership_totals_are_independent_of_row_order_and_partitioning(spark):
    counts = ["0.1", "0.2", "0.3", "7.0", "1000000"] * 40
    totals = set()
    for num_partitions in (1, 3, 7):
        random.Random(num_partitions).shuffle(counts)
        rows = [("2024-01-01T05:00:00.000", "Manhattan", count) for count in counts]
        hourly_df = make_df(
            spark, "transit_timestamp string, borough string, ridership string", rows
        )
        totals.update(
            collect_rows(daily_ridership(hourly_df.repartition(num_partitions)))
        )
    assert totals == {(date(2024, 1, 1), 40_000_304.0)}


def test_ridership_is_summed_by_date_across_shards(small, warehouse, tmp_path):
    shards_dir = tmp_path / "shards"
    shards_dir.mkdir()
    (shards_dir / "1.csv").write_text("date,ridership\n2024-01-01,1.5\n2024-01-02,4\n")
    (shards_dir / "2.csv").write_text("Day,Riders\n2024-01-01,1.0E7\n")
    daily_df = mobility.load_mobility(
        small.lake, warehouse, ridership_shards=str(shards_dir)
    )
    assert collect_rows(daily_df, "date", "ridership") == [
        (date(2024, 1, 1), 10_000_001.5),
        (date(2024, 1, 2), 4.0),
    ]


def test_drug_report_reload_overwrites_only_the_requested_day(
    small, warehouse, tmp_path
):
    small.land(
        "drug_reports",
        *[{"safetyreportid": day, "receivedate": f"2025010{day}"} for day in (1, 1, 2)],
    )
    Path(small.lake.path("drug_reports"), "broken.parquet").write_text("not a table")
    assert collect_rows(
        drugs.load_drug_reports(small.lake, warehouse), "safetyreportid"
    ) == [(1,), (2,)]

    json_dir = tmp_path / "answers"
    json_dir.mkdir()
    report = {
        "safetyreportid": "7",
        "receivedate": "20250102",
        "patient": {"patientsex": "2"},
    }
    other_reports = [
        {**report, "safetyreportid": "8"},
        {"safetyreportid": "9", "receivedate": "20250101"},
    ]
    (json_dir / "page.json").write_text(
        json.dumps({"results": [report, report, *other_reports]})
    )
    (json_dir / "cut.json").write_text('{"results": [')
    reports_df = drugs.load_drug_reports(
        small.lake, warehouse, first_day=date(2025, 1, 2), json_files=str(json_dir)
    )
    assert collect_rows(reports_df, "safetyreportid", "patientsex") == [
        (1, None),
        (7, "Female"),
        (8, "Female"),
    ]
    exported = load_json_lines(
        warehouse.path("json", "adverse_events/2025-01-02_to_2025-01-02")
    )
    assert sorted(row["safetyreportid"] for row in exported) == [7, 8]


def test_drug_file_merge_routes_by_folder_and_is_insert_only(small, warehouse):
    def make_file_record(day, folder, body):
        path = f"lake://bucket/{folder}/raw/2025/01/0{day}/page.json"
        return {
            "file_id": day,
            "file_path": path,
            "landed_at": at(f"2025-01-0{day}"),
            "body": to_json_text(body),
        }

    small.land(
        "drug_files",
        make_file_record(
            1,
            "ndc-directory",
            [{"product_ndc": "a", "brand_name": "first"}, {"brand_name": "keyless"}],
        ),
        make_file_record(2, "ndc-directory", "[{"),
        make_file_record(
            3,
            "ndc-directory",
            [{"product_ndc": "a", "brand_name": "later"}, {"product_ndc": "b"}],
        ),
        make_file_record(
            4,
            "recall-enforcements",
            [{"openfda": {"product_ndc": ["a"]}, "recall_initiation_date": "20250101"}],
        ),
        make_file_record(5, "elsewhere", [{"product_ndc": "c"}]),
    )
    drugs.merge_drug_files(small.lake, warehouse, landed_before=at("2025-01-03"))
    drugs.merge_drug_files(small.lake, warehouse, landed_from=at("2025-01-03"))
    counts = collect_rows(
        warehouse.table("drug_file_counts").read(), "file_id", "unreadable_documents"
    )
    assert counts == [(1, 0), (2, 1), (3, 0), (4, 0)]
    directory_df = drugs.merge_drug_files(small.lake, warehouse)
    assert (
        collect_rows(
            warehouse.table("drug_file_counts").read(),
            "file_id",
            "unreadable_documents",
        )
        == counts
    )
    assert collect_rows(directory_df, "product_ndc", "brand_name") == [
        (None, "keyless"),
        ("a", "first"),
        ("b", None),
    ]
    assert collect_rows(warehouse.table("drug_recalls").read(), "product_ndc") == [
        ("a",)
    ]


def test_book_upsert_uses_configured_keys_and_columns_and_counts_skipped_records(
    small, warehouse
):
    def make_volume(title, pages):
        return {
            "_queried_isbn": "9990000000001",
            "volumeInfo": {"title": title, "pageCount": pages},
            "saleInfo": {},
        }

    small.land(
        MESSAGES_TABLE,
        make_message(
            1, "volumes", "2025-01-01", [make_volume("old", 10), {"id": "no ISBN"}]
        ),
    )
    small.land(
        MESSAGES_TABLE,
        make_message(2, "volumes", "2025-01-02", [make_volume("new", 20)]),
    )
    small.land(MESSAGES_TABLE, make_message(3, "volumes", "2025-01-02", "[{"))
    books.stream_books(
        small.lake,
        warehouse,
        topic="volumes",
        keys=["isbn13"],
        update_columns=["page_count"],
    )
    assert collect_rows(
        warehouse.table("book_volumes").read(), "title", "page_count", "sale_info"
    ) == [("old", 20, "{}")]
    counts_df = warehouse.table("book_volumes_counts").read()
    assert collect_rows(
        counts_df, "batch", "unreadable_documents", "skipped_items"
    ) == [(0, 0, 1), (1, 0, 0), (2, 1, 0)]


def test_schema_evolution_adds_new_fields_as_columns(small, warehouse):
    def make_poll(poll_id, eta):
        body = to_json_text({"ctatt": {"errCd": "0", "eta": eta}})
        return {
            "poll_id": poll_id,
            "feed": "train_arrivals",
            "polled_at": at(f"2025-05-0{poll_id}"),
            "body": body,
        }

    small.land("transit_polls", make_poll(1, {"rn": "a"}))
    small.land(
        "transit_polls",
        make_poll(2, [{"rn": "b", "isFlt": "1"}]),
        make_poll(1, {"rn": "a"}),
    )
    transit.stream_transit_feeds(small.lake, warehouse)
    arrivals_table = warehouse.table("transit_train_arrivals")
    assert collect_rows(arrivals_table.read_evolved(), "vehicle_id", "isflt") == [
        ("a", None),
        ("b", "1"),
    ]
    partitions = {
        folder.name for folder in Path(arrivals_table.path).glob("*/poll_date=*")
    }
    assert partitions == {"poll_date=2025-05-01", "poll_date=2025-05-02"}


def test_failed_batch_write_is_retried_without_duplicates(
    small, warehouse, monkeypatch
):
    small.land(
        MESSAGES_TABLE,
        make_message(1, "songs", "2025-01-01", {}),
        make_message(2, "songs", "2025-01-01", "{"),
    )
    failures = [OSError("the disk was away")]
    original_append_batch = Table.append_batch

    def fail_once(table, rows, batch):
        if table.path.endswith("/dead_letters") and failures:
            raise failures.pop()
        original_append_batch(table, rows, batch)

    monkeypatch.setattr(Table, "append_batch", fail_once)
    monkeypatch.setattr(runner, "RETRY_PAUSES", (0,))
    assert collect_rows(
        intake.stream_dead_letters(small.lake, warehouse), "message_id", "reason"
    ) == [(2, "bad_json")]
    assert collect_rows(
        warehouse.table("decoded_messages").read(), "topic", "body"
    ) == [("songs", "{}")]
    assert not failures


def test_watermark_drops_late_events_from_hourly_play_counts(small, warehouse):
    for index, time in enumerate(["10:00", "12:00", "12:05", "10:30"]):
        small.land(
            MESSAGES_TABLE,
            make_message(
                index, "songs", f"2025-01-01T{time}", {"song_title": "a", "city": "b"}
            ),
        )
    hourly_df = songs.stream_live_plays(small.lake, warehouse, lateness="10 minutes")
    assert collect_rows(hourly_df) == [
        ("b", at("2025-01-01T10:00"), 1),
        ("b", at("2025-01-01T12:00"), 2),
    ]


def test_job_file_is_loaded_once_across_batch_and_streaming(small, warehouse):
    small.land_files("jobs_a", [{"title": "by hand", "salary_min": 5}])
    small.land_files("jobs_c", [{"name": "by stream"}])
    assert collect_rows(
        hiring.load_job_file(small.lake, warehouse, file_id=1), "salary"
    ) == [("$5 - ",)]
    hiring.stream_job_postings(small.lake, warehouse)
    hiring.load_job_file(small.lake, warehouse, file_id=2)
    assert collect_rows(warehouse.table("job_postings").read(), "job_title") == [
        ("by hand",),
        ("by stream",),
    ]
    assert [
        row["job_title"] for row in load_json_lines(warehouse.path("json", "jobs_c"))
    ] == ["by stream"]
    with pytest.raises(ValueError, match="id 3"):
        hiring.load_job_file(small.lake, warehouse, file_id=3)


def test_rejected_events_are_reported_and_valid_ones_exported(small, warehouse):
    valid_event = {
        "id_event": "e",
        "str_event": 'A, "B"\nC',
        "date_event": "2025-01-01",
        "str_sport": "Soccer",
    }
    rows = [
        valid_event,
        {"id_event": "", "date_event": "soon"},
        {**valid_event, "date_event": "2025-02-30"},
    ]
    small.land(
        "sport_events",
        *[
            {"record_id": n, "fetched_at": at("2025-01-01"), **row}
            for n, row in enumerate(rows)
        ],
    )
    sports.load_sport_events(small.lake, warehouse)
    rejects = load_json_lines(warehouse.path("rejects", "sport_events"))
    assert {reject["record"]["record_id"]: reject["reason"] for reject in rejects} == {
        1: "Missing required fields: event_id, event_name",
        2: "Invalid date format: 2025-02-30",
    }
    (exported,) = load_csv_records(warehouse.path("csv", "sport_events"))
    assert exported["event_name"] == valid_event["str_event"]
    assert json.loads(exported["event_metadata"]) == {"sport": "Soccer"}
    assert Path(
        warehouse.path("tables", "sport_events"), "event_date=2025-01-01"
    ).is_dir()


def test_video_tags_are_exported_as_json_and_links_are_stored_as_arrays(
    small, warehouse
):
    snippets = {
        "v": {"title": "OTTERS at herons", "tags": ["Goal!", "cats"]},
        "untitled": None,
    }
    metadata = {"snapshot_id": 1, "fetched_at": at("2025-01-01")}
    small.land(
        "video_snapshots",
        *[
            {"video_id": key, "snippet": value, **metadata}
            for key, value in snippets.items()
        ],
    )
    small.land_files(
        "teams",
        {
            "teams": [
                {"idTeam": "2", "strTeam": "Otters"},
                {"idTeam": "1", "strTeam": "Herons"},
            ]
        },
    )
    sports.load_videos(small.lake, warehouse)
    assert [
        json.loads(row["sports_tags"])
        for row in load_csv_records(warehouse.path("csv", "videos"))
    ] == [["Goal!"]]
    (reject,) = load_json_lines(warehouse.path("rejects", "videos"))
    assert (reject["record"]["video_id"], reject["reason"]) == (
        "untitled",
        "Missing required fields: title",
    )
    sports.load_video_links(small.lake, warehouse)
    assert collect_rows(warehouse.table("video_link_lists").read()) == [
        ("v", ["1", "2"], [])
    ]


def test_comment_sentiment_uses_custom_word_lists(small, warehouse):
    small.land(
        "video_comments", {"comment_id": "c", "comment_text": "Grand,\r\nbut bad"}
    )
    comments_df = sports.load_comments(
        small.lake, warehouse, positive=["grand"], negative=[]
    )
    assert collect_rows(comments_df, "sentiment_score") == [(1.0,)]
    assert [
        row["comment_text"]
        for row in load_csv_records(warehouse.path("csv", "comments"))
    ] == ["Grand,\r\nbut bad"]


def test_news_sentiment_supports_a_large_lexicon_file(small, warehouse, tmp_path):
    lexicon = tmp_path / "lexicon.csv"
    lexicon.write_text(
        "word,polarity\n"
        + "".join(f"W{index},{index % 201 / 100 - 1}\n" for index in range(30_000))
    )
    small.land_files(
        "news_c",
        {"data": [{"title": "w200, but not w150", "description": "excellent"}]},
    )
    scored_df = news.score_news_articles(small.lake, warehouse, lexicon=str(lexicon))
    assert collect_rows(scored_df, "title_sentiment", "description_sentiment") == [
        (0.375, 0.0)
    ]
    lexicon.write_text("word,polarity\n")
    with pytest.raises(ValueError, match="must list single words"):
        news.score_news_articles(small.lake, warehouse, lexicon=str(lexicon))


def test_every_search_score_is_either_stored_or_rejected(small, warehouse):
    body = [
        {"date": "2025-01-01", "a": 0, "b": "<1", "c": None, "isPartial": True},
        {"date": "never", "a": 5},
    ]
    small.land(
        "trend_pulls", {"pull_id": 1, "kind": "over_time", "body": to_json_text(body)}
    )
    assert collect_rows(
        sports.load_search_interest(small.lake, warehouse), "keyword", "interest_score"
    ) == [("a", 0)]
    assert sorted(
        reject["reason"]
        for reject in load_json_lines(warehouse.path("rejects", "search_trends"))
    ) == [
        "Missing required fields: score",
        "Unreadable date: date",
        "Unreadable whole number: score",
    ]


def test_team_totals_are_stored_separately_from_player_stats(small, warehouse):
    game = {"home": {"duels_won": 9}, "P1": {"duels_won": 1, "duels_attempted": 2}}
    small.land_files(
        "match_odds", {"data": [{"eventID": "e", "results": {"game": game}}]}
    )
    football.append_betting_events(small.lake, warehouse)
    (event,) = warehouse.table("betting_events").read().collect()
    assert event.home_totals.duels_won == 9 and [
        player.player_id for player in event.player_stats
    ] == ["P1"]


def test_food_lookup_terms_are_deduplicated_across_loads(small, warehouse):
    for descriptions in (
        ["Oat Bar", "one two three four five six"],
        [" oat bar", "Rye"],
    ):
        small.land_files(
            "foods", {"foods": [{"description": text} for text in descriptions]}
        )
        nutrition.append_foods(small.lake, warehouse)
    assert len(load_csv_records(warehouse.path("csv", "foods"))) == 4
    terms = load_csv_records(warehouse.path("csv", "food_lookup_terms"))
    assert sorted(row["lookup_term"] for row in terms) == ["oat bar", "rye"]


def test_disaster_export_writes_separate_output_per_run_and_fails_on_empty_input(
    small, warehouse
):
    with pytest.raises(RuntimeError, match="No landed file holds a disaster"):
        environment.export_disaster_weather(small.lake, warehouse)
    small.land_files(
        "disasters", {"result": [{"lat": 1, "lng": 2, "date": "2025-01-01 10:00:00"}]}
    )
    for _ in range(2):
        assert environment.export_disaster_weather(small.lake, warehouse).count() == 1
    assert len(load_json_lines(warehouse.path("json", "disaster_weather"))) == 2


def test_file_ingestion_is_idempotent_and_validation_supports_newest_only(
    small, warehouse, tmp_path
):
    inbox = tmp_path / "inbox" / "county_people"
    inbox.mkdir(parents=True)
    for age, text in enumerate(
        ["county,year,people\nA,2018,5\n", "county,year,population\nA,2018,5\n"]
    ):
        (inbox / f"{age}.csv").write_text(text)
        os.utime(inbox / f"{age}.csv", (1_700_000_000 - age,) * 2)
    for _ in range(2):
        intake.land_files(small.lake, warehouse, folder=str(inbox.parent))
    validation_df = intake.check_csv_files(small.lake, warehouse)
    assert collect_rows(validation_df, "is_newest", "is_valid") == [
        (False, True),
        (True, False),
    ]
    latest_df = intake.check_csv_files(small.lake, warehouse, newest_only=True)
    assert collect_rows(latest_df, "missing_columns", "extra_columns") == [
        (["population"], ["people"])
    ]


def test_new_lake_is_partitioned_by_feed_and_ingests_files_regardless_of_mtime(
    spark, warehouse, tmp_path
):
    lake = Lake(spark, str(tmp_path / "new"))
    inbox = tmp_path / "inbox"
    for feed, name, mtime in [
        ("exercises", "a", 1_700_000_000),
        ("other", "b", 1),
        ("exercises", "old", 1),
    ]:
        file = inbox / feed / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps({"results": [{"category": {"name": name}}]}))
        os.utime(file, (mtime, mtime))
        intake.land_files(lake, warehouse, folder=str(inbox))
        loaded_df = nutrition.append_exercises(lake, warehouse)
    assert collect_rows(loaded_df, "category") == [("a",), ("old",)]
    assert re.search(
        r"PartitionFilters: \[[^]]*= exercises",
        get_physical_plan(exercises.derive(lake)),
    )


def test_transit_reload_is_incremental_and_query_prunes_partitions(
    spark, small, warehouse
):
    def make_poll(poll_id, day):
        body = to_json_text({"Trains": [{"LocationCode": "s", "Min": "ARR"}]})
        return {
            "poll_id": poll_id,
            "feed": "rail_predictions",
            "polled_at": at(f"2025-05-{day}T08:00"),
            "body": body,
        }

    small.land("transit_polls", make_poll(1, "01"))
    transit.load_transit_movements(small.lake, warehouse)
    small.land("transit_polls", make_poll(2, "01"), make_poll(3, "15"))
    movements_df = transit.load_transit_movements(
        small.lake, warehouse, since=date(2025, 5, 15)
    )
    assert collect_rows(movements_df, "poll_id") == [(1,), (3,)]
    stations_df = transit_busy_stations(spark, warehouse.root)
    assert (
        re.search(
            r"PartitionFilters: \[[^]]*>= 2025-05-10", get_physical_plan(stations_df)
        )
        and stations_df.count() == 1
    )
