"""Test invariants and accuracy bounds for results that have no exact SQL reference."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest

from millrace.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from millrace.plans.crime import queries as crime
from millrace.plans.news import queries as news
from millrace.plans.sports import jobs as sports_jobs
from millrace.plans.sports import queries as sports
from tests.compare import (
    assert_same_rows,
    load_json_lines,
    collect_rows,
    run_duckdb_statement,
)

# Synthetic, hand-labelled headlines. They were not used to build the model's lexicon.
LABELLED_HEADLINES = {
    1: [
        "City celebrates a wonderful harvest festival",
        "Shares rally as profit beats forecasts",
        "Doctors praised for breakthrough in heart surgery",
        "Visitors say the new park is really beautiful",
        "Home side wins the cup after a brilliant second half",
        "Repairs were not bad at all, residents say",
        "Exports soar to a record",
        "Hikers rescued and safe after night on the ridge",
        "Young pianist dazzles at her first concert",
        "Schools report better results for a third year",
    ],
    -1: [
        "Factory collapse leaves dozens injured",
        "Bank fined over fraud scandal",
        "Commuters face the worst delays in years",
        "The sequel isn't good, critics agree",
        "Farmers fear a poor season as drought drags on",
        "Prices plunge amid panic selling",
        "Council plan is not popular with shopkeepers",
        "Storm damage closes coastal road",
        "Thieves ransack village museum",
        "Fans angry after another disappointing night",
    ],
    0: [
        "Council meets on Tuesday to discuss the budget",
        "Timetable for line 4 changes in March",
        "Museum moves its archive to the east wing",
        "Census forms go out next week",
        "Whatever happened to the old tram depot",
    ],
}


def test_polarity_model_meets_accuracy_threshold(spark, small):
    labelled = [
        (label, title)
        for label, titles in LABELLED_HEADLINES.items()
        for title in titles
    ]
    articles = [
        {"title": title, "description": str(label + 1)} for label, title in labelled
    ]
    small.land_files("news_b", {"articles": articles})
    scored_rows = collect_rows(
        news.news_polarity_model(spark, small.root), "description", "title_sentiment"
    )
    label_matches = [
        (score > 0) - (score < 0) == int(label) - 1 for label, score in scored_rows
    ]
    assert (
        len(label_matches) == len(labelled)
        and sum(label_matches) / len(label_matches) >= 0.8
    )


def test_polarity_is_bounded_uses_full_text_and_is_zero_for_missing_text(spark, small):
    articles = [
        {"description": "word " * 50_000 + "extremely awful"},
        {"title": "so perfect", "description": ""},
    ]
    small.land_files("news_a", {"results": articles}, "<html>")
    scored_df = news.news_polarity_model(spark, small.root)
    assert collect_rows(scored_df, "title_sentiment", "description_sentiment") == [
        (0.0, -1.0),
        (1.0, 0.0),
    ]


def test_quartiles_are_observed_scores_within_one_percent_rank_error(spark, small):
    rng = random.Random(1)
    scores, comments = defaultdict(list), []
    for index in range(20_000):
        video = rng.choice(["crowded", "crowded", f"v{rng.randrange(3000)}", None])
        positive = rng.sample(POSITIVE_WORDS, rng.randrange(9))
        negative = rng.sample(NEGATIVE_WORDS, rng.randrange(8))
        published = rng.choice(
            ["2025-05-01T10:00:00Z", "2025-05-01T23:30:00-02:00", "yesterday", None]
        )
        text = " ".join(positive + negative) or None
        comments.append(
            {
                "comment_id": str(index),
                "video_id": video,
                "comment_text": text,
                "published_at": published,
            }
        )
        if video and published not in (None, "yesterday"):
            day = datetime.fromisoformat(published).astimezone(UTC).date()
            scores[video, day].append(
                (len(positive) - len(negative)) / max(len(positive) + len(negative), 1)
            )
    small.land("video_comments", *comments[:9000])
    small.land("video_comments", *comments[9000:])

    groups = collect_rows(sports.comment_sentiment_quartiles(spark, small.root))
    assert {(video, day): count for video, day, count, _, _ in groups} == {
        k: len(v) for k, v in scores.items()
    }
    for video, day, count, *quartiles in groups:
        group_scores = scores[video, day]
        for probability, quartile in zip((0.25, 0.75), quartiles, strict=True):
            assert quartile in group_scores
            assert (
                sum(score < quartile for score in group_scores)
                <= (probability + 0.01) * count
            )
            assert (
                sum(score <= quartile for score in group_scores)
                >= (probability - 0.01) * count
            )


def test_incidents_match_reference_sql_excluding_ids(spark, samples):
    lake_dir = samples / "sf0.001"
    incidents_df = crime.incidents_load(spark, str(lake_dir))
    assert_same_rows(
        incidents_df.drop("incident_id"),
        run_duckdb_statement("incidents_without_ids", lake_dir),
    )


def test_incident_ids_are_unique_and_deterministic(spark, small):
    small.land_files(
        "incidents_nyc",
        [{"cmplnt_num": "17"}, {"cmplnt_num": "", "pd_desc": "a"}, {"boro_nm": "a"}],
    )
    small.land_files(
        "incidents_dc",
        {"features": [{"properties": {"TYPE": "a"}}, {"properties": None}]},
    )
    small.land_files(
        "incidents_cdc",
        [{"period": "2020", "name": "a"}, {"period": "2021", "name": "a"}],
    )
    ids, rerun_ids = (
        [
            key
            for (key,) in collect_rows(
                crime.incidents_load(spark, small.root), "incident_id"
            )
        ]
        for _ in "12"
    )
    assert ids == rerun_ids and len(set(ids)) == 7 and "nyc_17" in ids
    assert Counter(key.split("_")[0] for key in ids) == {"nyc": 3, "dc": 2, "cdc": 2}


def test_run_summary_row_counts_match_reference_sql(spark, samples):
    lake_dir = samples / "sf0.001"
    counts_by_kind = Counter(
        run_duckdb_statement("search_interest_load", lake_dir)["kind"].to_pylist()
    )
    reference_queries = {
        "events": "sport_events_load",
        "teams": "sport_teams_load",
        "videos": "videos_load",
        "video_metrics": "video_metrics_load",
        "comments": "comments_load",
        "related_queries": "related_queries_load",
        "integrated_events": "event_integrated_table",
    }
    expected = {
        name: run_duckdb_statement(query, lake_dir).num_rows
        for name, query in reference_queries.items()
    }
    expected |= {
        "search_trends": counts_by_kind["over_time"],
        "regional_interest": counts_by_kind["by_region"],
    }
    summary_df = sports.sports_run_summary(spark, str(lake_dir))
    assert dict(collect_rows(summary_df, "dataset", "rows_written")) == expected
    assert set(collect_rows(summary_df, "status")) == {("success",)}


def test_failed_step_is_recorded_and_independent_steps_still_run(small, warehouse):
    # Simulate a corrupt Parquet file.
    Path(small.lake.path("sport_events"), "broken.parquet").write_text("not a table")
    small.land_files("teams", {"teams": [{"idTeam": "1", "strTeam": "Otters"}]})
    sports_jobs.run_sports_media(small.lake, warehouse, steps=["sports", "integration"])
    summary_rows = load_json_lines(warehouse.path("json", "sports_run_summary"))
    assert {
        row["dataset"]: (row["status"], row["rows_written"]) for row in summary_rows
    } == {
        "events": ("error", 0),
        "teams": ("success", 1),
        "integrated_events": ("error", 0),
    }
    with pytest.raises(ValueError, match="Unknown steps radio"):
        sports_jobs.run_sports_media(small.lake, warehouse, steps=["radio"])
