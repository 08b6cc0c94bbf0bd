"""Hand-computed expected results covering ties, nulls and boundary values. All records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from millrace import catalog, operations
from millrace.plans.drugs import jobs as drugs
from millrace.plans.transit import jobs as transit
from millrace.sources.documents import MAX_NESTING_DEPTH
from millrace.sources.lake import MESSAGES_TABLE
from tests.compare import get_physical_plan, recorded_writes, collect_rows
from tests.lakes import to_json_text, at, make_message


@pytest.fixture
def query(spark, small):
    return lambda name, *columns: collect_rows(
        catalog.queries()[name](spark, small.root), *columns
    )


def make_nested_json(depth):
    return "[" * depth + "]" * depth


def test_reads_large_and_deeply_nested_json(spark, small, query):
    fillers = [f'"{"x" * 21_000_000}"', make_nested_json(1500), "1" * 1500]
    bodies = [
        f'{{"filler": {filler}, "results": [{{"title": "kept"}}]}}'
        for filler in fillers
    ]
    small.land_files(
        "news_a", *bodies, bodies[1][:-1], bodies[1] + ",1", "{'results': [{}]}"
    )
    assert (
        collect_rows(catalog.datasets()["news_articles"].derive(small.lake), "title")
        == [("kept",)] * 3
    )

    payloads = [
        *bodies,
        make_nested_json(100_000),
        "[" * 100_000,
        "1,2",
        '1,"a":2',
        "NaN",
    ]
    small.land(
        MESSAGES_TABLE,
        *[
            make_message(index, "songs", "2025-01-01", body)
            for index, body in enumerate(payloads)
        ],
    )
    assert query("message_dead_letters", "message_id") == [(4,), (5,), (6,), (7,)]


def test_nesting_depth_error_identifies_source_file(small):
    small.land_files("news_a", make_nested_json(MAX_NESTING_DEPTH + 1))
    with pytest.raises(
        SparkRuntimeException, match='too deep for Spark: {"file_id":1,"feed":"news_a"'
    ):
        catalog.datasets()["news_articles"].derive(small.lake).collect()


def test_integer_parsing_accepts_exponents_in_json_numbers_but_not_strings(
    small, query
):
    values = ["7.0790813e+07", "1e1", "1.5e0", '"1e1"', "1e19", "1e999"]
    small.land_files(
        "stocks",
        *[
            f'{{"ticker": "T", "results": [{{"t": 0, "v": {value}}}]}}'
            for value in values
        ],
    )
    assert query("market_stocks_load", "file_id", "volume") == list(
        enumerate([70790813, 10, *[None] * 4], 1)
    )
    scores = ", ".join(f'"k{index}": {value}' for index, value in enumerate(values))
    small.land(
        "trend_pulls",
        {
            "pull_id": 1,
            "kind": "over_time",
            "body": f'[{{"date": "2025-01-01", {scores}}}]',
        },
    )
    assert query("search_interest_load", "interest_score") == [(10,), (70790813,)]


def test_salary_ranges_are_grouped_by_pay_period(small, query):
    salaries = [
        "$42 per hour",
        "$20/hr",
        "$47 - $51.50",
        "$60k",
        "$40,000 a year",
        "3000 Monthly",
        "competitive",
    ]
    small.land_files(
        "jobs_b",
        [{"title": "t", "type": "Full-time", "salary": salary} for salary in salaries],
    )
    assert query("job_salary_ranges", "pay_period", "min_salary", "avg_salary") == [
        ("hour", 20, 31),
        ("month", 3000, 3000),
        ("unstated", 47, 47),
        ("year", 40_000, 50_000),
    ]


def test_top_n_queries_deduplicate_items(small, query):
    logs = [("egg", 10), ("egg", 9), ("rye", 2), (None, 50)]
    small.land_files(
        "food_logs",
        {
            "foods": [
                {"food_name": n, "nf_calories": 100, "nf_protein": p} for n, p in logs
            ]
        },
    )
    assert query("protein_per_calorie_foods", "food_name", "protein_per_calorie") == [
        ("egg", 0.1),
        ("rye", 0.02),
    ]

    tracks = [
        {"name": "air", "artist": {"name": "b"}, "listeners": count} for count in (5, 7)
    ]
    small.land_files("chart_tracks", {"tracks": {"track": tracks}})
    assert query("most_listened_tracks") == [("air", "b", 7)]

    works = [
        {"title": title, "first_publish_year": 2024} for title in [None, *"aabcdefghij"]
    ]
    small.land_files("library_works", {"docs": works})
    assert query("books_of_busy_years", "title") == [(title,) for title in "abcdefghij"]


def test_weather_readings_left_join_air_quality_on_city(small, query):
    readings = [
        ("weather", "a"),
        ("weather", "b"),
        ("weather", None),
        *[("air_quality", city) for city in "aac"],
    ]
    documents = [
        {"type": kind, "data": {"city": city, "timestamp": 60, "aqi": 51}}
        for kind, city in readings
    ]
    gdp_rows = [
        {"country": "X", "year": 2020 + index, "value": value}
        for index, value in enumerate([100, 110, None])
    ]
    documents += [
        {"type": "air_quality", "data": {"aqi": 1}},
        {"type": "gdp", "data": gdp_rows},
    ]
    small.land(
        MESSAGES_TABLE,
        *[
            make_message(index, "climate", "2025-01-01", body)
            for index, body in enumerate(documents)
        ]
        * 2,
    )
    small.land_files(
        "cities",
        [{"city": "a", "country_code": "Y"}, {"city": "a", "country_code": "X"}],
    )
    columns = (
        "weather_message_id",
        "air_message_id",
        "aqi_category",
        "gdp_year",
        "gdp_growth_rate",
    )
    assert query("climate_readings_view", *columns) == [
        (0, 3, "Moderate", 2021, 10),
        (0, 4, "Moderate", 2021, 10),
        (1, None, None, None, None),
        (2, None, None, None, None),
    ]


def test_drug_exposures_view_supports_off_label_use_query(spark, small, warehouse):
    drug = {"drugindication": "OFF LABEL USE", "openfda": {"product_ndc": ["a"]}}
    report = {
        "receivedate": "20250101",
        "patient": {"patientonsetage": "40", "drug": [drug]},
    }
    flags = [
        {"safetyreportid": flag, "seriousnesshospitalization": str(flag)}
        for flag in (1, 2)
    ]
    small.land("drug_reports", *[report | flag for flag in flags])
    recall = {
        "openfda": {"product_ndc": ["a"]},
        "status": "Ongoing",
        "recall_initiation_date": "20250101",
    }
    path = "lake://bucket/recall-enforcements/raw/2025/01/01/page.json"
    file = {
        "file_id": 1,
        "file_path": path,
        "landed_at": at("2025-01-01"),
        "body": to_json_text([recall]),
    }
    small.land("drug_files", file)
    drugs.refresh_drugs(small.lake, warehouse)
    statement = """
        SELECT safetyreportid, patientage, generic_name, recall_status FROM drug_exposures
        WHERE drugindication ILIKE '%off label use%' AND seriousnesshospitalization = 1"""
    assert collect_rows(operations.sql(spark, warehouse.root, statement)) == [
        (1, 40, None, "Ongoing")
    ]


def make_transit_poll(poll_id, feed, body):
    return {
        "poll_id": poll_id,
        "agency": "a",
        "feed": feed,
        "polled_at": at("2025-05-11T08:00"),
        "body": to_json_text(body),
    }


def test_transit_refresh_registers_views(spark, small, warehouse):
    countdowns = ["11", "1", "1", "6", "2", "---", "1000000000", "9" * 18]
    rail_poll = make_transit_poll(
        1,
        "rail_predictions",
        {"Trains": [{"Car": "-", "Min": minutes} for minutes in countdowns]},
    )
    trains = [{"rn": "v", "heading": heading} for heading in ("090", "90", None)]
    small.land(
        "transit_polls",
        rail_poll,
        rail_poll,
        make_transit_poll(
            2, "train_positions", {"ctatt": {"route": {"train": trains}}}
        ),
    )
    assert collect_rows(transit.refresh_transit(small.lake, warehouse)) == [
        ("a", "position", date(2025, 5, 11), 1, 3, 0, 0, 2),
        ("a", "prediction", date(2025, 5, 11), 1, 8, 6, 7, 0),
    ]
    longest_wait = collect_rows(
        spark.table("transit_analysis"), "wait_minutes", "prediction_id", "day_of_week"
    )[-1]
    assert longest_wait == (10**9, "----1000000000", 1)
    ordered_rows = spark.table("transit_on_time_shares").collect()
    shares = [(row.delay_category.split()[0], row.percentage) for row in ordered_rows]
    assert shares == [
        ("On", 33.33),
        ("Minor", 16.67),
        ("Moderate", 16.67),
        ("Significant", 33.33),
    ]


def test_schema_evolution_adds_top_level_and_nested_prediction_fields(small, warehouse):
    attributes = {f"field{index}": index for index in range(150)} | {
        "new-field": "hyphen",
        "type": "inner",
    }
    record = {"id": "p", "type": "outer", "revision": "top", "attributes": attributes}
    small.land("transit_polls", make_transit_poll(1, "predictions", {"data": [record]}))
    transit.stream_transit_feeds(small.lake, warehouse)
    stored = warehouse.table("transit_predictions").read_evolved().first().asDict()
    assert [
        stored[name] for name in ("field149", "revision", "type", "extra_fields")
    ] == ["149", "top", "inner", {}]
    assert [
        stored[name] for name in stored if name.startswith(("new_field", "record_type"))
    ] == ["hyphen", "outer"]


def make_sport_event(record_id, event_date, **overrides):
    teams = {"str_home_team": "Otters", "str_away_team": "Herons"}
    event_fields = {
        "record_id": record_id,
        "id_event": f"e{record_id}",
        "str_event": "Derby",
        "date_event": event_date,
    }
    return {**event_fields, **teams, "fetched_at": at("2025-05-16"), **overrides}


def video(snapshot_id, title="Otters at Herons", published="2025-05-01", **stats):
    metadata = {
        "snapshot_id": snapshot_id,
        "video_id": f"v{snapshot_id:04}",
        "fetched_at": at("2025-05-16"),
    }
    return {
        **metadata,
        "snippet": {"title": title, "published_at": published},
        "stats": stats,
    }


def test_rejects_report_includes_source_and_first_validation_error(small, query):
    small.land(
        "sport_events",
        make_sport_event(1, "", id_event=None),
        make_sport_event(2, "2025-02-30"),
        make_sport_event(3, "2025-01-01"),
    )
    small.land_files(
        "teams", {"teams": [{"idTeam": "1", "strTeam": " "}, {"idTeam": ""}]}, "{"
    )
    small.land(
        "video_snapshots",
        video(7, title="", like_count="", comment_count="x"),
        video(8) | {"video_id": ""},
    )
    assert query("sports_rejects_report") == [
        ("events", 1, 1, "Missing required fields: event_id, event_date"),
        ("events", 2, 1, "Invalid date format: 2025-02-30"),
        ("teams", 1, 2, "Missing required fields: team_id, team_name"),
        ("video_metrics", 7, 1, "Invalid numeric value for like_count: "),
        ("video_metrics", 8, 1, "Missing required fields: video_id"),
        ("videos", 7, 1, "Missing required fields: title"),
        ("videos", 8, 1, "Missing required fields: video_id"),
    ]


def test_video_reception_uses_two_week_comment_window_and_rounds_half_up(
    spark, small, query
):
    small.land(
        "sport_events",
        make_sport_event(1, "2025-02-15"),
        make_sport_event(2, "2025-02-14"),
    )
    published = {
        delay: str(date(2025, 2, 15) + timedelta(delay)) for delay in (0, 1, 2, 7, 8)
    }
    snapshots = [
        video(delay, published=day, view_count=str(delay), like_count="3")
        for delay, day in published.items()
    ]
    small.land("video_snapshots", *snapshots)
    comments = [
        ("02-14T23:59", "great"),
        ("03-02T00:00", "great"),
        ("03-01T23:59", "awful"),
    ]
    comments += [("02-15T00:00", "great")] * 3 + [("02-20T00:00", "fine")] * 4
    rows = [
        {"video_id": "v0007", "published_at": f"2025-{time}", "comment_text": text}
        for time, text in comments
    ]
    small.land(
        "video_comments", *rows, rows[-1] | {"video_id": "v0008", "like_count": 4}
    )
    assert [row[1:] for row in query("event_video_reception") if row[0] == "e1"] == [
        (
            "v0007",
            "unknown",
            7,
            3,
            8,
            0,
            0.25,
            round(0.5**0.5, 12),
            3,
            4,
            1,
            "38% pos, 13% neg",
        ),
        ("v0008", "unknown", 8, 3, 1, 4, 0, None, 0, 1, 0, "0% pos, 0% neg"),
    ]
    assert collect_rows(
        spark.table("content_type_measures"), "avg_views_first_week", "avg_likes"
    ) == [(3, 3)]


def test_skewed_matchup_retains_all_video_ids(small, query):
    small.land(
        "sport_events",
        make_sport_event(1, "2025-05-01"),
        make_sport_event(2, "2025-05-02", str_away_team="Nobody"),
    )
    small.land(
        "video_snapshots",
        *[video(n, "Cats" if n % 3 else "herons v otters") for n in range(3000)],
    )
    expected = [("e1", [f"v{index:04}" for index in range(0, 3000, 3)]), ("e2", [])]
    assert query("event_integrated_table", "event_id", "video_ids") == expected


def test_half_life_is_first_day_with_search_score_at_or_below_half_peak(small, query):
    small.land("sport_events", make_sport_event(1, "2025-05-01", id_home_team="t"))
    totals = {"04-30": 0, "05-01": 100, "05-02": 110, "05-03": 170, "05-08": 220}
    snapshots = [
        video(1, view_count=str(total)) | {"fetched_at": at(f"2025-{day}")}
        for day, total in totals.items()
    ]
    small.land("video_snapshots", *snapshots)
    scores = {"04-30": 1, "05-01": 80, "05-03": 40, "05-08": 20, "05-31": 8, "06-01": 1}
    body = to_json_text(
        [{"date": f"2025-{day}", "derby": score} for day, score in scores.items()]
    )
    related_ids = {"related_event_id": "e1", "related_team_id": "t"}
    small.land(
        "trend_pulls", {"pull_id": 1, "kind": "over_time", "body": body, **related_ids}
    )
    ((*measures, daily_metrics),) = query("event_interest_decay")
    assert measures == ["e1", 80, 100, 2, 7, 0.25, 0.5]
    assert [tuple(day.values()) for day in daily_metrics] == [
        (0, 80, 100),
        (2, 40, 60),
        (7, 20, 50),
        (30, 8, None),
    ]


def test_busy_stations_keep_ties_and_count_distinct_vehicles_per_day(small, query):
    def make_arrivals_poll(poll_id, time, stations):
        eta = [
            {"staId": station, "rn": "v", "arrT": "2025-05-16T00:00:00"}
            for station in stations
        ]
        return make_transit_poll(poll_id, "train_arrivals", {"ctatt": {"eta": eta}}) | {
            "polled_at": at(f"2025-05-{time}")
        }

    polls = {
        "12T08:00": "aabbccddeeffg",
        "13T08:59": "a",
        "13T09:00": "ggg",
        "09T08:00": "ggg",
        "10T17:00": "g",
    }
    small.land(
        "transit_polls",
        *[
            make_arrivals_poll(poll_id, *poll)
            for poll_id, poll in enumerate(polls.items())
        ],
    )
    assert query(
        "transit_busy_stations",
        "day_type",
        "station_code",
        "total_vehicles",
        "station_rank",
    ) == [
        ("Weekday", "a-a", 2, 1),
        *[("Weekday", f"a-{station}", 1, 2) for station in "bcdef"],
        ("Weekend", "a-g", 1, 1),
    ]


def test_top_locations_break_ties_by_name_and_exclude_null_dates_from_weekend_count(
    small, query
):
    incidents = [
        ("z", "2025-05-10"),
        ("z", None),
        ("z", "2025-05-12"),
        *[(location, None) for location in [*"edcba", None, None]],
    ]
    small.land_files(
        "incidents_nyc",
        [{"boro_nm": location, "cmplnt_fr_dt": day} for location, day in incidents],
    )
    expected = [
        (1, "z", 3, 1),
        *[(rank, name, 1, 0) for rank, name in enumerate("abcd", 2)],
    ]
    assert [row[1:] for row in query("incident_top_locations")] == expected


def test_county_rates_use_latest_records_and_handle_zero_population(small, query):
    small.land_files(
        "county_crime",
        "h\n0,A,2018,9,9,9,9,9\n1,A,2018,1,N/A,,x,4\n2,B,2018,1,0,0,0,0\n3,C,2018,1,,,,",
    )
    small.land_files(
        "county_people", "\ufeffh\r\nA,2018,20\r\nA,2019,1\r\nB,2018,0\r\nc,2018,5\r\n"
    )
    assert query("county_crime_rates") == [("A", 20, 5, 0.25), ("B", 0, 1, None)]


def test_employment_requires_cpi_and_unemployment_for_same_month(small, query):
    values = [
        ("EMP6", "M01", "1"),
        ("EMP6", "M01", "2"),
        ("EMP6", "M01", "."),
        ("EMP6", "M02", "3"),
    ]
    values += [
        ("CPI0", "M01", "300"),
        ("CPI0", "M02", "301"),
        ("UNR3", "M01", "4.5"),
        ("LBF4", "M02", "9"),
    ]
    series = [
        {"seriesID": series_id, "data": [{"year": "2025", "period": month, "value": n}]}
        for series_id, month, n in values
    ]
    small.land_files("labor_series", {"Results": {"series": series}})
    assert query("labor_indicators_load") == [
        ("EMP6", 2025, "M01", None, "Manufacturing Employment", 2, 300, 4.5)
    ]


def test_nearest_weather_matches_same_day_and_breaks_ties_by_earlier_hour(small, query):
    hourly = {
        "time": ["2025-05-07T23:00", "2025-05-08T02:00", "2025-05-08T04:00"],
        "temperature_2m": [1.0, 2.0, 3.0],
    }
    metadata = {"latitude": 1.0, "longitude": 2.0, "fetched_at": at("2025-05-08")}
    small.land(
        "weather_pulls", {"pull_id": 1, "feed": "weather", "hourly": hourly, **metadata}
    )
    times = ["08 00:10", "08 03:00", "08 03:01", "09 00:00"]
    small.land_files(
        "disasters",
        {
            "result": [
                {"lat": 1, "lng": 2, "date": f"2025-05-{time}:00"} for time in times
            ]
        },
    )
    assert query("disaster_nearest_weather", "position", "temperature_c") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, None),
    ]


def test_duel_win_rate_uses_rostered_players_with_complete_stats_and_rounds_half_up(
    small, query
):
    game = {
        name: {"duels_won": 1, "duels_attempted": 32}
        for name in ("a", "stranger", "home")
    }
    game["b"] = {"duels_won": 9}
    players = {name: {"teamID": "t"} for name in ("a", "b", "home")}
    small.land_files(
        "match_odds",
        *[{"data": [{"eventID": "e", "players": players, "results": {"game": game}}]}]
        * 2,
    )
    assert query("club_duel_win_rate") == [(None, None, "t", 1, 32, 3.13)]


def test_deal_value_score_uses_rounded_savings(small, query):
    small.land_files(
        "game_deals",
        [{"normalPrice": "999.995", "savings": "10.005", "ratingPercent": "50"}],
    )
    expected = [(None, Decimal("10.01"), Decimal("5.01"))]
    assert (
        query("game_catalog_load", "normal_price", "savings", "value_score") == expected
    )


def test_streaming_reach_counts_past_year_movies_with_sources(small, query):
    releases = [
        ("2024-05-16", 2, "N/A"),
        ("2024-05-15", 5, None),
        ("2025-01-01", 0, None),
    ]
    movies = [
        {
            "tmdb_id": count + 1,
            "release_date": day,
            "genre_ids": [1],
            "awards": awards,
            "sources": [{"id": 1}] * count,
        }
        for day, count, awards in releases
    ]
    small.land(MESSAGES_TABLE, make_message(1, "movies_now", "2025-05-16", movies))
    small.land_files("genres", {"genres": [{"id": 1, "name": "Drama"}]})
    assert [row[1:] for row in query("movie_genre_mix")] == [("Drama", 3, 1, None, 2)]


def test_daily_sentiment_averages_headline_scores_by_utc_date(small, query):
    articles = [
        ("Great!", "2025-05-02T01:00:00+02:00"),
        ("awful", "2025-05-01T10:00:00Z"),
        ("good", "soon"),
    ]
    small.land_files(
        "news_b",
        {
            "articles": [
                {"title": title, "publishedAt": time} for title, time in articles
            ]
        },
    )
    expected = [
        ("news_b", None, 1, 1, 0, None),
        ("news_b", date(2025, 5, 1), 2, 0, 0, round(2**0.5, 12)),
    ]
    assert query("news_daily_sentiment") == expected


def test_category_ratings_split_titles_on_commas_and_require_five_entries(small, query):
    ratings = [
        (2, "Tea, Cake"),
        (4, "Tea, Cake"),
        (None, "Tea,Tea, "),
        (None, "Tea, Cake"),
        (5, "Cake"),
    ]
    businesses = [
        {"name": "b", "rating": rating, "categories": [{"title": title}]}
        for rating, title in ratings
    ]
    small.land_files("businesses", {"businesses": businesses})
    assert query("business_category_ratings") == [("Tea", 5, 3, 1)]


def test_lowest_decile_is_interpolated_over_days_with_and_without_weather(small, query):
    totals = {f"2025-01-{day:02}": 10 * day for day in range(1, 17)}
    hours = [
        {"transit_timestamp": f"{day}T05:00:00.000", "ridership": str(total)}
        for day, total in totals.items()
    ]
    small.land("ridership_hours", *[hour | {"borough": "Manhattan"} for hour in hours])
    small.land_files("daily_weather", {"daily": {"time": list(totals)[1:]}})
    assert query("ridership_lowest_decile_days", "date", "ridership", "threshold") == [
        (date(2025, 1, 2), 20, 25)
    ]


def test_emerging_authors_join_first_new_entry_to_latest_dated_edition(small, query):
    entries = [("2025-01-01", 2, "old"), ("2025-01-08", 1, "b"), ("2025-01-08", 1, "a")]
    books = [
        {
            "author": "Ann",
            "isbn13": title,
            "title": title,
            "weeks_on_list": weeks,
            "_bestseller_date": day,
        }
        for day, weeks, title in entries
    ]
    editions = [
        {
            "_queried_isbn": f"{index:013}",
            "title": title,
            "publish_date": day,
            "authors": [{"name": "Ann"}],
        }
        for index, (title, day) in enumerate(
            [("undated", None), ("y", "2024"), ("x", "2024"), ("first", "1999")]
        )
    ]
    small.land(
        MESSAGES_TABLE,
        make_message(1, "bestsellers", "2025-01-09", [{"results": {"books": books}}]),
    )
    small.land(MESSAGES_TABLE, make_message(2, "editions", "2025-01-09", editions))
    assert query("emerging_authors") == [
        ("Ann", "a", date(2025, 1, 8), "a", "x", "2024", None, None)
    ]


def test_climate_topic_is_parsed_once_for_all_reading_types(spark, small):
    small.land(
        MESSAGES_TABLE,
        make_message(
            1, "climate", "2025-01-01", {"type": "weather", "data": {"city": "a"}}
        ),
    )
    with recorded_writes() as write_plans:
        cities_df = catalog.queries()["climate_city_view"](spark, small.root)
    assert (
        "".join([get_physical_plan(cities_df), *write_plans]).count(MESSAGES_TABLE) == 1
    )
    assert collect_rows(cities_df, "city") == [("a",)]
