"""Tests for column functions with typical and edge-case inputs."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import aggregates, dates, labels, nested, numbers, parsing, text
from millrace.functions.sentiment import NEWS_MODEL, add_inflections, word_list_score
from tests.compare import collect_rows
from tests.lakes import at, make_df


@pytest.fixture
def check(spark) -> Callable[..., None]:
    """Return a helper that asserts an expression over column ``x`` yields the expected result for each input."""

    def assert_results(
        expression: Column, cases: list[tuple] | dict, data_type: str = "string"
    ) -> None:
        pairs = list(cases.items() if isinstance(cases, dict) else cases)
        df = make_df(
            spark,
            f"id int, x {data_type}",
            [(index, value) for index, (value, _) in enumerate(pairs)],
        )
        results = [
            result
            for _, result in collect_rows(df.select("id", expression.alias("result")))
        ]
        assert list(zip([value for value, _ in pairs], results, strict=True)) == pairs

    return assert_results


def test_parse_number_accepts_only_plain_decimals(check):
    invalid_inputs = [
        "",
        ".",
        "N/A",
        "1,204",
        "20K+",
        " 5",
        "5\n",
        "1e3",
        "NaN",
        "+5",
        "5.",
        ".5",
        "٥",
        None,
    ]
    check(
        parsing.parse_number("x"),
        {"-12": -12.0, "3.50": 3.5, "007": 7.0, **dict.fromkeys(invalid_inputs)},
    )


def test_decimals_round_half_up_and_overflow_to_null(check):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "999.994": Decimal("999.99"),
        "999.995": None,
    }
    check(parsing.parse_number("x", "decimal(5,2)"), cases)


def test_parse_whole_accepts_only_64_bit_integers(check):
    check(
        parsing.parse_whole("x"),
        {"-3": -3, str(2**63 - 1): 2**63 - 1, str(2**63): None, "3.5": None, "": None},
    )


def test_parses_money_and_percent_strings(check):
    check(parsing.parse_money("x"), {"$1,234.50": 1234.5, "12": 12.0, "N/A": None})
    check(
        parsing.parse_percent("x"),
        {"250%": 250, "1,200%": 0, "%": 0, "Breakout": None, "7": None},
    )
    check(
        parsing.parse_first_amount("x"),
        {"$80k - $95k": 80000.0, "from $60,000": 60000.0, "Competitive": None},
    )


def test_parses_and_formats_money_ranges(check):
    parse_cases = {
        "$40000 - $55000": [40000.0, 55000.0],
        "$80k - $95k": [80.0, None],
        " - $5": [None, 5.0],
    }
    check(F.array(*parsing.parse_money_range("x")), parse_cases)
    format_cases = [
        ([1, 2], "$1 - $2"),
        ([1, None], "$1 - "),
        ([None, 2], " - $2"),
        ([None, None], None),
    ]
    check(
        text.format_money_range(F.col("x")[0], F.col("x")[1]),
        format_cases,
        "array<bigint>",
    )


def test_invalid_or_malformed_dates_are_null(check):
    leap_day = date(2024, 2, 29)
    check(
        parsing.parse_date("x"),
        {"2024-02-29": leap_day, "2023-02-29": None, "2024-2-9": None, "2024": None},
    )
    check(
        parsing.parse_compact_date("x"),
        {"20240229": leap_day, "20240230": None, "202402": None, None: None},
    )
    cases = [
        ([2024, 2, 29], leap_day),
        ([2023, 2, 29], None),
        ([2**40, 1, 1], None),
        ([2024, None, 1], None),
    ]
    check(
        parsing.date_from_parts(*[F.col("x")[index] for index in range(3)]),
        cases,
        "array<bigint>",
    )


def test_timestamp_parsing_applies_utc_offset(check):
    noon = at("2025-05-04T12:00")
    valid_inputs = [
        "2025-05-04T12:00:00Z",
        "2025-05-04 12:00:00.0000000",
        "2025-05-04T08:00-04:00",
        "2025-05-04T12:00",
    ]
    invalid_inputs = [
        "2025-05-04T24:00:00",
        "2025-05",
        "2 days ago",
        "now",
        "2025-05-04T12:00:00 PST",
        "",
    ]
    check(
        parsing.parse_instant("x"),
        {**dict.fromkeys(valid_inputs, noon), **dict.fromkeys(invalid_inputs)},
    )
    timestamp_expr = parsing.parse_date_and_time(F.lit("2025-05-04"), "x")
    check(
        timestamp_expr,
        {
            "12:00:00": noon,
            "12:00": noon,
            "12": None,
            "TBD": None,
            "12:00:00+02:00": None,
            None: None,
        },
    )
    check(
        parsing.parse_clock_time("x"),
        {"23:59:59": "23:59:59", "24:00:00": None, "1:00:00": None},
    )


def test_epochs_out_of_range_are_null(check):
    check(
        parsing.timestamp_from_epoch(F.col("x"), 1000),
        {1500.0: at("1970-01-01T00:00:01.5"), 1e30: None},
        "double",
    )


def test_durations_ignore_days_and_months(check):
    cases = {
        "PT1H2M3S": 3723,
        "PT45S": 45,
        "P1DT3M": 180,
        "P2M": 0,
        "PT1.5S": 1,
        "": None,
        None: None,
    }
    check(parsing.parse_duration("x"), cases)


def test_division_by_zero_is_null(check):
    check(numbers.percent_change("x", F.lit(3)), {2: 50.0, 0: None, None: None}, "int")
    check(numbers.first_nonzero("x", F.lit(9)), {5: 5, 0: 9, None: 9}, "int")
    check(numbers.row_sum("x", F.lit(1), "x"), {2: 5, None: 1}, "int")


def test_bucket_supports_inclusive_and_exclusive_bounds(check):
    bounds = {20: "mid", 10: "low"}
    check(
        labels.bucket("x", bounds, "high"),
        {10: "low", 11: "mid", 21: "high", None: None},
        "int",
    )
    check(
        labels.bucket("x", bounds, "high", inclusive=False, if_null="?"),
        {10: "mid", 20: "high", None: "?"},
        "int",
    )


def test_maps_codes_keywords_and_flags_to_labels(check):
    check(
        labels.map_code_to_label("x", {"1": "one"}, "other"),
        {"1": "one", "2": "other", None: "other"},
    )
    keywords = {"first": ("cry", "tears"), "second": ("night",)}
    check(
        labels.classify_by_keywords("x", keywords, "none"),
        {"NIGHT of CRYstal": "first", "tonight": "second", None: "none"},
    )
    flags = {"A": F.col("x") > 0, "B": F.col("x") > 1}
    check(labels.format_flags(flags), {2: "A;B;", 1: "A;", None: ""}, "int")
    check(labels.format_flags(flags, trailing=False), {2: "A;B", 0: ""}, "int")
    check(labels.indicator(F.col("x") > 1), {2: 1, 1: 0, None: 0}, "int")


def test_normalize_text_removes_urls_and_symbols(check):
    cases = {
        "\tCafé (http://a.example/x) WINS  3-1!\n": "caf  wins  31",
        "http HTTP://b": "http httpb",
        None: "",
    }
    check(text.normalize_text("x"), cases)


def test_phrase_normalization_splitting_and_line_extraction(check):
    check(
        text.normalize_short_phrase("x", 2),
        {" Nut\tBar ": "nut\tbar", "a b c": None, " ": None},
    )
    check(text.split_trimmed("x", "|"), {" a | b||a": ["a", "b", "a"], "": []})
    lyrics = {
        " [Verse] \r\nRead More\r\n one \r\n\n[two\nthree": "one\n[two",
        "[x]": None,
        None: None,
    }
    check(text.leading_lines("x", 2, ["read more"]), lyrics)


def test_prefixed_id_is_derived_from_content_when_natural_key_is_missing(spark):
    df = make_df(
        spark,
        "natural string, content string",
        [("7", "a"), ("", "a"), (None, "a"), (None, "b")],
    )
    ids = [
        row[0]
        for row in df.select(
            text.prefixed_id(F.lit("x_"), "natural", "content")
        ).collect()
    ]
    assert ids[0] == "x_7" and ids[1] == ids[2] != ids[3] and ids[3].startswith("x_")


def test_calendar_labels_and_periods(check):
    check(
        dates.day_type("x"),
        {date(2025, 5, 16): "Weekday", date(2025, 5, 18): "Weekend", None: None},
        "date",
    )
    periods = {
        "05:59": "Off-Peak",
        "09:59": "Morning Peak",
        "16:00": "Evening Peak",
        "20:00": "Off-Peak",
    }
    check(
        dates.peak_period("x"),
        {at(f"2025-05-16T{time}"): name for time, name in periods.items()},
        "timestamp",
    )
    waits = {"12:00:00": None, "12:00:59": 0, "12:01:00": 1, "11:00:00": None}
    wait_minutes = dates.minutes_until(F.lit(at("2025-05-16T12:00")), "x")
    check(
        wait_minutes,
        {at(f"2025-05-16T{time}"): wait for time, wait in waits.items()},
        "timestamp",
    )
    boundary_cases = {
        "05-08T23:59:59": False,
        "05-09T00:00": True,
        "05-16T23:59:59": True,
        "05-17T00:00": False,
    }
    is_recent = dates.in_last_days("x", 7, date(2025, 5, 16))
    check(
        is_recent,
        {at(f"2025-{time}"): expected for time, expected in boundary_cases.items()},
        "timestamp",
    )


def test_get_value_by_name_returns_last_or_first_match_for_duplicates(check):
    pairs = [
        {"name": "a", "value": 1},
        {"name": "b", "value": 2},
        {"name": "a", "value": None},
    ]
    data_type = "array<struct<name: string, value: int>>"
    check(
        nested.get_value_by_name("x", "a"),
        [(pairs, None), (pairs[:2], 1), ([], None), (None, None)],
        data_type,
    )
    check(nested.get_value_by_name("x", "a", last=False), [(pairs, 1)], data_type)


def test_array_and_struct_helpers(check):
    cases = [
        (["GOALS", None, "cats", "GOALS"], ["GOALS", "GOALS"]),
        (["cats"], None),
        (None, None),
    ]
    check(
        nested.null_if_no_items(nested.filter_by_keywords("x", ["goal"])),
        cases,
        "array<string>",
    )
    check(
        nested.geo_point("x", F.col("x") + 1),
        [(1.0, {"lon": 1.0, "lat": 2.0}), (None, None)],
        "double",
    )


def test_aggregates_skip_nulls(spark):
    df = make_df(
        spark,
        "value int, weight int, day int",
        [(9, 1, 3), (9, 3, 2), (1, 4, 1), (None, 100, 0)],
    )
    result_df = df.agg(
        aggregates.weighted_mean("value", "weight"),
        aggregates.time_of_peak("value", "day"),
    )
    assert tuple(result_df.first()) == (5.0, 2)


def test_word_list_score_counts_each_word_once_as_a_substring(check):
    check(
        word_list_score("x"),
        {"GOOD good great, whatever": 1 / 3, "bad": -1.0, "so so": 0.0, None: 0.0},
    )
    positive_words = [f"word{index}!" for index in range(400)]
    check(word_list_score("x", positive_words, []), {"a WORD399! b": 1.0, "good": 0.0})


def test_polarity_model_handles_negation_and_intensifiers(check):
    cases = {
        "A good day": 0.5,
        "very good": 0.65,
        "isn't good": -0.25,
        "not very good": -0.325,
        "not that it was good": 0.5,
        "really awful": -1.0,
        "excellent, but poor": 0.25,
        "whatever": 0.0,
        "": 0.0,
        None: 0.0,
    }
    check(F.round(NEWS_MODEL.score("x"), 9), cases)


def test_regular_words_are_inflected():
    assert (
        add_inflections("rally crash").split()
        == "rally rallies rallied rallying crash crashes crashed crashing".split()
    )
    assert (
        add_inflections("agree hope").split()
        == "agree agrees agreed agreeing hope hopes hoped hoping".split()
    )
