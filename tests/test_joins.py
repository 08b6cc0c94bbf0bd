"""Test non-equi joins against Python nested loops, using random rows with nulls and skewed keys."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from millrace import storage
from millrace.operators import joins
from millrace.operators.substrings import (
    BROADCAST_BYTES,
    contains_join,
    match_patterns,
    build_pattern,
)
from tests.compare import get_physical_plan, collect_rows
from tests.lakes import at, make_df


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def assert_pairs(joined_df, expected):
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    assert expected and Counter(collect_rows(joined_df, "a", "b")) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_band_join(spark, draw, how):
    def generate_points():
        values = [None, 1e300, float("nan"), *[step / 20 for step in range(-12, 12)]]
        return [
            (index, draw.choice(values), draw.choice(values)) for index in range(200)
        ]

    def is_within_band(left_xy, right_xy):
        return all(
            None not in pair and abs(pair[0] - pair[1]) < 0.1
            for pair in zip(left_xy, right_xy, strict=True)
        )

    left, right = generate_points(), generate_points()
    expected = [
        (a, b)
        for a, *left_xy in left
        for b, *right_xy in right
        if is_within_band(left_xy, right_xy)
    ]
    if how == "left":
        expected += [
            (a, None) for a in set(range(len(left))) - {a for a, _ in expected}
        ]
    input_dfs = make_df(spark, "a int, x double, y double", left), make_df(
        spark, "b int, u double, v double", right
    )
    assert_pairs(
        joins.band_join(*input_dfs, [("x", "u"), ("y", "v")], 0.1, how), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_interval_join(spark, draw, keys):
    def generate_rows():
        days = [None, *[date(2025, 1, 1) + timedelta(offset) for offset in range(30)]]
        return [
            (index, draw.choice([1, 1, 2, None]), draw.choice(days))
            for index in range(80)
        ]

    left, right = generate_rows(), generate_rows()
    expected = [
        (a, b)
        for a, left_key, anchor in left
        for b, right_key, day in right
        if anchor
        and day
        and -2 <= (day - anchor).days <= 5
        and (not keys or left_key and left_key == right_key)
    ]
    input_dfs = make_df(spark, "a int, key int, anchor date", left), make_df(
        spark, "b int, key int, day date", right
    )
    assert_pairs(
        joins.interval_join(*input_dfs, keys, "anchor", "day", (-2, 5)), expected
    )


def test_either_key_join_counts_each_pair_once_with_or_without_aggregation(spark, draw):
    def generate_rows(num_keys):
        return [
            (index, *draw.choices([1, 2, 3, None], k=num_keys)) for index in range(60)
        ]

    left, right = generate_rows(4), generate_rows(3)
    expected = [
        (a, b)
        for a, left_day, home, away, left_event in left
        for b, right_day, team, right_event in right
        if left_day
        and left_day == right_day
        and (team and team in (home, away) or right_event and right_event == left_event)
    ]
    events_df = make_df(spark, "a int, day int, home int, away int, event int", left)
    scores_df = make_df(spark, "b int, day int, team int, about int", right)
    join_key_pairs = [("home", "team"), ("away", "team"), ("event", "about")]
    assert_pairs(
        joins.either_key_join(events_df, scores_df, join_key_pairs, ["day"]), expected
    )
    partial_counts_df = joins.either_key_join(
        events_df, scores_df, join_key_pairs, ["day"], [F.count("*").alias("n")]
    )
    assert dict(collect_rows(partial_counts_df.groupBy("a").sum("n"))) == Counter(
        a for a, _ in expected
    )


def test_nearest_join_breaks_ties_by_earliest_timestamp_and_keeps_unmatched_rows(
    spark, draw
):
    start = at("2025-01-01")
    left = [
        (
            index,
            draw.choice([1, 2, 3, None]),
            start + timedelta(hours=draw.randrange(200)),
        )
        for index in range(90)
    ]
    right = [
        (hour, draw.choice([1, 2]), start + timedelta(hours=hour))
        for hour in draw.sample(range(0, 150, 2), 25)
    ]

    def find_nearest_id(key, time):
        candidates = [
            row
            for row in right
            if row[1] == key and 0 <= (row[2].date() - time.date()).days <= 1
        ]
        return min(
            candidates, key=lambda row: (abs(row[2] - time), row[2]), default=[None]
        )[0]

    left_df = make_df(spark, "a int, key int, asked timestamp", [*left, (-1, 1, None)])
    right_df = make_df(spark, "b int, key int, seen timestamp", right)
    joined_df = joins.nearest_join(
        left_df, right_df, ["key"], ("asked", "seen"), (0, 1), ["a"]
    )
    assert_pairs(
        joined_df,
        [(-1, None), *[(a, find_nearest_id(key, time)) for a, key, time in left]],
    )


def test_array_contains_join_matches_duplicate_elements_once(spark):
    left_df = make_df(
        spark, "a int, keys array<int>", [(1, [5, 5, None, 6]), (2, []), (3, None)]
    )
    right_df = make_df(spark, "b int, key int", [(1, 5), (2, 5), (3, None)])
    assert_pairs(
        joins.array_contains_join(left_df, right_df, F.col("keys"), "key"),
        [(1, 1), (1, 2)],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "a int, key int", [(1, None), (2, 7)])
    right_df = make_df(spark, "b int, key int", [(3, None)])
    assert_pairs(
        joins.join_null_safe(left_df, right_df, ["key"], "left"), [(1, 3), (2, None)]
    )


def test_map_array_via_lookup_preserves_order_and_duplicates(spark):
    df = make_df(
        spark,
        "id int, codes array<int>, note string",
        [(1, [2, 9, None, 1, 2], "x"), (2, None, None)],
    )
    lookup_df = make_df(spark, "code int, name string", [(1, "one"), (2, "two")])
    mapped_df = joins.map_array_via_lookup(
        df, "codes", ["id"], lookup_df, "code", "name"
    )
    assert collect_rows(mapped_df) == [(1, ["two", "one", "two"], "x"), (2, [], None)]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_patterns_match_as_literal_substrings(spark, draw, broadcast_bytes):
    texts = [
        "".join(draw.choices("aAbéÉ%_ 🔥", k=draw.randrange(60))) for _ in range(120)
    ]
    texts += [texts[0], None, "b" * 20_000 + "needle at the very end"]

    def sample_substring(text):
        start = draw.randrange(len(text) + 1)
        return text[start : start + draw.choice([1, 2, 3, 5, 9, 30])]

    pairs = [
        (sample_substring(text), sample_substring(draw.choice([text, texts[1]])))
        for text in texts[:120]
    ]
    pairs += [("NEEDLE at", "very end"), (None, "a"), ("", "a")]
    patterns = {
        tuple(sorted(substring.lower() for substring in pair))
        for pair in pairs
        if all(pair)
    }
    expected = [
        (index, "|".join(pattern))
        for index, text in enumerate(texts)
        for pattern in patterns
        if text and all(substring in text.lower() for substring in pattern)
    ]
    patterns_df = make_df(spark, "x string, y string", pairs).select(
        build_pattern("x", "y").alias("pattern")
    )
    texts_df = make_df(spark, "a int, text string", enumerate(texts))
    matched_df = match_patterns(
        texts_df, "text", patterns_df, "pattern", broadcast_bytes
    )
    assert ("hashpartitioning" in get_physical_plan(matched_df)) == (
        broadcast_bytes == 0
    )
    assert_pairs(matched_df.withColumn("b", F.array_join("pattern", "|")), expected)


def test_contains_join_preserves_duplicates_on_both_sides(spark):
    left_df = make_df(
        spark,
        "a int, text string",
        [(1, "Oat oat bar"), (1, "Oat oat bar"), (2, "rye")],
    )
    right_df = make_df(
        spark, "b int, needle string", [(1, "OAT"), (2, "oat"), (3, ""), (4, None)]
    )
    assert_pairs(
        contains_join(left_df, right_df, "text", "needle"),
        [(1, 1), (1, 1), (1, 2), (1, 2)],
    )
    assert contains_join(left_df, right_df.limit(0), "text", "needle").count() == 0


@pytest.mark.parametrize(
    ("broadcast_bytes", "words"), [(10**6, 1), (0, 1), (0, joins.SIEVE_WORDS)]
)
def test_bloom_filter_join_has_no_false_negatives_when_sparse_or_saturated(
    spark, monkeypatch, broadcast_bytes, words
):
    monkeypatch.setattr(storage, "BROADCAST_FILE_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    joined_df = joins.bloom_filter_join(
        spark.range(-5000, 5000),
        storage.materialize(spark.range(-700, 9000, 7)),
        ["id"],
    )
    assert ("LeftSemi" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)
    assert collect_rows(joined_df) == [(key,) for key in range(-700, 5000, 7)]
