"""Test ranking, sequence and series operators against single-task window functions and plain Python."""

import random
from datetime import timedelta
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators import ranking, sequences, series, summaries
from millrace.storage import materialize
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.lakes import at, make_df

ORDER = ["time", "label", "id"]


@pytest.fixture(scope="module")
def readings(spark) -> DataFrame:
    """Return rows with timestamps microseconds apart, one hot key, rare keys, and nulls in every column except id."""
    rng = random.Random(3)
    times = [
        None,
        *[at("2025-01-01") + timedelta(microseconds=step) for step in range(300)],
    ]
    keys = [*rng.choices(["hot", "hot", "é", "z", None], k=3000), "one", "two", "two"]
    rows = [
        (
            index,
            key,
            rng.choice(times),
            rng.choice(['"', "", "🔥", None]),
            rng.choice([None, rng.random()]),
        )
        for index, key in enumerate(keys)
    ]
    return materialize(
        make_df(
            spark,
            "id int, key string, time timestamp, label string, value double",
            rows,
        )
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_with_lag_matches_window_function(readings, by):
    expected_df = readings.withColumn(
        "before", F.lag("value").over(Window.partitionBy(*by).orderBy(*ORDER))
    )
    result_df = sequences.with_lag(readings, "value", "before", ORDER, by)
    assert get_physical_plan(result_df).count(
        "Exchange"
    ) == 1 and "hashpartitioning(_range" in get_physical_plan(result_df)
    assert_same_rows(result_df, expected_df)


def test_with_row_number_matches_window_function(readings):
    row_number = (F.row_number().over(Window.orderBy(*ORDER)) - 1).cast("bigint")
    assert_same_rows(
        sequences.with_row_number(readings, "n", ORDER),
        readings.withColumn("n", row_number),
    )


def test_with_rank_matches_window_function_with_many_ties(readings):
    rank = F.rank().over(Window.partitionBy("key").orderBy("time")).cast("bigint")
    assert_same_rows(
        sequences.with_rank(readings, "rank", ["time"], ["key"]),
        readings.withColumn("rank", rank),
    )


def test_with_ntile_matches_window_function(readings):
    ntile = F.ntile(4).over(Window.partitionBy("key").orderBy(*ORDER)).cast("bigint")
    assert_same_rows(
        sequences.with_ntile(readings, "tile", 4, ORDER, ["key"]),
        readings.withColumn("tile", ntile),
    )


def test_sequence_operators_handle_empty_input(readings):
    empty_df = readings.filter("id < 0")
    assert sequences.with_lag(empty_df, "value", "before", ORDER).count() == 0
    assert sequences.with_row_number(empty_df, "n", ORDER).count() == 0


def test_assign_round_robin_cycles_through_assignees(spark):
    df = spark.range(5)
    assignees_df = make_df(spark, "hand string", [("b",), ("a",)])
    assigned_df = sequences.assign_round_robin(df, "id", assignees_df, ["hand"])
    assert collect_rows(assigned_df) == list(enumerate("ababa"))
    assert collect_rows(
        sequences.assign_round_robin(df.limit(1), "id", assignees_df.limit(0), ["hand"])
    ) == [(0, None)]


def test_newest_per_key_applies_partial_limit_before_shuffle(readings):
    plan = get_physical_plan(ranking.newest_per_key(readings, ["key"], ORDER))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_top_per_group_keeps_ties_with_equal_rank(spark):
    df = make_df(
        spark,
        "key int, score int",
        [(None, 9), (None, 5), (None, 5), (None, 1), (1, None)],
    )
    top_df = ranking.top_per_group(
        df, ["key"], [F.desc("score")], 2, place="place", with_ties=True
    )
    assert collect_rows(top_df) == [
        (None, 5, 2),
        (None, 5, 2),
        (None, 9, 1),
        (1, None, 1),
    ]


def test_top_n_combinations_matches_sorted_cartesian_product(spark):
    rng = random.Random(5)
    counts = [
        [(f"n{index:02}", rng.choice([1, 2, 3, 6])) for index in range(25)]
        for _ in "abc"
    ]
    expected = sorted(
        (-x * y * z, a, b, c) for (a, x), (b, y), (c, z) in product(*counts)
    )[:10]
    inputs = [
        (
            make_df(spark, f"{name} string, {name}_n int", rows),
            [F.desc(f"{name}_n"), name],
        )
        for name, rows in zip("abc", counts, strict=True)
    ]
    result_df = ranking.top_n_combinations(
        inputs, [F.expr("a_n * b_n * c_n").desc(), *"abc"], 10
    )
    assert "Join" not in get_physical_plan(result_df)
    assert [(row.a, row.b, row.c) for row in result_df.collect()] == [
        combination[1:] for combination in expected
    ]


def test_pct_change_skips_nulls_and_deltas_start_at_zero(spark):
    df = make_df(
        spark,
        "key int, year int, total int",
        [(1, 1, 8), (1, 2, None), (1, 5, 10), (2, 6, 0), (2, 7, 3)],
    )
    growth_df = series.with_pct_change(df, ["key"], "year", "total", "growth")
    assert [growth for _, growth in collect_rows(growth_df, "year", "growth")] == [
        None,
        None,
        25.0,
        None,
        None,
    ]
    deltas_df = series.with_deltas(df.dropna(), ["key"], "year", {"change": "total"})
    assert collect_rows(deltas_df, "year", "change") == [(1, 0), (5, 2), (6, 0), (7, 3)]


def test_compare_cohorts_matches_full_sort(readings):
    cohorts_df = summaries.compare_cohorts(
        readings, ["key"], ORDER, 3, ["id"], F.count("*").alias("size")
    )
    sorted_rows = readings.orderBy(*ORDER).collect()
    for key, size, top_avg, rest_avg in collect_rows(cohorts_df):
        ids = [row.id for row in sorted_rows if row.key == key]
        assert (size, top_avg, rest_avg) == pytest.approx(
            (len(ids), mean(ids[:3]), mean(ids[3:]) if ids[3:] else None)
        )


def test_aggregates_are_added_without_window_or_cross_join(readings):
    result_df = summaries.with_global_aggregates(
        summaries.with_group_aggregates(readings, ["key"], own=F.max("id")),
        top=F.max("id"),
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Window", "NestedLoop", "Cartesian")
    )
    windows = {"own": Window.partitionBy("key"), "top": Window.partitionBy()}
    assert_same_rows(
        result_df,
        readings.withColumns(
            {name: F.max("id").over(window) for name, window in windows.items()}
        ),
    )
