"""Tests for upserts and insert-only merges."""

from functools import reduce
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from millrace.operators.merges import find_rows_to_insert, upsert
from tests.compare import collect_rows
from tests.lakes import make_df

SCHEMA = "key int, version int, a string, b string"


@pytest.mark.parametrize(
    ("keep_oldest", "expected"),
    [
        (False, [(None, 3, None, None), (1, 2, "c", "c")]),
        (True, [(None, 1, "a", "a"), (1, 1, "d", "d")]),
    ],
)
def test_versioned_upsert_is_independent_of_batch_order(spark, keep_oldest, expected):
    batches = [
        [(None, 1, "a", "a"), (None, 3, None, None), (1, 1, "d", "d")],
        [(None, 2, "b", "b"), (1, 2, "c", "c"), (1, 2, "c", "c")],
    ]

    def upsert_batch(target_df, batch):
        return upsert(
            target_df,
            make_df(spark, SCHEMA, batch),
            ["key"],
            ["version"],
            keep_oldest=keep_oldest,
        )

    for order in permutations(batches):
        assert (
            collect_rows(
                reduce(upsert_batch, [*order, order[0]], make_df(spark, SCHEMA, []))
            )
            == expected
        )


def test_upsert_updates_and_inserts_only_specified_columns(spark):
    target_df = make_df(spark, SCHEMA, [(1, 1, "old", "old"), (2, 1, "kept", "kept")])
    source_df = make_df(spark, SCHEMA, [(1, 2, "new", "new"), (3, 2, "new", "new")])
    merged_df = upsert(
        target_df,
        source_df,
        ["key"],
        ["version"],
        update_columns=["a"],
        insert_columns=["b"],
    )
    assert collect_rows(merged_df) == [
        (1, 2, "new", "old"),
        (2, 1, "kept", "kept"),
        (3, 2, None, "new"),
    ]
    with pytest.raises(ValueError, match="no columns c"):
        upsert(target_df, source_df, ["key"], update_columns=["c"])


def test_unversioned_upsert_overwrites_matches_and_requires_unique_source_keys(spark):
    target_df = make_df(spark, SCHEMA, [(1, 9, "old", None)])
    source_df = make_df(spark, SCHEMA, [(1, 1, "new", None)])
    assert collect_rows(upsert(target_df, source_df, ["key"])) == [(1, 1, "new", None)]
    with pytest.raises(PySparkException, match="repeats the key"):
        upsert(target_df, source_df.union(source_df), ["key"]).collect()


def test_insert_only_merge_adds_earliest_row_per_new_key_and_all_new_null_key_rows(
    spark,
):
    target_df = make_df(spark, "key int, version int", [(1, 0), (None, 0)])
    source_df = make_df(
        spark, "key int, version int", [(1, 1), (2, 3), (2, 2), (None, 4), (None, 5)]
    )
    inserts_df = find_rows_to_insert(target_df, source_df, ["key"], ["version"])
    assert collect_rows(inserts_df) == [(None, 4), (None, 5), (2, 2)]
    assert (
        collect_rows(
            find_rows_to_insert(
                target_df.union(inserts_df), source_df, ["key"], ["version"]
            )
        )
        == []
    )
