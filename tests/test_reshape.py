"""Tests for the reshaping and validation operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.parsing import parse_whole
from millrace.operators import reshape
from millrace.operators.summaries import pivot_sums
from millrace.operators.validation import readable, required, valid_json, validate
from tests.compare import get_physical_plan, collect_rows
from tests.lakes import make_df


def test_compute_once_prevents_inlining_into_filters(spark):
    df = spark.range(3).withColumn("digest", F.md5(F.col("id").cast("string")))
    assert get_physical_plan(df.filter("digest > 'a'")).count("md5") == 2
    assert (
        get_physical_plan(
            reshape.compute_once(df, "digest").filter("digest > 'a'")
        ).count("md5")
        == 1
    )
    assert get_physical_plan(reshape.drop_nulls(df, "digest", "id")).count("md5") == 1


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    df = make_df(spark, "n string, extra int", [("1", 0), ("x", 0)])
    assert collect_rows(
        reshape.conform_to_schema(df, StructType.fromDDL("absent date, n int"))
    ) == [(None, None), (None, 1)]


def test_flatten_structs_rejects_column_name_collisions(spark):
    df = make_df(
        spark, "id int, a struct<Age: int>, b struct<ID: int>", [(1, {"Age": 2}, None)]
    )
    assert reshape.flatten_structs(df, "a").columns == ["id", "age", "b"]
    with pytest.raises(ValueError, match="repeat the columns id"):
        reshape.flatten_structs(df, "b")


def test_zip_lists_uses_length_of_first_array(spark):
    rows = [(1, ["a", None], [7]), (2, ["b"], [8, 9]), (3, ["c"], None), (4, None, [1])]
    df = make_df(spark, "id int, t array<string>, v array<int>", rows)
    zipped_df = reshape.zip_lists(df, ["id"], {"t": "t", "v": "v"})
    assert collect_rows(zipped_df) == [
        (1, 0, "a", 7),
        (1, 1, None, None),
        (2, 0, "b", 8),
        (3, 0, "c", None),
    ]


def test_unpivot_arrays_labels_rows_by_source_array(spark):
    df = make_df(
        spark,
        "id int, a array<struct<v: int>>, b array<struct<v: int>>",
        [(1, [{"v": 5}], None)],
    )
    unpivoted_df = reshape.unpivot_arrays(
        df, ["id"], "list", {"top": F.col("a"), "rising": F.col("b")}
    )
    assert collect_rows(unpivoted_df) == [(1, "top", 5)]


def test_map_keys_become_columns_with_stable_unique_names(spark):
    def expand_map(entries):
        df = make_df(
            spark, "id int, extra map<string, string>", [(0, list(entries.items()))]
        )
        return (
            reshape.map_keys_to_columns(df, "extra", reserved=["batch"])
            .first()
            .asDict()
        )

    keys = [
        "ID",
        "batch",
        "bad key",
        "bad-key",
        "bad_key",
        "a.`b",
        "",
        "é",
        "isNew",
        "k" * 100,
    ]
    columns = expand_map(
        {key: f"<{key}>" for key in [*keys, *(f"field{index}" for index in range(150))]}
    )
    assert len(set(map(str, columns.values()))) == 2 + len(keys) + 150
    assert (columns["id"], columns["isnew"], columns["extra"]) == (0, "<isNew>", {})
    assert all(
        columns[name] == value
        for name, value in expand_map({"bad-key": "<bad-key>"}).items()
    )
    assert expand_map({"A": "1", "a": "2"}) == {"id": 0, "a": "1", "extra": {"a": "2"}}


def test_pivot_sums_returns_category_sums_and_total(spark):
    df = make_df(
        spark,
        "state int, fuel string, tons int",
        [(1, "coal", 2), (1, None, 3), (2, "coal", None)],
    )
    pivoted_df = pivot_sums(
        df, ["state"], F.col("fuel"), "tons", {"coal_tons": "coal"}, "total"
    )
    assert collect_rows(pivoted_df) == [(1, 2, 5), (2, 0, None)]


def test_validate_splits_records_and_reports_first_failed_rule(spark):
    rows = [
        (1, "a", "0", "{}"),
        (2, "", None, "{"),
        (3, "a", "x", "{"),
        (4, "a", "1", "{"),
        (5, "a", "1", None),
    ]
    valid_df, rejected_df = validate(
        make_df(spark, "id int, name string, n string, extra string", rows),
        required("name", "n"),
        readable("count", parse_whole, "n"),
        valid_json("extra"),
    )
    assert collect_rows(valid_df) == [rows[0], rows[4]]
    reasons = [
        (2, "Missing required fields: name, n"),
        (3, "Unreadable count: n"),
        (4, "Invalid JSON: extra"),
    ]
    assert collect_rows(rejected_df, "id", "reason") == reasons
