"""Tests for export round trips, idempotent table writes and failure recovery."""

import json
import random
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.operators.merges import upsert
from millrace.sinks.files import write_csv
from millrace.sinks.tables import Table
from millrace.storage import materialize, get_checkpoint_dir
from tests.compare import collect_rows
from tests.lakes import at, make_df

# Synthetic strings that exercise quoting, escaping and null handling in CSV and JSON writers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " x ",
    '"',
    '""',
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#x",
    "N/A",
    "null",
]

KEYED_SCHEMA = "day int, id int, version int"
upsert_latest = partial(upsert, keys=["day", "id"], order=["version"])


@pytest.mark.parametrize("export", ["export_csv", "export_inferred_csv", "export_json"])
def test_export_round_trips_strings(spark, warehouse, export):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab ,\"'\n\r\t\\é🔥\ufeff\0", k=rng.randrange(8)))
        for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "long " * 100_000]
    df = make_df(
        spark,
        "a string, b string",
        [*zip(texts, reversed(texts), strict=True), (None, None), ("a", "b")],
    )
    assert collect_rows(getattr(warehouse, export)("texts", df)) == collect_rows(df)


@pytest.mark.parametrize("export", ["export_csv", "export_json"])
def test_export_round_trips_data_types(spark, warehouse, export):
    schema = "n bigint, x double, m decimal(5,2), b boolean, d date, t timestamp, l array<struct<k: string, v: int>>"
    rows = [
        (
            2**63 - 1,
            1 / 3,
            Decimal("1.50"),
            True,
            date(1, 1, 1),
            at("2025-05-16T01:02:03.000004"),
            [{"k": None}, None],
        ),
        (0, 1e22, Decimal("0.00"), False, date(2025, 5, 16), at("1500-01-01"), []),
        {},
    ]
    df = make_df(spark, schema, rows)
    assert collect_rows(getattr(warehouse, export)("types", df)) == collect_rows(df)


def test_inferred_csv_export_preserves_values_and_types(spark, warehouse):
    df = make_df(
        spark,
        "zip string, amount double, seen timestamp",
        [("007", 1e22, None), ("010", 2.0, None)],
    )
    loaded_df = warehouse.export_inferred_csv("rows", df)
    assert loaded_df.dtypes == df.dtypes and collect_rows(loaded_df) == collect_rows(df)
    assert warehouse.export_inferred_csv("rows", df.limit(0)).count() == 0


def test_write_csv_supports_single_file_and_quote_all(spark, tmp_path):
    write_csv(
        spark.range(3, numPartitions=3),
        str(tmp_path / "out"),
        single_file=True,
        quote_all=True,
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == '"id"\n"0"\n"1"\n"2"\n'


def test_rejects_with_different_schemas_share_one_output(spark, warehouse):
    first_df = make_df(spark, "a int, reason string", [(1, "r")])
    second_df = make_df(spark, "reason string, a string", [("s", "x")])
    warehouse.report_rejects("things", first_df, second_df)
    rejects = [
        json.loads(line)
        for (line,) in collect_rows(
            spark.read.text(warehouse.path("rejects", "things"))
        )
    ]
    assert rejects == [
        {"reason": "r", "record": {"a": 1}},
        {"reason": "s", "record": {"a": "x"}},
    ]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("days", partition_by="day")
    assert table.read(KEYED_SCHEMA).count() == 0
    table.replace(make_df(spark, KEYED_SCHEMA, [(1, 1, 0), (2, 2, 0), (None, 3, 0)]))
    table.replace_partitions(make_df(spark, KEYED_SCHEMA, [(2, 9, 0)]))
    assert collect_rows(table.read(KEYED_SCHEMA), "day", "id") == [
        (None, 3),
        (1, 1),
        (2, 9),
    ]
    table.replace(make_df(spark, KEYED_SCHEMA, [(5, 5, 0)]))
    assert collect_rows(table.read(KEYED_SCHEMA), "day", "id") == [(5, 5)]


def test_each_partition_is_one_file_sorted_by_cluster_key(spark, warehouse):
    df = spark.range(200, numPartitions=4).select(
        (F.col("id") % 2).alias("day"), F.hash("id").alias("key")
    )
    table = warehouse.table("clustered", partition_by="day", cluster_by=["key"])
    table.replace(df)
    keys_by_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in Path(table.path).glob("day=*/*.parquet")
    ]
    assert len(keys_by_file) == 2 and all(keys == sorted(keys) for keys in keys_by_file)


def test_append_batch_is_idempotent_and_supports_schema_evolution(spark, warehouse):
    table = warehouse.table("growing")
    table.append_batch(make_df(spark, "a int", [(1,)]), 0)
    for _ in range(2):
        table.append_batch(make_df(spark, "a int, b string", [(2, "new")]), 1)
    assert collect_rows(table.read_evolved(), "a", "b") == [(1, None), (2, "new")]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("merged", partition_by="day")
    table.merge_batch(
        make_df(
            spark, KEYED_SCHEMA, [(1, 1, 0), (2, 1, 0), (None, 1, 0), (None, 2, 0)]
        ),
        0,
        upsert_latest,
    )
    unaffected_files = set(Path(table.path, "day=1").iterdir())
    table.merge_batch(
        make_df(spark, KEYED_SCHEMA, [(2, 1, 1), (None, 1, 1), (3, 1, 1)]),
        1,
        upsert_latest,
    )
    assert collect_rows(table.read(KEYED_SCHEMA)) == [
        (None, 1, 1),
        (None, 2, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 1),
    ]
    assert set(Path(table.path, "day=1").iterdir()) == unaffected_files
    assert not any(Path(f"{table.path}.staging").iterdir())


@pytest.mark.parametrize("partition_by", ["day", None])
def test_replay_completes_merge_that_failed_during_overwrite(
    spark, warehouse, monkeypatch, partition_by
):
    table = warehouse.table("merged", partition_by)
    table.merge_batch(
        make_df(spark, KEYED_SCHEMA, [(1, 1, 0), (1, 2, 0)]), 0, upsert_latest
    )
    updates_df = make_df(spark, KEYED_SCHEMA, [(1, 1, 1)])

    def truncate_and_fail(self, df):
        self.replace(df.limit(0))
        raise OSError("stopped between removing the old files and adding the new")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", truncate_and_fail)
        table.merge_batch(updates_df, 1, upsert_latest)
    table.merge_batch(updates_df, 1, upsert_latest)
    assert collect_rows(table.read(KEYED_SCHEMA)) == [(1, 1, 1), (1, 2, 0)]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
