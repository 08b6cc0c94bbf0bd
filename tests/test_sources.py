"""Tests for the document, message and file readers. All malformed input here is synthetic."""

import base64
import csv
import io
import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.sources.csv_documents import CsvFeed, parse_header_names, read_csv_records
from millrace.sources.documents import (
    Feed,
    compute_ingestion_counts,
    is_json,
    read_fields_only,
    read_records,
)
from millrace.sources.fields import (
    each,
    flag,
    identifier,
    map_of,
    number,
    text,
    unmapped_json,
    whole,
)
from millrace.sources.files import (
    read_csv,
    read_json_rows,
    read_whole_files,
    with_path_parts,
)
from millrace.sources.messages import decode_messages
from tests.compare import get_physical_plan, collect_rows
from tests.lakes import to_json_text, encode_payload, make_df

ITEMS = Feed(
    "items",
    "page.items",
    {"id": whole("id"), "name": text("name")},
    header={"shop": text("shop")},
)


def documents(spark, *bodies, feed="items"):
    rows = [(index, feed, to_json_text(body)) for index, body in enumerate(bodies)]
    return make_df(spark, "file_id int, feed string, body string", rows)


def test_is_json_requires_exactly_one_complete_value(spark):
    valid = ['{"a": 1}', " [1] \n", "null", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "[1]]",
        "1, 2",
        "{'a': 1}",
        "[NaN]",
        "<html></html>",
    ]
    result_df = documents(spark, *valid, *invalid).select(
        "file_id", is_json("body").alias("valid")
    )
    assert [is_valid for _, is_valid in collect_rows(result_df)] == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_type_mismatch_does_not_affect_other_fields_or_records(spark):
    items = [
        {"id": 1, "name": 5},
        7,
        None,
        {"id": [2], "name": "b"},
        {"id": "3", "ID": 9},
    ]
    records_df = read_records(
        documents(spark, {"shop": "s", "page": {"items": items}}), ITEMS
    )
    expected = [(0, "s", 1, None), (3, "s", None, "b"), (4, "s", 3, None)]
    assert collect_rows(records_df, "record_index", "shop", "id", "name") == expected


def test_malformed_and_wrong_schema_documents_are_counted_but_yield_no_records(spark):
    valid = {"page": {"items": [{"id": 1}, "stray"]}}
    files_df = documents(
        spark,
        valid,
        json.dumps(valid)[:-1],
        json.dumps(valid) + "}",
        None,
        {"error": 1},
        [valid],
    )
    assert collect_rows(read_records(files_df, ITEMS), "id") == [(1,)]
    counts_df = compute_ingestion_counts(
        read_records(files_df, ITEMS, keep_empty=True), "feed"
    )
    assert collect_rows(counts_df) == [("items", 6, 3, 2, 2, 1)]


def test_field_type_coercion(spark):
    values = '[1, 1.5, 1e-7, "2", "1e3", true, "true", {"a": 1}, null]'
    field_types = {
        "number": number(),
        "whole": whole(),
        "flag": flag(),
        "identifier": identifier(),
    }
    feed = Feed(
        "items",
        None,
        {name: each("values", field) for name, field in field_types.items()},
    )
    assert read_fields_only(
        documents(spark, f'{{"values": {values}}}'), feed
    ).first().asDict() == {
        "number": [1.0, 1.5, 1e-7, 2.0, None, None, None, None, None],
        "whole": [1, None, None, 2, None, None, None, None, None],
        "flag": [None, None, None, None, None, True, None, None, None],
        "identifier": ["1", "1.5", None, "2", "1e3", None, "true", None, None],
    }


def test_parses_dynamic_keys_as_map_and_preserves_unmapped_fields(spark):
    fields = {
        "totals": map_of("by", whole("n"), skip=["all"]),
        "rest": unmapped_json("by info", info="title"),
    }
    document = {
        "by": {"a.b": {"n": 1}, "": 2, "all": {"n": 3}},
        "tag": None,
        "info": {"title": "t", "pages": [1]},
    }
    first, second = read_fields_only(
        documents(spark, document, {"info": 1}), Feed("items", None, fields)
    ).collect()
    assert first.totals == {"a.b": 1, "": None}
    assert json.loads(first.rest) == {"tag": None, "info_pages": [1]}
    assert tuple(second) == (None, None)


def test_multiple_feeds_share_one_schema_scan_and_parse(small):
    small.land_files("items", {"page": {"items": [{"id": 1, "name": "a"}]}})
    small.land_files("other", [{"key": 2, "name": "ignored"}])
    small.land_files("unwanted", [{"key": 3}])
    records_df = read_records(
        small.lake.table("lake_files"), ITEMS, Feed("other", "", {"id": whole("key")})
    )
    plan = get_physical_plan(
        records_df.filter(F.col("shop").isNull() & (F.col("id") > 0))
    )
    assert plan.count("FileScan") == plan.count("parseJson") == 1
    assert "PushedFilters: [In(feed, [items,other])]" in plan
    assert collect_rows(records_df, "id", "name") == [(1, "a"), (2, None)]


def test_read_records_pushes_down_feed_filter_and_avoids_shuffle(small):
    small.land_files("items", {"page": {"items": [{"id": 1}]}})
    small.land_files("other", random.Random(0).randbytes(5_000_000).hex())
    records_df = read_records(small.lake.table("lake_files"), ITEMS)
    assert "Exchange" not in get_physical_plan(
        records_df
    ) and "EqualTo(feed,items)" in get_physical_plan(records_df)
    assert collect_rows(records_df, "id") == [(1,)]
    assert (
        "Repartition"
        not in small.lake.stream("lake_files")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_decode_messages_reports_first_rejection_reason(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        ("%%%%", "bad_encoding"),
        ("e30", "bad_encoding"),
        ("e3 0=   ", "bad_encoding"),
        ("e30=e30=", "bad_encoding"),
        ("====", "bad_encoding"),
        (base64.b64encode(b"\xff\xfe").decode(), "bad_encoding"),
        (encode_payload("{} {}"), "bad_json"),
        (encode_payload("5"), None),
        (
            encode_payload(
                json.dumps({"long": "é???>>>" * 50_000}, ensure_ascii=False)
            ),
            None,
        ),
    ]
    messages_df = make_df(
        spark,
        "id int, payload string",
        [(index, case[0]) for index, case in enumerate(cases)],
    )
    assert [
        reason
        for _, reason in collect_rows(decode_messages(messages_df), "id", "reason")
    ] == [r for _, r in cases]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_csv_written_by_standard_library(spark, line_end):
    rows = [
        ["0", "a, b", "1"],
        ["1", 'say "hi"', "N/A"],
        [],
        ["2", "two\nlines", ""],
        ["3"],
        ["4", " x ", "5", "6"],
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["", "Name, full", "N"], *rows]
    )
    files_df = documents(spark, "\ufeff" + buffer.getvalue(), "", None, "only,a,header")
    records_df = read_csv_records(
        files_df, CsvFeed("items", ("", "name", "n"), id_column="name")
    )
    expected = [
        (0, "a, b", "1"),
        (1, 'say "hi"', None),
        (2, "two\nlines", None),
        (3, None, None),
        (4, " x ", "5"),
    ]
    assert collect_rows(records_df, "record_index", "name", "n") == expected
    headers = collect_rows(
        files_df.select("file_id", parse_header_names("body").alias("names"))
    )
    assert [names for _, names in headers] == [
        ["Name, full", "N"],
        [],
        [],
        ["only", "a", "header"],
    ]


def test_read_json_rows_returns_rows_and_skipped_files(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps({"results": [{"id": "1", "tags": ["a"]}, None]}, indent=2)
    )
    (tmp_path / "cut.json").write_text('{"results": [{"id": 2}')
    (tmp_path / "binary.json").write_bytes(b"\xff")
    records_df, skipped_df = read_json_rows(
        spark, str(tmp_path), "id bigint, tags array<string>", "results"
    )
    assert collect_rows(records_df) == [(1, ["a"])]
    assert [Path(path).name for (path,) in collect_rows(skipped_df)] == [
        "binary.json",
        "cut.json",
    ]
    files_df = with_path_parts(
        read_whole_files(spark, str(tmp_path)), {"stem": r"/(\w{4})\.json"}
    )
    assert collect_rows(files_df, "stem") == [(None,), (None,), ("good",)]


def test_read_csv_maps_columns_by_position_across_shards(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffdate,riders\r\n2025-01-01,1\r\n".encode())
    (tmp_path / "b.csv").write_text("Day,Total\n2025-01-02,N/A\n2025-01-03,x\n")
    df = read_csv(spark, str(tmp_path), "date date, riders bigint")
    assert collect_rows(df) == [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 2), None),
        (date(2025, 1, 3), None),
    ]
