"""Helpers for comparing results, ignoring row order and tolerating only floating-point error."""

import csv
import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from millrace.sources.lake import SCHEMAS
from millrace.statements import statement

# JSON string columns, compared ignoring key order and whitespace.
JSON_COLUMNS = {"additional_metadata"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_statement(name: str, lake_dir: str | Path) -> pa.Table:
    """Run a named SQL statement against a data lake in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(lake_dir) / f"{table}.parquet"
            files = [
                str(file)
                for file in (path.glob("*.parquet") if path.is_dir() else [path])
                if file.exists()
            ]
            if files:
                connection.read_parquet(files).create_view(table)
        return pa.table(connection.sql(statement(name)))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both results have the same columns and rows, including duplicates, ignoring row order."""
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected_table.column_names
    actual_rows = _normalize_rows(actual.toArrow())
    expected_rows = _normalize_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{len(actual_rows)} rows against {len(expected_rows)}, first apart at\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the context, since the final result's plan omits them."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield plans


def assert_scalable(df_or_plan: DataFrame | str) -> None:
    """Assert that the plan has no nested loop joins, Cartesian products, Python UDFs or single-partition windows."""
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas", plan)
    assert not re.search(r"Window \[.*\n.*Sort \[.*\n.*Exchange SinglePartition", plan)


def load_json_lines(directory: str) -> list[dict]:
    """Load records from all JSON Lines files under a directory without using Spark."""
    files = sorted(Path(directory).rglob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def load_csv_records(directory: str) -> list[dict]:
    """Load records from all CSV files under a directory as dicts keyed by header, without using Spark."""
    records = []
    for file in sorted(Path(directory).rglob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def _normalize_rows(table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    for name in JSON_COLUMNS & set(table.column_names):
        for row in rows:
            row[name] = row[name] and json.dumps(json.loads(row[name]), sort_keys=True)
    return sorted(rows, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (tuple(map(_sort_key, value)),)
    return (float(f"{value:.7g}"),) if isinstance(value, float) else (value,)


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return list(ours) == list(theirs) and _values_equal(
            list(ours.values()), list(theirs.values())
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_values_equal, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-10)
    return type(ours) is type(theirs) and ours == theirs
