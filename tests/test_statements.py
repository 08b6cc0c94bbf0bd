"""Compare each query with its reference DuckDB statement on a sample lake and check that its plan scales."""

from collections.abc import Iterator
from concurrent.futures import Future, wait

import pytest

from millrace import catalog, statements
from tests.compare import (
    assert_same_rows,
    assert_scalable,
    recorded_writes,
    run_duckdb_statement,
)

QUERIES = catalog.queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & statements.names())


@pytest.fixture(scope="module")
def written() -> Iterator[list[str]]:
    with recorded_writes() as plans:
        yield plans


@pytest.fixture(scope="module")
def checks(spark, samples, written, in_background) -> dict[str, Future]:
    lake_dir = samples / "sf0.01"

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, str(lake_dir))
        expected = run_duckdb_statement(name, lake_dir)
        assert expected.num_rows > 0
        assert_same_rows(result, expected)
        assert_scalable(result)

    return in_background(test_query_matches_its_statement, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(checks, name):
    checks[name].result()


def test_intermediate_write_plans_are_scalable(checks, written):
    wait(checks.values())
    for plan in written:
        assert_scalable(plan)
