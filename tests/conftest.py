"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds the sample lakes."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import run_together, start_session
from millrace.sinks.warehouse import Warehouse
from tests.lakes import LakeBuilder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        # On tiny tables, full JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample lakes.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def in_background(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Run a check for each selected case of a test in a thread pool, since a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_checks(
        test_func: Callable, check: Callable[[str], None]
    ) -> dict[str, Future]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            name: pool.submit(run_together, spark, partial(check, name))
            for name in names
        }

    yield submit_checks
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def small(spark: SparkSession, tmp_path: Path) -> LakeBuilder:
    return LakeBuilder(spark, tmp_path / "lake")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
