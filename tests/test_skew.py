"""With broadcast joins disabled, a hot key holding a third of all rows must be split across tasks."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import joins, sequences, summaries
from millrace.operators.ranking import newest_per_key
from millrace.session import configure
from millrace.sinks.tables import Table
from millrace.sources.lake import FILES_TABLE
from millrace.streaming.runner import run_stream

ROW_COUNT = 120_000

# Adaptive query execution (AQE) thresholds, scaled down from cluster sizes to fit the test data.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    session = spark.newSession()
    for key, value in SMALL_CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") > 1, F.col("id") % 5000)
    return configure(session).range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def assert_not_skewed(df: DataFrame) -> None:
    # Collect every column so that column pruning cannot remove the work under test.
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert (
        len(partition_ids) == ROW_COUNT
        and max(Counter(partition_ids).values()) < ROW_COUNT / 5
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_handles_skew_when_lookup_is_deduplicated_on_join_key(crowded, how):
    latest_df = newest_per_key(
        crowded.withColumnRenamed("id", "newest"), ["key"], ["newest"]
    )
    df = crowded.withColumn("key", F.nullif(F.coalesce("key", F.lit(2)), F.lit(-2)))
    assert_not_skewed(joins.lookup_join(df, latest_df, ["key"], how))


def test_with_group_aggregates_handles_skew(crowded):
    assert_not_skewed(
        summaries.with_group_aggregates(crowded, ["key"], total=F.sum("id"))
    )


def test_with_lag_handles_skew(crowded):
    assert_not_skewed(sequences.with_lag(crowded, "id", "before", ["id"], ["key"]))


def test_with_ntile_handles_skew(crowded):
    assert_not_skewed(sequences.with_ntile(crowded, "tile", 4, ["id"], ["key"]))


def test_skewed_partition_is_written_by_multiple_tasks(crowded, tmp_path):
    table = Table(crowded.sparkSession, str(tmp_path / "table"), partition_by="part")
    table.replace(crowded.withColumn("part", F.col("key") % 20))
    assert len(list(Path(table.path).glob("part=-1/*.parquet"))) > 2


def test_micro_batches_enable_aqe_skew_join_optimization(small, warehouse):
    settings = []

    def capture_settings(batch_df: DataFrame, _: int) -> None:
        for name in ("enabled", "forceOptimizeSkewedJoin"):
            settings.append(
                batch_df.sparkSession.conf.get(f"spark.sql.adaptive.{name}")
            )

    small.land_files("any", {})
    run_stream(small.lake.stream(FILES_TABLE), warehouse, "any", capture_settings)
    assert settings == ["true", "true"]
