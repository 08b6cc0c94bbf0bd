"""Tumbling window aggregation and deduplication for streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_watermark(
    df: DataFrame, time_col: str, watermark_delay: str | None
) -> DataFrame:
    """Bound streaming state by dropping rows more than ``watermark_delay`` late. None disables the watermark."""
    return df.withWatermark(time_col, watermark_delay) if watermark_delay else df


def deduplicate_per_period(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    unit: str,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Add ``period_start`` (``time_col`` truncated to ``unit``) and keep the first row to arrive per key and period."""
    periods_df = df.withColumn("period_start", F.date_trunc(unit, time_col))
    return apply_watermark(periods_df, "period_start", watermark_delay).dropDuplicates(
        [*keys, "period_start"]
    )


def aggregate_tumbling_windows(
    df: DataFrame, keys: Sequence[str], time_col: str, width: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and tumbling window of ``width`` (e.g. ``"15 minutes"``), identified by ``window_start``."""
    windowed_df = df.groupBy(*keys, F.window(time_col, width)).agg(*aggregates)
    return windowed_df.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
