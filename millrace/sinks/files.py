"""CSV and JSON writers. Each overwrites any existing output in its target directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.reshape import union_all
from millrace.sources.files import CSV_DIALECT, TIMESTAMP_FORMAT


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, quote_all: bool = False
) -> None:
    """Write CSV with a header. Nulls are written as empty fields, and empty strings as ``""``.

    ``single_file`` runs the final stage in one task, so use it only for small results.
    """
    (df.coalesce(1) if single_file else df).write.options(**CSV_DIALECT).csv(
        path,
        mode="overwrite",
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT,
        lineSep="\n",
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines, with one object per row."""
    df.write.json(
        path, mode="overwrite", timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields=False
    )


def write_rejects(rejected_dfs: Sequence[DataFrame], path: str) -> None:
    """Write rejected rows as JSON Lines in the form ``{"reason": ..., "record": {...}}``.

    The DataFrames may have different schemas, but each must have a ``reason`` column.
    """

    def wrap_records(df: DataFrame) -> DataFrame:
        record = F.struct(*[name for name in df.columns if name != "reason"])
        return df.select("reason", F.to_variant_object(record).alias("record"))

    write_json_lines(union_all([wrap_records(df) for df in rejected_dfs]), path)
