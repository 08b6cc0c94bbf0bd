"""The warehouse directory, where jobs write tables, exports, rejected records and streaming checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.reshape import (
    conform_to_schema,
    nested_from_json,
    nested_to_json,
)
from millrace.session import configure
from millrace.sinks.files import write_csv, write_json_lines, write_rejects
from millrace.sinks.tables import BATCH_COLUMN, Table
from millrace.sources.files import read_exported_csv, read_inferred_csv, read_json_lines
from millrace.storage import create_scratch_dir


@dataclass(frozen=True)
class Warehouse:
    """Job outputs under ``root``, in ``tables/``, ``csv/``, ``json/``, ``rejects/`` and ``checkpoints/``.

    Streams stop once they have caught up, unless ``refresh_every`` sets an interval such as ``"15 minutes"``.
    Each exported batch gets its own directory. Creating an instance sets the session time zone to UTC.
    """

    spark: SparkSession
    root: str
    refresh_every: str | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, subdir: str, name: str, batch_id: int | str | None = None) -> str:
        """Return the directory for an output, or for one of its batches."""
        output_dir = f"{self.root}/{subdir}/{name}"
        return (
            output_dir
            if batch_id is None
            else f"{output_dir}/{BATCH_COLUMN}={batch_id}"
        )

    def table(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to a warehouse table, which need not exist yet."""
        return Table(self.spark, self.path("tables", name), partition_by, cluster_by)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table and read it back."""
        table = self.table(name, partition_by, cluster_by)
        table.replace(df)
        return table.read(df.schema)

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | str | None = None,
        *,
        single_file: bool = False,
    ) -> DataFrame:
        """Write CSV with nested columns serialized as JSON, and read it back with the original schema."""
        path = self.path("csv", name, batch_id)
        serialized_df = nested_to_json(df)
        write_csv(serialized_df, path, single_file=single_file)
        return nested_from_json(
            read_exported_csv(self.spark, path, serialized_df.schema), df.schema
        )

    def export_inferred_csv(
        self, name: str, df: DataFrame, batch_id: int | str | None = None
    ) -> DataFrame:
        """Write a flat DataFrame as CSV and read it back with schema inference.

        Inferred columns are then cast to the original types, which prevents schema drift when a load
        happens to contain only small numbers or only nulls.
        """
        path = self.path("csv", name, batch_id)
        write_csv(df, path)
        string_cols = [
            column for column, data_type in df.dtypes if data_type == "string"
        ]
        return conform_to_schema(
            read_inferred_csv(self.spark, path, string_cols), df.schema
        )

    def export_json(
        self, name: str, df: DataFrame, batch_id: int | str | None = None
    ) -> DataFrame:
        """Write a DataFrame as JSON Lines and read it back."""
        path = self.path("json", name, batch_id)
        write_json_lines(df, path)
        return read_json_lines(self.spark, path, df.schema)

    def report_rejects(self, name: str, *rejected_dfs: DataFrame) -> None:
        """Write a dataset's rejected records with their rejection reasons."""
        write_rejects(rejected_dfs, self.path("rejects", name))
