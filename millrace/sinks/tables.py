"""Plain Parquet tables and their write modes: overwrite, append, insert-if-absent and upsert.

Any Parquet reader can read a table's directory. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.merges import find_rows_to_insert
from millrace.storage import (
    cached,
    exists,
    resolve_hadoop_path,
    create_empty_df,
    rename,
)

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"

# Disable the .crc sidecar files Hadoop writes on local file systems. Parquet pages have their own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class UnfinishedTableError(RuntimeError):
    """Raised when a table cannot be read because no load has completed."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned by ``partition_by``.

    The partition column should have low cardinality, such as a date. Files are sorted by ``cluster_by``
    to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table exists in storage."""
        return self._folder() is not None

    def require_finished(self) -> None:
        """Raise unless a load has completed, so an incomplete table is not mistaken for an empty one."""
        fs, success_glob = resolve_hadoop_path(
            self.spark,
            f"{self._folder() or self.path}/{{_SUCCESS,{BATCH_COLUMN}=*/_SUCCESS}}",
        )
        if not fs.globStatus(success_glob):
            raise UnfinishedTableError(f"No load of {self.path} has finished.")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. With a ``schema``, return its columns, or an empty DataFrame if no load has started."""
        data_dir = self._folder()
        if not data_dir and exists(self.spark, self._spare):
            self.require_finished()
        if schema is None:
            return self.spark.read.parquet(data_dir or self.path)
        return self._read_folders(schema, data_dir, [data_dir] if data_dir else [])

    def read_evolved(self) -> DataFrame:
        """Read the table with schema merging. Columns missing from a load are null in its rows."""
        return self.spark.read.parquet(self._folder() or self.path, mergeSchema=True)

    def read_partitions(
        self, schema: StructType | str, partition_values: Iterable[str | None]
    ) -> DataFrame:
        """Read the given partitions without listing any others."""
        if self.partition_by is None:
            return self.read(schema)
        partition_dirs = filter(
            partial(exists, self.spark), map(self._partition_folder, partition_values)
        )
        return self._read_folders(schema, self.path, list(partition_dirs))

    def read_batches(self, schema: StructType | str, pattern: str) -> DataFrame:
        """Read the batches written by ``append_batch`` whose names match a glob such as ``file-*``."""
        fs, batch_glob = resolve_hadoop_path(
            self.spark, f"{self.path}/{BATCH_COLUMN}={pattern}"
        )
        batch_dirs = [
            status.getPath().toString() for status in fs.globStatus(batch_glob) or ()
        ]
        return self._read_folders(schema, self.path, batch_dirs)

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``rows`` as strings."""
        if self.partition_by is None:
            return []
        return [
            value
            for (value,) in rows.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``.

        Data is written to the ``.spare`` directory, which is then swapped with the table. If a load fails at any
        point, readers see either the old or the new data. The old data stays in ``.spare`` until the next overwrite.
        """
        self._finish_swap()
        fs, spare_path = resolve_hadoop_path(self.spark, self._spare)
        fs.mkdirs(spare_path)
        self._write(rows, self._spare, "overwrite")
        if exists(self.spark, self.path):
            rename(self.spark, self.path, self._retired)
        rename(self.spark, self._spare, self.path)
        self._finish_swap()

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._finish_swap()
        if not self.exists():
            self._write(rows, self.path, "overwrite")
        elif self.partition_by is None:
            self.replace(rows)
        else:
            self._write(rows, self.path, "overwrite", overwrite_scope="dynamic")

    def clear_partitions(
        self, schema: StructType, partition_values: Iterable[str]
    ) -> None:
        """Truncate the given partitions."""
        empty_df = create_empty_df(self.spark, schema).drop(self.partition_by)
        for partition_dir in filter(
            partial(exists, self.spark), map(self._partition_folder, partition_values)
        ):
            empty_df.write.options(**_NO_CHECKSUM_FILES).parquet(
                partition_dir, mode="overwrite"
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows, which may include new columns."""
        self._write(rows, self.path, "append")

    def append_batch(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append rows under a batch ID. Rewriting a batch overwrites it, so replays are idempotent."""
        self._write(rows, f"{self.path}/{BATCH_COLUMN}={batch_id}", "overwrite")

    def append_within_partitions(self, rows: DataFrame, batch_id: int | str) -> None:
        """Like ``append_batch``, but nest the batch under each partition, as ``read_partitions`` requires."""
        self._write(
            rows.withColumn(BATCH_COLUMN, F.lit(str(batch_id))),
            self.path,
            "overwrite",
            "dynamic",
            within=[BATCH_COLUMN],
        )

    def insert_absent(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Insert the earliest row for each key not already in the table; see ``find_rows_to_insert``."""
        self.append(
            find_rows_to_insert(
                self.read(rows.select(*keys, *order).schema), rows, keys, order
            )
        )

    def merge_batch(
        self,
        rows: DataFrame,
        batch_id: int | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge(existing_df, rows)``.

        Rows must not move between partitions, and ``merge`` must be idempotent. Partition overwrites are
        not atomic, so the merged rows are staged first: a failed run leaves the staged data in place, and
        replaying the batch resumes from it.
        """
        if not self.exists():
            self.replace_partitions(merge(rows.limit(0), rows))
            return
        staging_dir = f"{self.path}.staging/{BATCH_COLUMN}={batch_id}"
        staging_existed = exists(self.spark, staging_dir)
        if staging_existed and exists(self.spark, f"{staging_dir}/_SUCCESS"):
            # A stateful stream only commits its state when the micro-batch is consumed.
            rows.write.format("noop").mode("append").save()
        else:
            with cached(rows):
                existing_df = self.read_partitions(
                    rows.schema, self.partitions_of(rows)
                )
                merge(existing_df, rows).write.parquet(staging_dir, mode="overwrite")
        self.replace_partitions(
            self.spark.read.schema(rows.schema).parquet(staging_dir)
        )
        if not staging_existed:
            fs, staging_path = resolve_hadoop_path(self.spark, staging_dir)
            fs.delete(staging_path, True)

    @property
    def _spare(self) -> str:
        return f"{self.path}.spare"

    @property
    def _retired(self) -> str:
        return f"{self.path}.retired"

    def _folder(self) -> str | None:
        """Return the data directory, if any: the table path, or ``.retired`` after an interrupted swap."""
        return next(
            filter(partial(exists, self.spark), (self.path, self._retired)), None
        )

    def _finish_swap(self) -> None:
        if exists(self.spark, self._retired):
            rename(
                self.spark,
                self._retired,
                self._spare if exists(self.spark, self.path) else self.path,
            )

    def _partition_folder(self, value: str | None) -> str:
        catalog = self.spark._jvm.org.apache.spark.sql.catalyst.catalog
        return f"{self.path}/{catalog.ExternalCatalogUtils.getPartitionPathString(self.partition_by, value)}"

    def _read_folders(
        self, schema: StructType | str, base_path: str | None, paths: list[str]
    ) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        overwrite_scope: str = "static",
        within: Sequence[str] = (),
    ) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols:
            # Rebalance to write one file per small partition and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if partition_cols or self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.cluster_by)
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_scope, **_NO_CHECKSUM_FILES
        )
        writer.parquet(path, mode=mode, partitionBy=[*partition_cols, *within] or None)
        log.info("Wrote %s.", path)
