"""Tables and views, each declared once as a transformation of its inputs.

    @dataset("game_deals", "lake_files")
    def deals(files: DataFrame) -> DataFrame: ...

The decorated function remains callable on any DataFrame. The declaration also tells jobs where to write the
output, and lets reports either read it from a warehouse or compute it on the fly from a lake. A dataset
that no job persists is a view.
"""

import inspect
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.tables import BATCH_COLUMN, Table
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import Feed, read_records
from millrace.sources.lake import FILES_TABLE, SCHEMAS, Lake
from millrace.storage import exists, materialize, create_empty_df

# Upstream datasets used more than once in a single read. Each entry is None until materialized on first use.
DatasetCache = dict["Dataset", DataFrame | None]


@dataclass(frozen=True, eq=False)
class Dataset:
    """A named dataset, its storage layout, and the function that builds it from raw tables or other datasets."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence["Dataset | str"]
    summary: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    def __call__(self, *inputs: DataFrame, **options: Any) -> DataFrame:
        """Build the dataset from the given input DataFrames."""
        return self.build(*inputs, **options)

    def derive(self, lake: Lake, **options: Any) -> DataFrame:
        """Build the dataset from a lake's raw tables."""
        return self._from_raw(lake.table, **options)

    def table(self, warehouse: Warehouse) -> Table:
        """Return the warehouse table that backs this dataset."""
        return warehouse.table(self.name, self.partition_by, self.cluster_by)

    def replace(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        return warehouse.replace_table(
            self.name, df, self.partition_by, self.cluster_by
        )

    def read(self, spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
        """Read the warehouse table from ``data_dir`` if it exists, otherwise build the dataset from the inputs there.

        ``options`` are only passed to the build function, so they may reduce work but callers must not rely on
        them being applied. Upstream datasets shared by several inputs are computed once.
        """
        cache = {
            source: None
            for source, ref_count in Counter(self._ancestry()).items()
            if ref_count > 1
        }
        return self._read(spark, data_dir, cache, **options)

    def _ancestry(self) -> Iterator["Dataset"]:
        for source in self.inputs:
            if isinstance(source, Dataset):
                yield from (source, *source._ancestry())

    def _read(
        self, spark: SparkSession, data_dir: str, cache: DatasetCache, **options: Any
    ) -> DataFrame:
        table = self.table(Warehouse(spark, data_dir))
        if not table.exists():
            return self(
                *[
                    _read_input(self.name, source, spark, data_dir, cache)
                    for source in self.inputs
                ],
                **options,
            )
        try:
            return table.read().drop(BATCH_COLUMN)
        except AnalysisException as error:
            # An empty partitioned table has no data files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            table.require_finished()
            return self._from_raw(lambda name: create_empty_df(spark, SCHEMAS[name]))

    def as_view(self, df: DataFrame) -> DataFrame:
        """Register ``df`` as a temporary view under the dataset's name and return it."""
        df.createOrReplaceTempView(self.name)
        return df

    def _from_raw(
        self, read_raw: Callable[[str], DataFrame], **options: Any
    ) -> DataFrame:
        inputs = [
            read_raw(source) if isinstance(source, str) else source._from_raw(read_raw)
            for source in self.inputs
        ]
        return self(*inputs, **options)


def _read_input(
    target: str,
    source: Dataset | str,
    spark: SparkSession,
    data_dir: str,
    cache: DatasetCache,
) -> DataFrame:
    if source in cache:
        cache[source] = cache[source] or materialize(
            source._read(spark, data_dir, cache)
        )
        return cache[source]
    if isinstance(source, Dataset):
        return source._read(spark, data_dir, cache)
    lake = Lake(spark, data_dir)
    if not exists(spark, lake.path(source)):
        raise FileNotFoundError(
            f"{data_dir} has neither the table {target} nor the raw table {source}."
        )
    return lake.table(source)


def dataset(
    name: str,
    *inputs: Dataset | str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
) -> Callable[[Callable[..., DataFrame]], Dataset]:
    """Declare the decorated function as the dataset ``name``. The function takes one DataFrame per input."""

    def decorator(build: Callable[..., DataFrame]) -> Dataset:
        return Dataset(
            name,
            build,
            inputs,
            inspect.getdoc(build).splitlines()[0],
            partition_by,
            cluster_by,
        )

    return decorator


def feed_dataset(feed: Feed, summary: str, *file_columns: str) -> Dataset:
    """Create a dataset named after ``feed``, with one row per record in the feed's landed files."""

    def build(files_df: DataFrame) -> DataFrame:
        return read_records(files_df, feed).select(
            *file_columns, *feed.header, *feed.fields
        )

    return Dataset(feed.name, build, [FILES_TABLE], summary)
