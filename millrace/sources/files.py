"""Readers for plain JSON and CSV files. A path may be a file, a directory, a glob or a list of those."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources.documents import parse_documents

Paths = str | list[str]
Schema = StructType | str

# By default, the streaming file source ignores files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# RFC 4180 quoting and microsecond timestamps, shared by readers and writers.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark reads both an unquoted empty cell and "" as null unless nullValue is set to something else. This
# marker never appears in files; it is only set to distinguish nulls from empty strings.
_UNUSED_NULL_MARKER = "\ufdd0"
_LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": _UNUSED_NULL_MARKER,
}


def _to_landing_schema(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_whole_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_id``, ``file_path``, ``landed_at`` and ``body``.

    The ID is a hash of the path and modification time. The body is null unless it is valid UTF-8.
    """
    return _to_landing_schema(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def stream_whole_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the same rows as ``read_whole_files``, processing each path once regardless of file age."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.load(
        input_dir,
        "binaryFile",
        schema,
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _to_landing_schema(files_df)


def with_path_parts(files_df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Add a column per regex in ``patterns`` with its first capture group in ``file_path``, or null."""
    extracted_cols = {
        name: F.regexp_extract("file_path", pattern, 1)
        for name, pattern in patterns.items()
    }
    return files_df.withColumns(
        {name: F.nullif(col, F.lit("")) for name, col in extracted_cols.items()}
    )


def read_json_rows(
    spark: SparkSession, path: Paths, schema: str, record_path: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Return the records in the array at ``record_path`` of each JSON file, and the paths of malformed files."""
    files_df, root, is_valid_json = parse_documents(read_whole_files(spark, path))
    record_array = root.at(record_path).get(
        f"array<{StructType.fromDDL(schema).simpleString()}>"
    )
    malformed_df = files_df.filter(~is_valid_json).select("file_path")
    return (
        files_df.filter(is_valid_json).select(F.inline(F.array_compact(record_array))),
        malformed_df,
    )


def read_json_lines(spark: SparkSession, path: Paths, schema: Schema) -> DataFrame:
    """Read JSON Lines files, failing on any line that does not match the schema."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_csv(
    spark: SparkSession, path: Paths, schema: Schema, null_value: str = "N/A"
) -> DataFrame:
    """Read CSV shards from any producer into one DataFrame, mapping columns by position rather than header.

    Empty cells, ``null_value`` and unparseable values become null.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .csv(path, multiLine=True, nullValue=null_value)
    )


def read_exported_csv(spark: SparkSession, path: Paths, schema: Schema) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving empty strings, nulls and line breaks."""
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS)
        .csv(path, mode="FAILFAST")
    )


def read_inferred_csv(
    spark: SparkSession, path: Paths, string_cols: Sequence[str] = ()
) -> DataFrame:
    """Read exported CSV with schema inference, which requires an extra pass over the data.

    ``string_cols`` remain strings even if all their values look numeric.
    """
    inferred_schema = (
        spark.read.options(**_LOSSLESS_CSV_OPTIONS).csv(path, inferSchema=True).schema
    )
    fields = [
        StructField(field.name, StringType()) if field.name in string_cols else field
        for field in inferred_schema
    ]
    return read_exported_csv(spark, path, StructType(fields))
