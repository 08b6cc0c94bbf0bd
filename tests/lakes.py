"""Helpers for building small data lakes in tests."""

import base64
import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.lake import SCHEMAS, Lake


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a small DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def to_json_text(document: object) -> str | None:
    """Serialize a document to JSON. Strings and None are returned unchanged."""
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def encode_payload(document: object) -> str:
    """Encode a document as a base64 message payload."""
    return base64.b64encode(to_json_text(document).encode()).decode()


def make_message(
    message_id: int, topic: str, publish_time: str, document: object
) -> dict:
    """Build a ``topic_messages`` row."""
    return {
        "message_id": message_id,
        "topic": topic,
        "publish_time": at(publish_time),
        "payload": encode_payload(document),
    }


class LakeBuilder:
    """Builder for a test data lake. Each ``land`` call writes one file, which streams read as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.root = str(folder)
        self.lake = Lake(spark, self.root, files_per_batch=1)
        self._drops = count(1)
        self._file_ids = count(1)
        for table_name in SCHEMAS:
            Path(self.lake.path(table_name)).mkdir(parents=True)

    def land(self, table_name: str, *rows: dict) -> None:
        """Append rows to a raw table. Missing columns are null."""
        self.land_table(table_name, make_arrow_table(SCHEMAS[table_name], rows))

    def land_table(self, table_name: str, arrow_table: pa.Table) -> None:
        """Write a Parquet file to a raw table, with a later modification time than all previous files."""
        file_number = next(self._drops)
        path = Path(self.lake.path(table_name)) / f"drop-{file_number}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (1_700_000_000 + file_number, 1_700_000_000 + file_number))

    def land_files(self, feed: str, *documents: object) -> None:
        """Append a feed's documents to ``lake_files``, with file IDs increasing from oldest to newest."""
        metadata = {"feed": feed, "landed_at": at("2025-05-16")}
        rows = [
            {
                "file_id": next(self._file_ids),
                "body": to_json_text(document),
                **metadata,
            }
            for document in documents
        ]
        self.land("lake_files", *rows)
