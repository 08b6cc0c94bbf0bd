"""Inject data quality issues into a sample lake: missing fields, duplicate rows and out-of-order delivery.

All of these issues are synthetic and generated for testing.
"""

import base64
import json
import math
import random
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq

from tests.lakes import encode_payload

# Columns that the sources always populate.
NON_NULLABLE_FIELDS = set(
    """pull_id safetyreportid file_id poll_id record_id snapshot_id comment_id message_id event_id feed kind topic
    agency file_path fetched_at landed_at polled_at publish_time latitude longitude""".split()
)

# Tables in which a row may be delivered more than once.
REDELIVERED_TABLES = (
    "drug_reports",
    "events",
    "ridership_hours",
    "topic_messages",
    "transit_polls",
    "video_comments",
)

MISSING_VALUE_RATE = 0.01
DUPLICATE_RATE = 0.05


def _inject_missing_values(value: object, rng: random.Random) -> object:
    if isinstance(value, list):
        return [_inject_missing_values(element, rng) for element in value]
    if not isinstance(value, dict):
        return value

    def should_keep(key: str) -> bool:
        return key in NON_NULLABLE_FIELDS or rng.random() > MISSING_VALUE_RATE

    return {
        key: _inject_missing_values(field_value, rng) if should_keep(key) else None
        for key, field_value in value.items()
        if should_keep(key)
    }


def _corrupt_row(row: dict) -> dict:
    # Seed from the row's contents so that duplicate rows are corrupted identically.
    rng = random.Random(repr(row))
    with suppress(TypeError, ValueError):
        if "body" in row:
            row["body"] = json.dumps(
                _inject_missing_values(json.loads(row["body"]), rng)
            )
        if "payload" in row:
            payload = json.loads(base64.b64decode(row["payload"], validate=True))
            row["payload"] = encode_payload(
                json.dumps(_inject_missing_values(payload, rng))
            )
    return _inject_missing_values(row, rng)


def make_dirty_batches(
    lake_dir: Path, table: str, num_batches: int
) -> list[list[dict]]:
    """Read a raw table, inject data quality issues and split the rows into ``num_batches`` batches."""
    rng = random.Random(table)
    rows = [
        _corrupt_row(row)
        for row in pq.read_table(lake_dir / f"{table}.parquet").to_pylist()
    ]
    if table in REDELIVERED_TABLES:
        rows += [row for row in rows if rng.random() < DUPLICATE_RATE]
    rng.shuffle(rows)
    # The drug_files load depends on arrival order: it keeps the drug record that lands first.
    if table == "drug_files":
        rows.sort(key=lambda row: (row["landed_at"], row["file_id"]))
    batch_size = math.ceil(len(rows) / num_batches)
    return [
        rows[index * batch_size : (index + 1) * batch_size]
        for index in range(num_batches)
    ]
