"""Shuffle large numbers of narrow integer rows as binary blocks, avoiding Spark's per-row overhead.

Map tasks ``pack`` rows by hash bucket, ``repartition_by_bucket`` sends each bucket to one task, and that task calls
``unpack``. A block's header stores the byte width of each column. Higher-order bytes are all zero and are omitted.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import mix64, sizes_to_offsets
from millrace.session import get_core_count

BLOCK_DDL = "bucket int, block binary"
BLOCK_SCHEMA = pa.schema({"bucket": pa.int32(), "block": pa.binary()})

_TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024
_ROWS_PER_BATCH = 400_000


def bucket_count(texts_df: DataFrame) -> int:
    """Choose a bucket count so that each bucket fits in a task's memory, assuming about one row per word of text."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // _TEXT_BYTES_PER_BUCKET + 1, get_core_count(texts_df.sparkSession)
    )


def repartition_by_bucket(blocks_df: DataFrame, buckets: int) -> DataFrame:
    """Repartition blocks so that each partition holds one bucket."""
    return blocks_df.repartitionById(buckets, "bucket")


def pack(
    chunks: Iterable[Sequence[np.ndarray]], dtypes: Sequence[type], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into blocks. Each chunk has 64-bit keys, used only for bucketing, then columns of ``dtypes``."""
    buffered, n_rows = [], 0
    for keys, *columns in chunks:
        bucket_ids = ((mix64(keys.view(np.uint64)) >> 32) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        buffered.append(
            [
                bucket_ids,
                *(
                    col.astype(dtype, copy=False)
                    for col, dtype in zip(columns, dtypes, strict=True)
                ),
            ]
        )
        n_rows += len(keys)
        if n_rows >= _ROWS_PER_BATCH:
            yield _blocks(*map(np.concatenate, zip(*buffered, strict=True)))
            buffered, n_rows = [], 0
    if n_rows:
        yield _blocks(*map(np.concatenate, zip(*buffered, strict=True)))


def unpack(
    batches: Iterable[pa.RecordBatch], dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Deserialize blocks into one array per column."""
    chunks = [[np.empty(0, dtype) for dtype in dtypes]]
    for batch in batches:
        blocks_by_widths = defaultdict(list)
        for block in (
            np.frombuffer(value.as_buffer(), np.uint8) for value in batch["block"]
        ):
            widths = block[: len(dtypes)].tobytes()
            blocks_by_widths[widths].append(
                block[len(dtypes) :].reshape(sum(widths), -1)
            )
        for widths, blocks in blocks_by_widths.items():
            planes = np.hstack(blocks)
            chunks.append([np.zeros(planes.shape[1], dtype) for dtype in dtypes])
            for target, plane in zip(
                _byte_planes(chunks[-1], widths), planes, strict=True
            ):
                target[:] = plane
    return [
        np.concatenate(column_chunks) for column_chunks in zip(*chunks, strict=True)
    ]


def _byte_planes(columns: Iterable[np.ndarray], widths: bytes) -> list[np.ndarray]:
    """Return a strided view for each byte position of each column. Small integers compress well in this layout."""
    columns_with_widths = zip(columns, widths, strict=True)
    return [
        col.view(np.uint8)[byte :: col.itemsize]
        for col, width in columns_with_widths
        for byte in range(width)
    ]


def _blocks(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    widths = bytes(
        max(int(col.view(f"u{col.itemsize}").max()).bit_length() + 7, 8) // 8
        for col in columns
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    planes = np.stack(_byte_planes((col.take(order) for col in columns), widths))
    offsets = sizes_to_offsets(sizes)
    nonempty_buckets = np.flatnonzero(sizes)
    blocks = [
        widths + planes[:, offsets[bucket] : offsets[bucket + 1]].copy().data
        for bucket in nonempty_buckets
    ]
    return pa.record_batch([nonempty_buckets, blocks], schema=BLOCK_SCHEMA)
