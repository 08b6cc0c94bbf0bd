"""Exact substring deduplication over merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``length`` bytes in a document. A single corpus-wide index would need one shuffle per
merge round, so the index is partitioned such that equal windows always land in the same partition:

1. A window's *anchor* (its minimizer) is the minimum hash of its short substrings. Adjacent windows with the same
   anchor form a *chunk* (``pieces`` in column and parameter names). A chunk whose anchor occurs only once cannot
   contain duplicates and is not indexed.
2. The remaining chunks are deduplicated and partitioned by anchor. If an anchor has too many chunks for one task,
   they are split again using longer substrings, and finally whole windows.
3. Each task builds one BWT per shard of its chunks and merges them (``bwt``). Intervals with a common prefix of
   ``length`` identify which windows are first occurrences. All other windows in those chunks are duplicates.

Hashes are only used for partitioning; windows are compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    group_start_mask,
    sliding_uint64,
    flatten_strings,
    sizes_to_offsets,
    slice_by_weight,
    concat_ranges,
    rebatch_by_text_size,
)
from millrace.llm.bwt import (
    SEPARATOR,
    later_occurrences,
    merge,
    suffix_array,
    transform,
)
from millrace.llm.corpus import deduplicate_documents
from millrace.llm.spans import let
from millrace.storage import Store, hint_build_side, materialize, workspace

# Sized so that a merge fits in the CPU cache.
SHARD_BYTES = 16 * 1024
MERGE_BYTES = 64 * 1024
_SCAN_BYTES = 64 * 1024


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, starting from 8-byte hashes and doubling the width."""
    current_width = min(width, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - current_width + 1]
        << (64 - 8 * current_width)
    ) * GOLDEN_GAMMA
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            (hashes[:-step] ^ (hashes[:-step] >> 29)) + hashes[step:]
        ) * GOLDEN_GAMMA
        current_width += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_chunks(
    data: np.ndarray, is_window: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's anchor, start offset and window count, and whether the anchor recurs within it."""
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
    is_start = group_start_mask(anchors, is_window)
    starts = np.flatnonzero(is_start)
    # If the anchor is unchanged after its substring slides out of the window, it must occur a second time.
    anchor_persists = np.append(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:], False
    )
    anchor_recurs = np.logical_or.reduceat(anchor_persists, starts)
    ends = np.append(starts[1:], len(anchors))
    # Only periodic text keeps the same anchor for more than ``length`` windows. Split it to limit the chunk size.
    chunks_per_run = (ends - starts + length - 1) // length * is_window[starts]
    run_indices = np.repeat(np.arange(len(starts)), chunks_per_run)
    chunk_starts = starts[run_indices] + length * concat_ranges(0, chunks_per_run)
    return (
        anchors[chunk_starts],
        chunk_starts,
        np.minimum(ends[run_indices] - chunk_starts, length),
        anchor_recurs[run_indices],
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunk metadata for each ``bytes`` value, where ``start`` is the value's offset in its document."""
    for batch in rebatch_by_text_size(batches, "bytes"):
        data, offsets = flatten_strings(batch["bytes"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        mask_run_lengths = np.column_stack(
            [window_counts, np.diff(offsets) - window_counts]
        ).ravel()
        is_window = np.repeat(np.tile([True, False], len(batch)), mask_run_lengths)
        for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES):
            scan_data = data[scan_start : scan_start + _SCAN_BYTES + length - 1]
            scan_mask = is_window[scan_start : scan_start + len(scan_data) - length + 1]
            anchors, starts, counts, anchor_recurs = _find_chunks(
                scan_data, scan_mask, length, anchor_bytes
            )
            rows = np.searchsorted(offsets, scan_start + starts, side="right") - 1
            doc_offsets = (
                batch["start"].to_numpy()[rows] + scan_start + starts - offsets[rows]
            )
            columns = [
                anchors,
                batch["doc_id"].take(rows),
                doc_offsets.astype("i4"),
                counts.astype("i4"),
                anchor_recurs,
            ]
            yield pa.record_batch(
                columns, ["anchor", "doc_id", "start", "windows", "recurs"]
            )


def _pieces(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    split_batches = partial(
        _split_into_chunks, length=length, anchor_bytes=anchor_bytes
    )
    schema = "anchor long, doc_id long, start int, windows int, recurs boolean"
    return texts.select("doc_id", "start", "bytes").mapInArrow(split_batches, schema)


def _find_recurring_chunks(chunks: DataFrame, store: Store) -> DataFrame:
    """Collect into ``pieces`` each document's chunks whose anchor occurs more than once in the corpus."""
    with workspace(chunks.sparkSession) as temp_store:
        chunks = temp_store(chunks)
        anchor_counts = chunks.groupBy("anchor").agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("occurrences")
        )
        recurring_anchors = temp_store(
            anchor_counts.filter(F.col("occurrences") > 1).select("anchor")
        )
        by_document = chunks.join(
            recurring_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        ).groupBy("doc_id")
        return store(
            by_document.agg(
                F.collect_list(F.struct("anchor", "start", "windows")).alias("pieces")
            )
        )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct chunk, aggregating map-side before the shuffle."""
    earliest = chunks.groupBy("anchor", "bytes").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return earliest.select("anchor", "place.*", "bytes")


def _subdivide_chunks(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split chunks into smaller ones, including their bytes in the output."""
    for batch in rebatch_by_text_size(batches, "bytes"):
        data, offsets = flatten_strings(batch["bytes"])
        indexed_batch = pa.record_batch(
            {
                "doc_id": np.arange(len(batch)),
                "start": offsets[:-1],
                "bytes": batch["bytes"],
            }
        )
        for subchunks in _split_into_chunks([indexed_batch], length, anchor_bytes):
            rows, starts = subchunks["doc_id"].to_numpy(), subchunks["start"].to_numpy()
            ends = starts + subchunks["windows"].to_numpy() + length - 1
            subchunk_bytes = pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(starts, ends, strict=True)
                ],
                pa.binary(),
            )
            doc_offsets = (
                batch["start"].to_numpy()[rows] + starts - offsets[rows]
            ).astype("i4")
            columns = [
                subchunks["anchor"],
                batch["doc_id"].take(rows),
                doc_offsets,
                subchunk_bytes,
            ]
            yield pa.record_batch(columns, ["anchor", "doc_id", "start", "bytes"])


def _split_skewed_anchors(
    chunks: DataFrame, length: int, pieces_per_anchor: int, store: Store
) -> DataFrame:
    """Subdivide and deduplicate the chunks of anchors exceeding ``pieces_per_anchor``, keeping every distinct window."""
    balanced_dfs = []
    for anchor_bytes in (2 * length // 3, length):
        chunks = store(chunks)
        skewed_anchors = store(
            chunks.groupBy("anchor").count().filter(F.col("count") > pieces_per_anchor)
        )
        if skewed_anchors.isEmpty():
            break
        balanced_dfs.append(
            chunks.join(hint_build_side(skewed_anchors), "anchor", "left_anti")
        )
        # Sort so that a retried task produces the same chunk boundaries.
        skewed_chunks = chunks.join(
            hint_build_side(skewed_anchors), "anchor", "left_semi"
        ).sortWithinPartitions("doc_id", "start")
        subdivide = partial(_subdivide_chunks, length=length, anchor_bytes=anchor_bytes)
        chunks = _deduplicate_chunks(skewed_chunks.mapInArrow(subdivide, chunks.schema))
    return reduce(DataFrame.unionByName, balanced_dfs, chunks)


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup chunks, sorted by anchor, into batches of about ``MERGE_BYTES``, keeping each anchor in one batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        bounds = np.append(
            np.flatnonzero(group_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        sizes = np.diff(
            sizes_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[bounds]
        )
        groups = [
            batch[bounds[anchors.start] : bounds[anchors.stop]]
            for anchors in slice_by_weight(sizes, MERGE_BYTES)
        ]
        yield from groups[:-1]
        carryover = groups[-1:]
    yield from carryover


def _encode_symbols(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks with a dense alphabet and a separator after each; return the symbols and chunk offsets."""
    data, offsets = flatten_strings(chunks)
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = codes.astype(np.min_scalar_type(codes[-1]))[data]
    return np.insert(symbols, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``[start, end)`` ranges of windows that have no earlier occurrence."""
    for batch in _rebatch_by_anchor(batches):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        symbols, offsets = _encode_symbols(batch["bytes"])
        transforms, positions = [], []
        for rows in slice_by_weight(np.diff(offsets), SHARD_BYTES):
            shard = symbols[offsets[rows.start] : offsets[rows.stop]]
            suffixes = suffix_array(shard)
            transforms.append(transform(shard, suffixes))
            positions.append(suffixes + offsets[rows.start])
        merged = merge(transforms, length)

        is_first = np.zeros(len(symbols), dtype=bool)
        is_first[concat_ranges(offsets[:-1], np.diff(offsets) - length)] = True
        merged_positions = np.concatenate(positions)[merged.interleave]
        is_first[
            later_occurrences(merged_positions, merged.common_prefixes, length)
        ] = False
        ranges = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2)
        rows = np.searchsorted(offsets, ranges[:, 0], side="right") - 1
        starts, ends = (
            ranges.T + batch["start"].to_numpy()[rows] - offsets[rows]
        ).astype("i4")
        yield pa.record_batch(
            [batch["doc_id"].take(rows), starts, ends], ["doc_id", "start", "end"]
        )


def _find_duplicate_spans(
    recurring_chunks: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return each document's byte spans covered by windows of ``recurring_chunks`` that are not first occurrences."""
    chunk_ranges = recurring_chunks.select("doc_id", F.inline("pieces")).withColumn(
        "end", F.col("start") + F.col("windows")
    )
    ranges = chunk_ranges.select(first_occurrences.columns).union(first_occurrences)
    # First occurrences lie within the chunks, so duplicate ranges start and end where the endpoint count is odd.
    endpoint_counts = (
        ranges.select("doc_id", F.explode(F.array("start", "end")).alias("at"))
        .groupBy("doc_id", "at")
        .count()
    )
    boundaries = endpoint_counts.filter(F.col("count") % 2 == 1).groupBy("doc_id")

    def build_spans(positions: Column) -> Column:
        def is_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(positions, index) - F.get(positions, index - 1) >= length,
                F.lit(True),
            )

        starts = F.filter(
            positions, lambda _, index: (index % 2 == 0) & is_gap_before(index)
        )
        ends = F.filter(
            positions, lambda _, index: (index % 2 == 1) & is_gap_before(index + 1)
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end + length - 1).alias("end")
            ),
        )

    return boundaries.agg(
        let(F.sort_array(F.collect_list("at")), build_spans).alias("removed")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    # Casting between string and binary preserves the bytes, even if a span boundary splits a multi-byte character.
    retained = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(retained, "").cast("binary")


def remove_repeated_bytes(
    documents: DataFrame, length: int = 100, pieces_per_anchor: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input. Returns one row per
    document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``) and the ``kept`` bytes,
    which may be invalid UTF-8. ``pieces_per_anchor`` limits memory use per merge and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null and duplicate ids are handled
    as in ``deduplicate_documents``.
    """
    if length < 3:
        raise ValueError("A repeated string must have at least three bytes.")
    texts = deduplicate_documents(documents).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    with workspace(documents.sparkSession) as store:
        recurring_chunks = _find_recurring_chunks(
            _pieces(texts.withColumn("start", F.lit(0)), length, min(length // 3, 32)),
            store,
        )
        candidate_texts = store(
            texts.join(recurring_chunks.hint("shuffle_hash"), "doc_id")
        )
        exploded = candidate_texts.select("doc_id", "bytes", F.inline("pieces"))
        chunks = exploded.withColumn(
            "bytes",
            F.substring("bytes", F.col("start") + 1, F.col("windows") + length - 1),
        )
        partitioned = _split_skewed_anchors(
            _deduplicate_chunks(chunks), length, pieces_per_anchor, store
        ).repartition("anchor")
        find_first = partial(_find_first_occurrences, length=length)
        first_occurrences = partitioned.sortWithinPartitions("anchor").mapInArrow(
            find_first, "doc_id long, start int, end int"
        )
        spans = materialize(
            _find_duplicate_spans(recurring_chunks, first_occurrences, length)
        )
    with_spans = texts.join(hint_build_side(spans), "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    kept_bytes = _remove_spans(F.col("bytes"), F.col("removed"))
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )
