"""Prune candidate passages using an exact upper bound on their similarity.

The first occurrence of a shingle appears in no earlier passage, and the last in no later one. A passage with too many
first occurrences therefore cannot be a duplicate, and one with too many last occurrences cannot be the source of one.
This prunes passages around a common line or repeated word, which share signatures with many others but little content.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    group_start_mask,
    min_pair_per_group,
    slice_by_weight,
    concat_ranges,
    recurs,
    rebatch_by_text_size,
)
from millrace.llm.buckets import BLOCK_DDL, repartition_by_bucket, pack, unpack
from millrace.llm.compact_windows import SLACK, PassageMatcher
from millrace.llm.shingles import shingle_sequences

# Bit flags for a position: its shingle also occurs earlier, its shingle also occurs later, it is last in its text.
_EARLIER, _LATER, _FINAL = 1, 2, 4
# Document id, position, flags, and distance to the shingle's previous occurrence (0 unless both fit in one passage).
_POSITION_DTYPES = (np.int64, np.int32, np.uint8, np.int32)
# Within a bucket, shingles are identified by 32 bits of their hash. Collisions can only reduce pruning.
_OCCURRENCE_DTYPES = (np.uint32, *_POSITION_DTYPES)
_PASSAGES_PER_BATCH = 100_000


def _duplicate_hash_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of 32-bit hashes that occur more than once, sorted by hash and then index."""
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    return sorted_keys[recurs(sorted_keys >> 32)].astype(np.uint32).astype(np.int64)


def _flag_other_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the ``_EARLIER`` and ``_LATER`` flags among the given occurrences, which must be sorted by hash."""
    is_group_start = group_start_mask(hashes)
    flags = np.zeros(len(hashes), dtype=np.uint8)
    for flag, id_keys, position_keys in [
        (_EARLIER, doc_ids, positions),
        (_LATER, ~doc_ids, ~positions),
    ]:
        min_ids, min_positions = min_pair_per_group(
            is_group_start, id_keys, position_keys
        )
        flags |= ((id_keys != min_ids) | (position_keys != min_positions)) * np.uint8(
            flag
        )
    return flags


def _key_positions_by_shingle(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield every position of every text, keyed by its shingle."""
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = shingle_sequences(batch["text"], matcher.shingle_words)
        sizes = np.diff(offsets)
        hashes = shingles.astype(np.uint32)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        positions = concat_ranges(0, sizes)
        dup_indices = _duplicate_hash_indices(hashes)
        flags = np.zeros(len(doc_ids), dtype=np.uint8)
        gaps = np.zeros(len(doc_ids), dtype=np.int32)
        flags[dup_indices] = _flag_other_occurrences(
            hashes[dup_indices], doc_ids[dup_indices], positions[dup_indices]
        )
        distances = np.diff(dup_indices, prepend=0)
        gaps[dup_indices] = distances * (
            ~group_start_mask(shingles[dup_indices], doc_ids[dup_indices])
            & (distances < matcher.width)
        )
        # Positions with both flags set need no further comparison. Salt their keys to avoid skew from common shingles.
        resolved = np.flatnonzero(flags == _EARLIER | _LATER)
        shingles[resolved] += (
            (doc_ids[resolved] << 32) + positions[resolved] // matcher.width
        ).view(np.uint64)
        flags[offsets[1:][sizes > 0] - 1] |= _FINAL
        yield shingles, hashes, doc_ids, positions, flags, gaps


def _find_shared_positions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the positions in a bucket that end a text or whose shingle also occurs elsewhere, keyed by document."""
    hashes, doc_ids, positions, flags, gaps = unpack(batches, _OCCURRENCE_DTYPES)
    dup_indices = _duplicate_hash_indices(hashes)
    flags[dup_indices] |= _flag_other_occurrences(
        hashes[dup_indices], doc_ids[dup_indices], positions[dup_indices]
    )
    flagged = np.flatnonzero(flags)
    yield [column[flagged] for column in (doc_ids, doc_ids, positions, flags, gaps)]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted, inclusive ranges that overlap or are adjacent."""
    is_group_start = np.append(True, starts[1:] > ends[:-1] + 1)[: len(starts)]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def _find_bucket_segments(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments for a bucket of documents. Positions encode the document index in the upper 32 bits."""
    doc_ids, positions, flags, gaps = unpack(batches, _POSITION_DTYPES)
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    width = matcher.width
    positions = encoded_ids.indices.to_numpy().astype(np.int64) << 32 | positions
    seen_earlier, seen_later, final_positions = (
        np.sort(positions[flags & flag > 0]) for flag in (_EARLIER, _LATER, _FINAL)
    )
    dup_positions = np.sort(positions[gaps > 0])
    prev_positions = np.sort((positions - gaps)[gaps > 0])

    # A source passage may extend beyond its text by up to SLACK positions.
    for is_repeat, shared, slack in [
        (True, seen_earlier, 0),
        (False, seen_later, SLACK),
    ]:
        min_shared = max(int(matcher.threshold * (width - slack)), 1)
        range_starts = shared[min_shared - 1 :] - width + 1
        dense_indices = np.flatnonzero(range_starts <= shared[: len(range_starts)])
        range_starts, range_ends = _merge_ranges(
            range_starts[dense_indices], shared[dense_indices]
        )
        counts = range_ends - range_starts + 1
        for chunk in slice_by_weight(counts, _PASSAGES_PER_BATCH):
            starts, doc_indices = concat_ranges(
                range_starts[chunk], counts[chunk]
            ), np.repeat(range_ends[chunk] >> 32, counts[chunk])
            n_shingles = np.minimum(
                starts + width, final_positions[doc_indices] + 1
            ) - np.maximum(starts, doc_indices << 32)
            n_duplicates = np.searchsorted(
                dup_positions, starts + width
            ) - np.searchsorted(prev_positions, starts)
            lo = np.searchsorted(shared, starts)
            hi = np.searchsorted(shared, starts + width)
            shared_ratio = (hi - lo - n_duplicates) / (n_shingles - n_duplicates)
            may_match = (n_shingles >= width - slack) & (
                shared_ratio >= matcher.threshold
            )
            if is_repeat and matcher.passage_words > SLACK:
                # A duplicate must also start and end with shingles from its source, so both must occur earlier.
                may_match &= (shared[lo] == starts) & (
                    shared[hi - 1] == starts + width - 1
                )
            bounds = _merge_ranges(starts[may_match], starts[may_match])
            doc_indices = (bounds[0] + width) >> 32
            word_offsets = [
                (bound - (doc_indices << 32)).astype(np.int32) for bound in bounds
            ]
            columns = [
                encoded_ids.dictionary.take(doc_indices),
                *word_offsets,
                np.full(len(doc_indices), is_repeat),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "from_word", "to_word", "is_repeat"]
            )


def find_shared_segments(
    texts: DataFrame, matcher: PassageMatcher, buckets: int
) -> DataFrame:
    """Return ranges of candidate passages, with start positions from ``from_word`` to ``to_word`` inclusive.

    Every passage that matches an earlier one is in a range with ``is_repeat`` set, and its source in a range without.
    """
    by_shingle = texts.mapInArrow(
        lambda batches: pack(
            _key_positions_by_shingle(batches, matcher), _OCCURRENCE_DTYPES, buckets
        ),
        BLOCK_DDL,
    )
    by_document = repartition_by_bucket(by_shingle, buckets).mapInArrow(
        lambda batches: pack(
            _find_shared_positions(batches), _POSITION_DTYPES, buckets
        ),
        BLOCK_DDL,
    )
    schema = "doc_id long, from_word int, to_word int, is_repeat boolean"
    return repartition_by_bucket(by_document, buckets).mapInArrow(
        partial(_find_bucket_segments, matcher=matcher), schema
    )
