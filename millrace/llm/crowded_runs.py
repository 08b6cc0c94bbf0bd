"""Match passages against all earlier runs with the same signature, without an all-pairs comparison.

Each run has a context window (``surroundings``): the shingles of all passages that contain its anchor, plus ``SLACK``
more on each side. The windows form the rows of a matrix, aligned by anchor. A source must contain both the first and
the last shingle of a passage, so only the posting list of the rarer one is scanned, earliest run first, until a match
is found or the list is exhausted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import (
    to_binary_array,
    group_start_mask,
    flatten_strings,
    sizes_to_offsets,
    slice_by_weight,
    concat_ranges,
    sort_hashes,
    rebatch_by_text_size,
)
from millrace.llm.compact_windows import (
    PAD_SHINGLE,
    SLACK,
    PassageMatcher,
    pad_shingles,
)
from millrace.llm.shingles import shingle_sequences

_RUNS_PER_BATCH = 2_000
_PAIRS_PER_BATCH = 20_000


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    return flatten_strings(rows)[0].view(dtype).reshape(len(rows), -1)


def _fields(lists: pa.Array, *field_names: str) -> list[np.ndarray]:
    """Flatten lists of structs, returning each struct's parent row index followed by the requested fields."""
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [rows, *(lists.flatten().field(name).to_numpy() for name in field_names)]


def cut_surroundings(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[pa.RecordBatch]:
    """Extract context windows for a text's ``runs``. A run's passage is ``open`` if a word is outside ``extents``."""
    width = matcher.width
    radius = matcher.width + SLACK - 1
    for batch in rebatch_by_text_size(
        raw.filter(pc.list_value_length(raw["runs"]).to_numpy() > 0) for raw in batches
    ):
        shingles, offsets = pad_shingles(
            *shingle_sequences(batch["text"], matcher.shingle_words), radius
        )
        rows, starts, ends = _fields(batch["extents"], "start_word", "end_word")
        is_uncovered = np.ones(len(shingles), dtype=bool)
        is_uncovered[
            concat_ranges(
                offsets[rows] + starts, ends - starts - matcher.passage_words + 1
            )
        ] = False
        runs = _fields(batch["runs"], "signature", "anchor", "first", "count")
        for i in range(0, len(runs[0]), _RUNS_PER_BATCH):
            rows, signatures, anchors, run_starts, counts = (
                column[i : i + _RUNS_PER_BATCH] for column in runs
            )
            positions = offsets[rows] + anchors
            start_words = anchors[:, None] + np.arange(1 - width, 1, dtype=np.int32)
            contexts = sliding_window_view(shingles, 2 * radius + 1)[positions - radius]
            in_run = (start_words >= run_starts[:, None]) & (
                start_words < (run_starts + counts)[:, None]
            )
            is_open = (
                in_run & sliding_window_view(is_uncovered, width)[positions - width + 1]
            )
            columns = [
                signatures,
                batch["doc_id"].take(rows),
                anchors,
                _pack_matrix(is_open),
                _pack_matrix(contexts),
            ]
            yield pa.record_batch(
                columns, ["signature", "doc_id", "anchor", "open", "surroundings"]
            )


def _rebatch_by_signature(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no signature spans multiple batches. The input must be sorted by signature."""
    buffer = []
    for batch in filter(len, batches):
        signatures = batch["signature"].to_numpy()
        split_idx = int(np.searchsorted(signatures, signatures[-1]))
        if split_idx or (
            buffer and buffer[-1]["signature"][-1].as_py() != signatures[-1]
        ):
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
        buffer.append(batch[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)


def _drop_duplicate_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop runs that have no open passage and duplicate an earlier run's signature and context window.

    Any passage that matches such a run would match the earlier one first.
    """
    group_ids = np.cumsum(group_start_mask(batch["signature"].to_numpy()))
    context_ids = batch["surroundings"].dictionary_encode().indices.to_numpy()
    keep_mask = _unpack_matrix(batch["open"], np.bool_).any(axis=1)
    keep_mask[np.unique(group_ids << 32 | context_ids, return_index=True)[1]] = True
    return batch.filter(keep_mask)


def _count_flags_per_passage(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the flagged shingles in each passage of each context window."""
    prefix_sums = np.cumsum(flags, axis=1, dtype=np.int32)
    return (
        prefix_sums[:, SLACK + width - 1 : -SLACK]
        - prefix_sums[:, SLACK - 1 : SLACK + width - 1]
    )


def _count_distinct_shingles(passages: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(passages, axis=1)
    return (
        1
        + (sorted_hashes[:, 1:] != sorted_hashes[:, :-1]).sum(axis=1)
        - (sorted_hashes == PAD_SHINGLE).any(axis=1)
    )


class _SignatureGroups:
    """All runs for a set of signatures, sorted by signature, document and anchor."""

    def __init__(self, batch: pa.RecordBatch, matcher: PassageMatcher) -> None:
        self._matcher = matcher
        self._signatures = batch["signature"].to_numpy()
        self._ids = batch["doc_id"].to_numpy()
        self._anchors = batch["anchor"].to_numpy()
        self._open = _unpack_matrix(batch["open"], np.bool_)
        self._shingles = _unpack_matrix(batch["surroundings"], np.int64)

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the earliest matching run for each open passage, probing sources in exponentially growing batches."""
        postings, pending = self._possible_sources()
        probe_size = 1
        while pending.size:
            rows, starts, cursors, ends = pending
            sizes = np.minimum(ends - cursors, probe_size)
            is_matched = np.zeros(len(rows), dtype=bool)
            for chunk in slice_by_weight(sizes, _PAIRS_PER_BATCH):
                passage_idx = np.repeat(
                    np.arange(chunk.start, chunk.stop), sizes[chunk]
                )
                sources = postings[concat_ranges(cursors[chunk], sizes[chunk])]
                similarity = self._similarities(
                    rows[passage_idx], starts[passage_idx], sources
                )
                matched = np.flatnonzero(similarity >= self._matcher.threshold)
                earliest = matched[group_start_mask(passage_idx[matched])]
                is_matched[passage_idx[earliest]] = True
                if len(earliest):
                    yield self._found(
                        rows[passage_idx[earliest]],
                        starts[passage_idx[earliest]],
                        sources[earliest],
                        similarity[earliest],
                    )
            cursors += sizes
            pending = pending[:, ~is_matched & (cursors < ends)]
            probe_size = min(2 * probe_size, _PAIRS_PER_BATCH)

    def _possible_sources(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle-to-run posting lists, and each matchable open passage's run, start and postings range."""
        width = self._matcher.width
        shape = self._shingles.shape
        keys, order = sort_hashes((self._shingles ^ self._signatures[:, None]).ravel())
        postings = order // shape[1]
        ranks = np.arange(len(order))
        list_starts = np.empty(shape, np.int64)
        list_ends = np.empty(shape, np.int64)
        is_repeat = np.empty(shape, bool)
        list_starts.ravel()[order] = np.maximum.accumulate(
            ranks * group_start_mask(keys)
        )
        list_ends.ravel()[order] = np.maximum.accumulate(
            ranks * (is_first := group_start_mask(keys, postings))
        )
        is_repeat.ravel()[order] = ~is_first
        n_earlier = list_ends - list_starts

        # Shingles absent from all earlier runs give an upper bound on similarity, even for the smallest source.
        is_group_start = group_start_mask(self._signatures)
        sizes = _count_flags_per_passage(
            ~is_repeat & (self._shingles != PAD_SHINGLE), width
        )
        rows, passages = np.nonzero(self._open)
        min_sizes = np.minimum.reduceat(sizes, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start)[rows] - 1, passages
        ]
        n_unseen = _count_flags_per_passage((n_earlier == 0) & ~is_repeat, width)[
            rows, passages
        ]
        can_match = (width - n_unseen) / np.maximum(
            min_sizes + n_unseen, width
        ) >= self._matcher.threshold

        first_idx = passages + SLACK
        last_idx = passages + SLACK + width - 1
        rarer_idx = np.where(
            n_earlier[rows, first_idx] <= n_earlier[rows, last_idx], first_idx, last_idx
        )
        pending = np.stack(
            [rows, first_idx, list_starts[rows, rarer_idx], list_ends[rows, rarer_idx]]
        )
        return postings, pending[:, can_match & (n_earlier[rows, rarer_idx] > 0)]

    def _similarities(
        self, rows: np.ndarray, starts: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Compute the Jaccard similarity of each passage to its source.

        A pair scores 0 if a boundary shingle is not shared, or if the two overlap without being identical.
        """
        width = self._matcher.width
        passages, slack_windows = (
            sliding_window_view(self._shingles, size, axis=1)
            for size in (width, 2 * SLACK + 1)
        )
        similarity = np.zeros(len(rows))
        pairs = np.arange(len(rows))
        for boundary in (0, width - 1):
            positions = starts[pairs] + boundary
            source_rows = sources[pairs]
            boundary_shingles = self._shingles[rows[pairs], positions]
            is_shared = self._shingles[source_rows, positions] == boundary_shingles
            mismatches = np.flatnonzero(~is_shared)
            hits = np.flatnonzero(
                slack_windows[source_rows[mismatches], positions[mismatches] - SLACK]
                == boundary_shingles[mismatches, None]
            )
            is_shared[mismatches[hits // slack_windows.shape[2]]] = True
            pairs = pairs[is_shared]
        rows = rows[pairs]
        starts = starts[pairs]
        sources = sources[pairs]
        target = passages[rows, starts]
        source = passages[sources, starts]
        # Two runs can share an anchor, so exclude self-matches.
        distance = self._anchors[rows] - self._anchors[sources]
        is_disjoint = (self._ids[rows] != self._ids[sources]) | (
            distance >= self._matcher.passage_words
        )
        is_allowed = is_disjoint | ((distance > 0) & (target == source).all(axis=1))
        target = target[is_allowed]
        source = source[is_allowed]
        n_union = _count_distinct_shingles(np.hstack([target, source]))
        similarity[pairs[is_allowed]] = (
            _count_distinct_shingles(target)
            + _count_distinct_shingles(source)
            - n_union
        ) / n_union
        return similarity

    def _found(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        sources: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        start_words = (
            self._anchors[rows] + starts - (SLACK + self._matcher.width - 1)
        ).astype(np.int32)
        alignment = [
            self._ids[rows],
            self._ids[sources],
            self._anchors[sources] - self._anchors[rows],
        ]
        names = ["doc_id", "source_doc_id", "shift", "first", "last", "similarity"]
        return pa.record_batch([*alignment, start_words, start_words, scores], names)


def match_open_passages(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield open passages that match an earlier run, given context windows sorted by signature, document and anchor."""
    for batch in _rebatch_by_signature(batches):
        yield from _SignatureGroups(_drop_duplicate_runs(batch), matcher).matches()
