"""Compact windows (Peng, Wang and Deng, SIGMOD 2023): a compact encoding of the min-hashes of all passages in a text.

Each shingle of a text is a token. For a given hash function, the token with the minimum hash is the root of a Cartesian
tree, and the intervals to its left and right are its subtrees. A node and its interval form a *compact window*: every
passage in the interval that contains the node has the node's min-hash. Only intervals at least one passage long are
kept, about two per passage length. An interval join of the windows of several hash functions produces *runs*:
ranges of passages that share a signature.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    group_start_mask,
    flatten_binary,
    mix64,
    odd_multipliers,
    slice_by_weight,
    concat_ranges,
    sort_hashes,
    rebatch_by_text_size,
)
from millrace.llm.shingles import shingle_sequences

# Maximum misalignment, in words, between a passage boundary and its source due to insertions and deletions.
SLACK = 5
# Padding value for positions before the start and after the end of a source.
PAD_SHINGLE = 0

_LOW_32_MASK = 2**32 - 1
_SHINGLES_PER_BATCH = 50_000


def pad_shingles(
    shingles: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both sides of each text with ``pad_width`` ``PAD_SHINGLE`` values. Return int64 shingles and text offsets."""
    padded_offsets = offsets + pad_width * np.arange(1, len(offsets) + 1)
    padded = np.full(padded_offsets[-1], PAD_SHINGLE, dtype=np.int64)
    padded[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = shingles.view(
        np.int64
    )
    return padded, padded_offsets[:-1]


def _nearest_smaller_indices(
    hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each hash, the indices of the previous smaller-or-equal hash and the next strictly smaller hash.

    If there is none within ``max_distance``, the returned index is farther away than that and may be out of bounds.
    """
    steps = [1 << level for level in range(max(max_distance, 1).bit_length())]
    padding = np.full(2 * steps[-1], _LOW_32_MASK, dtype=hashes.dtype)
    sparse_table = [np.concatenate([padding, hashes, padding])]
    for step in steps[:-1]:
        sparse_table.append(
            np.minimum(sparse_table[-1][:-step], sparse_table[-1][step:])
        )
    starts = np.arange(len(padding), len(padding) + len(hashes))
    ends = starts + 1
    for step, minima in zip(steps[::-1], sparse_table[::-1], strict=True):
        starts -= (minima.take(starts - step) > hashes) * step
        ends += (minima.take(ends) >= hashes) * step
    return starts - (len(padding) + 1), ends - len(padding)


class TokenTrees:
    """Cartesian trees over the concatenated shingles of a batch of texts, for any number of hash functions."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._tokens = (shingles >> 32).astype(np.uint32)
        self._remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(shingles))
        ).astype(np.int32)

    def windows(
        self, multiplier: int, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, centre and end of each node that spans at least ``width`` tokens, sorted by centre.

        A token is hashed by multiplying it by the odd ``multiplier``. Ties go to the leftmost token. A node's interval
        is bounded by its ancestors, which also span at least ``width`` tokens, so cost is independent of tree depth.
        """
        centres, hashes = self._passage_minima(multiplier, width)
        counts = np.diff(np.searchsorted(centres, self._offsets))
        left, right = _nearest_smaller_indices(hashes, int(counts.max(initial=0)))
        bounds = np.concatenate([[-1], centres, self._offsets[-1:]])
        starts = np.maximum(
            bounds.take(left + 1, mode="clip") + 1,
            np.repeat(self._offsets[:-1], counts),
        )
        return (
            starts,
            centres,
            np.minimum(
                bounds.take(right + 1, mode="clip"),
                np.repeat(self._offsets[1:], counts),
            ),
        )

    def _passage_minima(
        self, multiplier: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the sliding-window minima over ``width`` tokens within each text."""
        minima = hashes = self._tokens * np.uint32(multiplier & _LOW_32_MASK)
        levels, window_size = [], 1
        while window_size < width:
            step = min(window_size, width - window_size)
            levels.append((minima, step))
            minima = np.minimum(minima[:-step], minima[step:])
            window_size += step
        is_passage = self._remaining[: len(minima)] >= width
        is_new_min = group_start_mask(minima)
        # When the minimum slides out of the window, an equal token can become the new minimum.
        is_new_min[1:] |= (~is_passage | (hashes[: len(minima)] == minima))[:-1]
        positions = np.flatnonzero(is_new_min & is_passage)
        minima = minima.take(positions)
        for level_minima, step in reversed(levels):
            positions += (level_minima.take(positions) != minima) * step
        return positions, minima


def _content_hashes(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of the ``width`` shingles at each start position."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + shingles[starts + offset]
    return hashes.view(np.int64)


def _distinct_counts(occurrences: np.ndarray, size: int, width: int) -> np.ndarray:
    """Count the distinct codes in each sliding window of ``width`` positions that starts below ``size``.

    ``occurrences`` must be sorted. Each packs a code into the high 32 bits and its position into the low 32 bits.
    """
    positions = occurrences & _LOW_32_MASK
    # Count an occurrence only in windows that do not also contain the previous occurrence of its code.
    n_windows = np.minimum(np.diff(occurrences, prepend=-width), width)
    increments = np.bincount(
        np.maximum(positions - n_windows + 1, 0), minlength=size + 1
    )
    return np.cumsum(increments - np.bincount(positions + 1, minlength=size + 1))[:size]


@dataclass(frozen=True)
class PassageMatcher:
    """Matches passages of ``passage_words`` words whose shingle sets have Jaccard similarity of at least ``threshold``.

    Two passages are a candidate pair if their min-hashes agree on all ``hashes_per_band`` functions in at least one of
    the LSH ``bands``. With the defaults, the false negative rate is 3 in 10,000 for pairs exactly at the threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 8
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if self.passage_words <= self.shingle_words:
            raise ValueError("A passage must be longer than a shingle.")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each band's runs: ``count`` passages from word ``first`` that share a ``signature`` and an ``anchor``.

        The anchor is the position of the band's first min-hash. If a run exactly repeats the previous run, its
        ``period`` is the distance between the two. Otherwise it is 0.
        """
        multipliers = (
            (odd_multipliers(self.bands * self.hashes_per_band) & _LOW_32_MASK)
            .reshape(self.bands, -1)
            .tolist()
        )
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sequences(batch["text"], self.shingle_words)
            trees = TokenTrees(shingles, offsets)
            for band, band_multipliers in enumerate(multipliers):
                windows = [
                    trees.windows(multiplier, self.width)
                    for multiplier in band_multipliers
                ]
                signatures, anchors, starts = self._join_intervals(
                    shingles, windows, band
                )
                rows = np.searchsorted(offsets, starts, side="right") - 1
                counts = (
                    np.minimum(
                        np.append(starts[1:], len(shingles)),
                        offsets[rows + 1] - self.width + 1,
                    )
                    - starts
                )
                periods = self._periods(shingles, signatures, anchors, starts, counts)
                int_cols = [
                    np.full(len(rows), band),
                    anchors - offsets[rows],
                    starts - offsets[rows],
                    counts,
                    periods,
                ]
                columns = [
                    signatures.view(np.int64),
                    batch["doc_id"].take(rows),
                    *np.array(int_cols, dtype=np.int32),
                ]
                yield pa.record_batch(
                    columns,
                    [
                        "signature",
                        "doc_id",
                        "band",
                        "anchor",
                        "first",
                        "count",
                        "period",
                    ],
                )

    def _join_intervals(
        self, shingles: np.ndarray, windows: list[tuple], band: int
    ) -> tuple[np.ndarray, ...]:
        """Intersect the ranges of passage starts covered by each hash function's compact windows."""
        range_starts = [
            np.maximum(starts, centres - self.width + 1)
            for starts, centres, _ in windows
        ]
        merged = np.sort(
            np.concatenate(
                [starts << 32 | hash_id for hash_id, starts in enumerate(range_starts)]
            )
        )
        run_starts = merged >> 32
        hash_ids = merged & _LOW_32_MASK
        group_ends = np.flatnonzero(np.roll(group_start_mask(run_starts), -1))
        run_starts = run_starts[group_ends]
        argmins = [
            centres[np.cumsum(hash_ids == i)[group_ends] - 1]
            for i, (_, centres, _) in enumerate(windows)
        ]
        signatures = np.full(len(run_starts), band, dtype=np.uint64)
        for positions in argmins:
            signatures = mix64(signatures + shingles[positions])
        is_run_start = group_start_mask(signatures, argmins[0])
        return (
            signatures[is_run_start],
            argmins[0][is_run_start],
            run_starts[is_run_start],
        )

    def _periods(
        self, shingles: np.ndarray, signatures: np.ndarray, *run_columns: np.ndarray
    ) -> np.ndarray:
        anchors, starts, counts = run_columns
        periods = np.zeros(len(starts), dtype=np.int64)
        lags = np.diff(anchors)
        may_repeat = (
            (signatures[1:] == signatures[:-1])
            & (np.diff(starts) == counts[:-1])
            & (lags <= counts[:-1])
        )
        runs = np.flatnonzero(may_repeat) + 1
        lags = lags[runs - 1]
        spans = counts[runs] + self.width - 1
        # Consecutive repeats overlap, so each compares only the shingles before the start of the next one.
        has_next = ~np.roll(group_start_mask(runs - np.arange(len(runs)), lags), -1)
        sizes = np.where(has_next, counts[runs], spans)
        positions = concat_ranges(starts[runs], sizes)
        offsets = np.cumsum(sizes) - sizes
        cum_mismatches = np.append(
            0,
            np.cumsum(
                shingles[positions] != shingles[positions - np.repeat(lags, sizes)]
            ),
        )
        periods[runs] = lags * (
            cum_mismatches[offsets + spans] == cum_mismatches[offsets]
        )
        return periods

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each passage in a candidate's ``shingles`` with the aligned passage in ``source_shingles``.

        Both columns are encoded with ``to_binary_array``. Each range of matching passages yields one row with its
        minimum ``similarity``. Each unmatched passage between ``settle_first`` and ``settle_last`` yields one row with
        its ``content`` hash.
        """
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["shingles"]).to_numpy() // 8, _SHINGLES_PER_BATCH
            ):
                yield from self._verify_candidates(batch[chunk])

    def _verify_candidates(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = flatten_binary(batch["shingles"], np.int64)
        padded_source, source_offsets = flatten_binary(
            batch["source_shingles"], np.int64
        )
        aligned_positions = concat_ranges(source_offsets[:-1] + SLACK, np.diff(offsets))
        source = padded_source[aligned_positions]
        counts = np.diff(offsets) - self.width + 1
        starts = concat_ranges(offsets[:-1], counts)
        rows = np.repeat(np.arange(len(batch)), counts)

        is_shared = shingles == source
        cum_mismatches = np.append(0, np.cumsum(~is_shared))
        mismatches = np.flatnonzero(~is_shared)
        is_equal = cum_mismatches[starts + self.width] == cum_mismatches[starts]
        similarity = np.ones(len(starts))
        unequal = np.flatnonzero(~is_equal)
        similarity[unequal] = self._similarities(shingles, source, starts[unequal])
        targets = shingles[mismatches]
        search_starts = aligned_positions[mismatches] - SLACK
        is_shared[mismatches] = np.any(
            [
                targets == padded_source[i:].take(search_starts)
                for i in range(2 * SLACK + 1)
            ],
            axis=0,
        )
        is_match = (
            (similarity >= self.threshold)
            & is_shared[starts]
            & is_shared[starts + self.width - 1]
        )
        # Overlap alone makes passages similar, so overlapping passages must match exactly.
        is_match &= is_equal | ~batch["overlaps"].to_numpy(zero_copy_only=False)[rows]

        start_words = (batch["first"].to_numpy()[rows] + starts - offsets[rows]).astype(
            np.int32
        )
        first_idx = np.flatnonzero(group_start_mask(is_match, rows))
        last_idx = np.append(first_idx[1:], len(starts)) - 1
        min_similarity = np.minimum.reduceat(similarity, first_idx)
        matched = is_match[first_idx]
        yield _build_match_results(
            batch,
            rows[first_idx[matched]],
            start_words[first_idx[matched]],
            start_words[last_idx[matched]],
            min_similarity[matched],
            None,
        )
        in_settle_range = (start_words >= batch["settle_first"].to_numpy()[rows]) & (
            start_words <= batch["settle_last"].to_numpy()[rows]
        )
        unmatched = np.flatnonzero(in_settle_range & ~is_match)
        hashes = _content_hashes(
            shingles.view(np.uint64), starts[unmatched], self.width
        )
        yield _build_match_results(
            batch,
            rows[unmatched],
            start_words[unmatched],
            start_words[unmatched],
            None,
            hashes,
        )

    def _similarities(
        self, shingles: np.ndarray, source: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of the ``width`` shingles at each of the ascending ``starts``."""
        # Sort only the shingles of these passages. Each passage contributes those before the next passage's start.
        sizes = np.minimum(np.diff(starts, append=len(shingles)), self.width)
        positions, starts = concat_ranges(starts, sizes), np.cumsum(sizes) - sizes
        sorted_hashes, order = sort_hashes(
            np.column_stack([shingles[positions], source[positions]]).ravel()
        )
        occurrences = np.cumsum(group_start_mask(sorted_hashes)) << 32 | order >> 1
        is_target = order & 1 == 0
        is_present = is_target | (sorted_hashes != PAD_SHINGLE)
        subsets = (
            occurrences.compress(mask)
            for mask in (is_target, is_present & ~is_target, is_present)
        )
        n_target, n_source, n_union = (
            _distinct_counts(subset, len(positions), self.width)[starts]
            for subset in subsets
        )
        return (n_target + n_source - n_union) / n_union


def _build_match_results(
    candidates: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray | None
) -> pa.RecordBatch:
    results = candidates.select(["doc_id", "source_doc_id", "shift"]).take(rows)
    types = {
        "first": pa.int32(),
        "last": pa.int32(),
        "similarity": pa.float64(),
        "content": pa.int64(),
    }
    for (name, dtype), values in zip(types.items(), columns, strict=True):
        results = results.append_column(
            name,
            pa.nulls(len(rows), dtype) if values is None else pa.array(values, dtype),
        )
    return results
