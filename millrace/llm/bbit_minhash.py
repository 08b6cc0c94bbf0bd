"""b-bit MinHash signatures (Li and König, WWW 2010) and pairwise document comparison within a tile.

A signature keeps only the lowest bits of each MinHash value, packed into 64-bit words. Two different values collide
in ``b`` bits with probability ``2**-b``, which the similarity estimate corrects for.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    to_list_array,
    flatten_lists,
    lists_to_matrix,
    mix64,
    odd_multipliers,
    sizes_to_offsets,
    slice_by_weight,
    concat_ranges,
    matrix_to_lists,
    rebatch_by_text_size,
)
from millrace.llm.shingles import shingle_sets

_PAIRS_PER_BATCH = 50_000


@dataclass(frozen=True)
class BBitMinHash:
    """Matches sets of ``shingle_words``-word shingles with a Jaccard similarity of at least ``threshold_percent``.

    With the defaults, a pair exactly at the threshold shares no LSH bucket with probability 3e-6, and its estimate is
    ``margin`` standard errors too low with probability about 1e-6. False negatives are far rarer at higher similarity.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    rows_per_band: int = 5
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "The bits kept of a minimum must be a power of two up to 32."
            )

    @property
    def permutations(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows_per_band

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to proceed to exact verification."""
        collision_prob = 2.0**-self.bits
        match_prob = (
            collision_prob + (1 - collision_prob) * self.threshold_percent / 100
        )
        std_error = sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold_percent / 100 - self.margin * std_error

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words."""
        fields_per_word = 64 // self.bits
        low_bits = np.pad(
            minhashes & (2**self.bits - 1),
            [(0, 0), (0, -minhashes.shape[1] % fields_per_word)],
        )
        fields = low_bits.reshape(len(minhashes), -1, fields_per_word) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(fields, axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of packed signatures, correcting for collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**step
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.permutations
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, shingle set digest, packed signature and LSH bucket per band."""
        multipliers = odd_multipliers(self.permutations)
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
            nonempty = np.flatnonzero(np.diff(offsets))
            minhashes = np.zeros((len(batch), self.permutations), dtype=np.uint64)
            minima = [
                np.minimum.reduceat(shingles * multiplier, offsets[nonempty])
                for multiplier in multipliers
            ]
            minhashes[nonempty] = mix64(np.column_stack(minima))
            buckets = minhashes.reshape(len(batch), self.bands, -1).sum(axis=2)
            digests = [
                hashlib.sha256(shingle_set).digest()[:16]
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            list_columns = [
                matrix_to_lists(matrix.view(np.int64))
                for matrix in (self.pack(minhashes), buckets)
            ]
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                pa.array(digests),
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature", "buckets"]
            )

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tile member that is in a candidate pair, with the later members it pairs with as ``partners``."""
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for rows in slice_by_weight(sizes * sizes // 2, _PAIRS_PER_BATCH):
                yield self._screen_tiles(batch[rows], sizes[rows])

    def _screen_tiles(self, tiles: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        members = tiles["members"].flatten()
        ids, components, sides = (
            members.field(name).to_numpy() for name in ("doc_id", "component", "side")
        )
        signatures = lists_to_matrix(members.field("signature")).view(np.uint64)
        buckets = lists_to_matrix(members.field("buckets"))
        tile_indices = np.repeat(np.arange(len(tiles)), sizes)
        member_indices = np.arange(len(members))
        pair_counts = sizes_to_offsets(sizes)[tile_indices + 1] - member_indices - 1
        left = np.repeat(member_indices, pair_counts)
        right = concat_ranges(member_indices + 1, pair_counts)

        is_candidate = (
            self.estimate(signatures[left], signatures[right]) >= self.least_estimate
        )
        is_candidate &= (components[left] != components[right]) & (
            sides[left] != sides[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        # Deduplicate across bands: keep a pair only in the first band where it shares a bucket.
        pair_band = tiles["band"].to_numpy()[tile_indices[left]]
        is_first_band = np.ones(len(left), dtype=bool)
        for band, bucket in enumerate(buckets.T):
            is_first_band &= (band >= pair_band) | (bucket[left] != bucket[right])
        left = left[is_first_band]
        right = right[is_first_band]

        paired_rows = np.union1d(left, right)
        partners = to_list_array(
            ids[right], np.append(np.searchsorted(left, paired_rows), len(left))
        )
        columns = [
            tiles["tile"].take(tile_indices[paired_rows]),
            ids[paired_rows],
            components[paired_rows],
            partners,
        ]
        return pa.record_batch(columns, ["tile", "doc_id", "component", "partners"])

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs by exact Jaccard similarity and yield edges between matched components."""
        for batch in batches:
            edges = np.concatenate(
                [self._confirm_tile(members.values) for members in batch["members"]]
            )
            yield pa.record_batch([edges[:, 0], edges[:, 1]], ["node", "other"])

    def _confirm_tile(self, members: pa.StructArray) -> np.ndarray:
        """Return at most one edge per member, skipping pairs that are already in the same component."""
        ids = members.field("doc_id").to_numpy()
        initial_components = members.field("component").to_numpy()
        partner_ids, partner_offsets = flatten_lists(members.field("partners"))
        partner_rows = np.searchsorted(ids, partner_ids)
        shingles, offsets = shingle_sets(members.field("text"), self.shingle_words)
        distinct, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        last_seen_row = np.full(len(distinct), -1, dtype=np.int32)
        components = initial_components.copy()
        for row in np.flatnonzero(np.diff(partner_offsets)):
            candidates = partner_rows[partner_offsets[row] : partner_offsets[row + 1]]
            candidates = candidates[components[candidates] != components[row]]
            if not len(candidates):
                continue
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = 100 * n_shared >= self.threshold_percent * (
                sizes[row] + sizes[candidates] - n_shared
            )
            matched_components = np.append(
                components[candidates[is_match]], components[row]
            )
            components[np.isin(components, matched_components)] = (
                matched_components.min()
            )
        return np.column_stack([initial_components, components])[
            initial_components != components
        ]
