"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014), computing longest common prefixes (LCPs) and skipping resolved rows as in
Egidi and Manzini (2017). It reads only the shard BWTs and never compares suffixes across shards.

Symbols are small integers. ``SEPARATOR`` terminates each string and never matches any symbol, including itself.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import group_start_mask, sizes_to_offsets

SEPARATOR = 0
# Two ranks and a position must fit in one sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1


class MergedSuffixOrder(NamedTuple):
    """The global suffix order across all shards.

    ``interleave`` maps each merged row to its row in the concatenated shards, so indexing the concatenated BWTs
    with it gives the merged BWT. ``common_prefixes`` is the LCP array: the number of leading symbols that each
    row's suffix shares with the previous one, capped at the merge depth.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray


def _is_tied(group_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has more than one row."""
    tied = ~group_starts
    tied[:-1] |= ~group_starts[1:]
    return tied


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard may have {MAX_SHARD_SYMBOLS} symbols, not {size}.")
    index_bits = size.bit_length()
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    depth = (63 - index_bits) // symbol_bits
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(depth, dtype=np.int64)]
    )
    keys = padded[:size].copy()
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffixes = np.empty(size, dtype=np.int64)
    ranks = np.zeros(size + 1, dtype=np.int64)
    rows = starts = np.arange(size)
    while len(rows):
        packed = np.sort(keys << index_bits | starts)
        starts = packed & ((1 << index_bits) - 1)
        group_starts = group_start_mask(packed >> index_bits)
        suffixes[rows] = starts
        ranks[starts] = np.maximum.accumulate(rows * group_starts) + 1
        tied = np.flatnonzero(_is_tied(group_starts))
        rows, starts = rows[tied], starts[tied]
        keys = ranks[starts] << index_bits | ranks[np.minimum(starts + depth, size)]
        depth *= 2
    return suffixes


def transform(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the BWT (the symbol preceding each suffix) of a shard that ends in a separator."""
    return symbols[suffixes - 1]


def _lf_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row of the same shard whose suffix starts one symbol earlier (the LF mapping)."""
    offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    lf = np.empty(offsets[-1], dtype=np.int64)
    for bwt, offset in zip(bwts, offsets, strict=False):
        lf[offset + np.argsort(bwt, kind="stable")] = np.arange(
            offset, offset + len(bwt)
        )
    return lf


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedSuffixOrder:
    """Merge shard BWTs, ordering suffixes by their first ``depth`` symbols and then by shard row.

    The interleave starts as the concatenation of the shards. Each pass stable-sorts the rows by BWT symbol, which
    prepends one symbol to the prefix they are sorted by. Rows with equal prefixes form a block, and the pass in
    which a block splits gives the LCP at the new boundary. A row in a singleton block is resolved and takes part
    in only one more pass.
    """
    bwt_symbols = np.concatenate(bwts)
    lf = _lf_mapping(bwts)
    order = np.argsort(bwt_symbols, kind="stable")
    interleave = lf[order]
    first_symbols = bwt_symbols[order]
    is_boundary = group_start_mask(first_symbols) | (first_symbols == SEPARATOR)
    lcp = np.where(is_boundary, 0, depth)

    positions = np.arange(len(bwt_symbols))
    rows = interleave.copy()
    is_active = np.ones(len(bwt_symbols), dtype=bool)
    for length in range(1, depth):
        block_ids = is_boundary.astype(np.int32).cumsum(dtype=np.int32)
        tied = _is_tied(is_boundary)
        resolved = (~tied).nonzero()[0]
        if len(resolved) == len(rows):
            break
        interleave[positions[resolved]] = rows[resolved]
        is_active[rows[resolved]] = False
        positions = positions[tied]
        is_boundary = is_boundary[tied]

        lf_rows = lf.take(rows)
        symbol_order = bwt_symbols.take(rows).argsort(kind="stable")
        symbol_order = symbol_order[is_active.take(lf_rows).take(symbol_order)]
        rows = lf_rows.take(symbol_order)
        splits = (
            group_start_mask(block_ids.take(symbol_order)) & ~is_boundary
        ).nonzero()[0]
        lcp[positions[splits]] = length
        is_boundary[splits] = True
    interleave[positions] = rows
    return MergedSuffixOrder(interleave, lcp)


def later_occurrences(
    positions: np.ndarray, lcp: np.ndarray, length: int
) -> np.ndarray:
    """Return all ``positions`` except the smallest in each interval of rows sharing a prefix of ``length`` symbols."""
    interval_starts = lcp < length
    repeated = np.flatnonzero(_is_tied(interval_starts))
    positions = positions[repeated]
    interval_starts = interval_starts[repeated]
    min_positions = np.minimum.reduceat(positions, np.flatnonzero(interval_starts))
    return positions[positions != min_positions[np.cumsum(interval_starts) - 1]]
