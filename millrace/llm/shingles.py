"""Vectorised tokenisation and shingling of texts into 64-bit hashes.

Words are split on ASCII whitespace, and A to Z are lowercased before hashing.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    group_start_mask,
    sliding_uint64,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


class Words(NamedTuple):
    """Tokenised texts. Word ``j`` is ``data[starts[j]:ends[j]]``, and ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. Each text is followed by one space in the returned buffer."""
    data, text_offsets = flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_words(words: Words) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks."""
    is_upper = words.data - np.uint8(ord("A")) <= ord("Z") - ord("A")
    chunks = sliding_uint64(
        words.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    )

    def hash_chunks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = (ends - positions).view(np.uint64)
        return mix64(
            (chunks[positions] << (64 - 8 * np.minimum(remaining, 8)))
            ^ (remaining * GOLDEN_GAMMA)
        )

    hashes = hash_chunks(words.starts, words.ends)
    long_indices = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long_indices] + 8
    ends = words.ends[long_indices]
    n_chunks = (ends - starts + 7) >> 3
    tail_hashes = hash_chunks(
        np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks),
        np.repeat(ends, n_chunks),
    )
    hashes[long_indices] += np.diff(
        np.append(np.uint64(0), np.cumsum(tail_hashes))[sizes_to_offsets(n_chunks)]
    )
    return hashes


def shingle_sequences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles in text order, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = sizes_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, dtype=np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift - width]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(combined[concat_ranges(padded_offsets[:-1], sizes)]), sizes_to_offsets(
        sizes
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    shingles, offsets = shingle_sequences(texts, width)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct_indices = np.flatnonzero(group_start_mask(shingles, text_indices))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
