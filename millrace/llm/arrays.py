"""NumPy helpers for vectorized processing of texts or lists stored as flat values plus offsets.

``offsets`` always has one entry more than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch, small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer. Each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by any of them permutes fixed-width integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_start[1:])
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def recurs(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_start = group_start_mask(sorted_values)
    return ~(is_start & np.roll(is_start, -1))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort signed 64-bit hashes in ascending order and return them with their original indices.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its hash.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    indices = hashes & ~index_mask
    indices |= np.arange(len(hashes))
    indices.sort()
    indices &= index_mask
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, indices
    # Fall back to argsort: some hashes differ only in the low bits that the indices overwrote.
    order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[order], indices[order]


def min_pair_per_group(
    is_start: np.ndarray, major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum (major, minor) pair of each row's group. Groups are contiguous and begin at ``is_start``."""
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    min_major = np.minimum.reduceat(major, starts)[group_ids]
    return (
        min_major,
        np.minimum.reduceat(
            np.where(major == min_major, minor, np.iinfo(minor.dtype).max), starts
        )[group_ids],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, count=texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each numeric list as one binary value, which Spark copies in bulk rather than element by element."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary(lists: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and offsets. Inverse of ``to_binary_array``."""
    data, offsets = flatten_strings(lists)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list array. Inverse of ``lists_to_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        group_start_mask(sizes_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches of about ``size`` bytes of text."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_weight(
                pc.binary_length(batch[column]).to_numpy(), size
            )
        )
