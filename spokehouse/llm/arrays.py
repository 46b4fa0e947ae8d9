"""NumPy helpers for ragged arrays, stored as a flat array split into groups by ascending ``offsets``."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the finaliser's multipliers and the state increment.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. The mapping is bijective for a given seed."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Empty groups sum to 0."""
    return np.diff(offsets_from_sizes(values)[offsets])


def weighted_min_hash(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Sample one key per group with probability proportional to its weight. Groups must be non-empty.

    The probability that two groups sample the same key approximates their weighted Jaccard similarity.
    """
    priorities = -np.log((hash64(keys, seed) >> 11) / 2**53 + 2**-54) / weights
    group_min = np.repeat(
        np.minimum.reduceat(priorities, offsets[:-1]), np.diff(offsets)
    )
    min_indices = np.flatnonzero(priorities == group_min)
    return keys[min_indices[np.searchsorted(min_indices, offsets[:-1])]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap each group's bytes as an Arrow binary value, without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
