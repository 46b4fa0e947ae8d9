"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word.

Words are delimited by ASCII whitespace.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from spokehouse.llm.arrays import hash64, group_ids_from_offsets, get_bytes_and_offsets

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_MAX_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Short spans are vectorized, 8 bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = hash64(
        hash64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = hash64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``translation`` is an optional byte translation table applied before tokenizing. Word ``i`` is
    ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``byte_bounds[t]`` and has ``counts[t]``
    words, starting at word ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        self.data, self.byte_bounds = get_bytes_and_offsets(texts)
        if translation:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation), np.uint8
            )
        in_word = ~is_whitespace(self.data)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return group_ids_from_offsets(self.bounds)

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram, at a cost independent of its length."""
        # Polynomial rolling hash mod 2**64. A base congruent to 5 mod 8 is invertible and has the maximum period.
        base = int(hash64(np.array([seed]))[0]) // 8 * 8 + 5
        powers, inverse_powers = (
            np.full(len(self.hashes), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self.hashes * powers).cumsum()]
        )
        return hash64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )
