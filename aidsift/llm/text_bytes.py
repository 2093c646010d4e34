"""Word tokenization and hashing directly on Arrow buffers, without creating Python strings."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that the working arrays for one slice fit in the CPU cache.
SLICE_BYTES = 2**19
# Inserted between texts so that computations over neighbouring bytes never span two texts.
_PADDING = b" " * 16
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; the words of text ``t`` start at index ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        first_block = blocks[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_block + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = blocks[self.starts[pending] + offset] & _PREFIX_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of at most ``max_bytes``, excluding each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + len(_PADDING)
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_utf8_buffer(texts: pa.Array, gap: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Return a column's bytes and offsets, with ``gap`` after each text. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if gap:
        empty, separator = (pa.scalar(value, pa.large_binary()) for value in (b"", gap))
        texts = pc.binary_join_element_wise(texts, empty, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy binary array, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z first if ``lower`` is set."""
    data, offsets = to_utf8_buffer(texts, _PADDING)
    if lower:
        data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2].copy(), edges[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend each polynomial sequence hash by one item."""
    return hashes * _HASH_MULTIPLIER + items


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run delimited by ``bounds``, which must cover all values. Empty runs sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def lag_within_runs(values: np.ndarray, positions: np.ndarray, lag: int) -> np.ndarray:
    """Return the value ``lag`` positions earlier in the same run, or 0 if there is none."""
    return np.roll(values, lag) * (positions >= lag)
