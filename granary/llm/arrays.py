"""Vectorized helpers for processing a batch of texts as flat arrays instead of row by row."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead counted toward the slice size, so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64

# Word hashing is vectorized, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `max_bytes` excluding its first text.

    `texts` must not contain nulls.
    """
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    split_indices = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, with the total length as the last offset."""
    _, offsets, data = (
        binary_array := pa.concat_arrays([texts]).cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary_array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in order, and the word count of each text.

    Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    starts, ends, _ = find_byte_runs(is_word_byte, is_word_byte, offsets)
    lengths = ends - starts
    read_uint64 = make_byte_reader(data)
    hashes = mix64(read_uint64(starts, lengths)) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            mix64(hashes[pending])
            ^ read_uint64(starts[pending] + byte_offset, lengths[pending] - byte_offset)
        )
        pending = pending[lengths[pending] > byte_offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending
    ]
    return hashes, np.diff(np.searchsorted(starts, offsets))


def find_byte_runs(
    is_included: np.ndarray, is_mergeable: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of included bytes, and a mask of the positions where a run continues.

    Adjacent bytes belong to the same run if both are mergeable and there is no text boundary between them.
    """
    is_continuation = np.zeros(len(is_included) + 1, bool)
    is_continuation[1:-1] = is_mergeable[1:] & is_mergeable[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(is_included & ~is_continuation[:-1]),
        np.flatnonzero(is_included & ~is_continuation[1:]) + 1,
        is_continuation,
    )


def make_byte_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads up to the first eight bytes of each (start, length) range as a uint64."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    return lambda starts, lengths: uint64_view[starts] & _LEADING_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts. Sorts `values` in place."""
    values.sort()
    return run_length_encode(values)


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `values` split at `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    hashes = hashes ^ (hashes >> np.uint64(30))
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes
