"""Vectorised utilities for Arrow batches of text: slicing, word splitting and hashing.

Ragged data is stored as a flat array plus ``offsets``: item ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import string
from collections.abc import Container, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**17

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_byte_class(byte_values: Container[int]) -> bytes:
    """Build a 256-entry membership lookup table for ``in_byte_class``."""
    return bytes(value in byte_values for value in range(256))


# Byte classes that define a word. Both include every byte of a non-ASCII character.
NON_WHITESPACE = make_byte_class(set(range(256)) - set(string.whitespace.encode()))
LETTERS = make_byte_class({*string.ascii_letters.encode(), *range(128, 256)})


def in_byte_class(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise even idle workers stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a possibly chunked column as a single contiguous array."""
    if not isinstance(values, pa.ChunkedArray):
        return values
    return values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes or elements, never splitting a string or list."""
    starts = lengths_to_offsets(get_lengths(values) + 1)[:-1]
    for start, end in pairwise(find_run_offsets(starts // target_size)):
        yield combine_chunks(values[start:end])


def flatten_binary(
    values: pa.Array, dtype: object = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of a string or binary array, treating nulls as empty."""
    values = combine_chunks(values).cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets. Inverse of ``flatten_binary``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress_items(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each item into a Zstandard frame, which adds only nine bytes to a tiny item."""
    codec = pa.Codec("zstd", 3)
    frames = [
        codec.compress(data[a:b], asbytes=True) for a, b in pairwise(offsets.tolist())
    ]
    return pa.array(frames, pa.binary())


def decompress_items(frames: pa.Array, dtype: object = np.uint8) -> np.ndarray:
    """Decompress frames produced by ``compress_items`` into one flat array."""
    with pa.input_stream(
        pa.py_buffer(flatten_binary(frames)[0]), compression="zstd"
    ) as stream:
        return np.frombuffer(stream.read(), dtype)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and the position within that item for each element of ragged data."""
    item_idx = np.repeat(np.arange(len(lengths)), lengths)
    return item_idx, np.arange(len(item_idx)) - lengths_to_offsets(lengths)[item_idx]


def extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy the given spans of ``data`` into a binary array."""
    offsets = lengths_to_offsets(lengths)
    return to_binary_array(
        data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)],
        offsets,
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, word lengths and per-text offsets into those two arrays."""
    in_word = in_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span that depends only on its bytes."""
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    span_idx, chunk_idx = ragged_indices(chunk_counts)
    remaining = lengths[span_idx] - 8 * chunk_idx
    chunks = (
        _uint64_windows(data)[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(chunks + (remaining + 1).astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-byte n-gram at each position, zero-padded at the end."""
    windows = _uint64_windows(data, size + 8).copy()
    hashes = np.full(len(data), GOLDEN_RATIO_64)
    for offset in range(0, size, 8):
        hashes ^= (
            windows[offset : offset + len(data)]
            & _LOW_BYTE_MASKS[min(size - offset, 8)]
        )
        hashes ^= hashes >> 32
        hashes *= _MULTIPLIERS[0]
    return hashes


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, truncating windows at the end."""
    minima = np.concatenate(
        [values, np.full(window_size - 1, np.iinfo(values.dtype).max, values.dtype)]
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima


def _uint64_windows(data: np.ndarray, padding: int = 8) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(padding, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
