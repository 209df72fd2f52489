"""Find maximal repeats among the text pieces assigned to one task.

Suffixes are sorted, adjacent ones are compared to build the longest common prefix (LCP) array, and
one stack-based scan traverses the LCP interval tree bottom-up (Abouelhoda, Kurtz and Ohlebusch,
2004). An interval contains all occurrences of a string that cannot be extended to the right. It is
a maximal repeat if it is also left-diverse: the bytes preceding its occurrences are not all equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierwell.llm import arrays

# Sentinel for the preceding byte when it differs between occurrences or a piece starts here.
DIVERSE = -1


class RepeatMembers(NamedTuple):
    """Parallel arrays with an entry for each repeat and piece containing it, ordered by repeat."""

    repeat: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    pieces: pa.Array,
    cores: np.ndarray,
    core_offsets: np.ndarray,
    is_repeated: np.ndarray,
    min_length: int,
) -> RepeatMembers:
    """Return the maximal repeats of at least ``min_length`` bytes in deduplicated pieces.

    Piece ``i`` contains the core ``cores[i]`` at byte ``core_offsets[i]``, and equal strings of
    ``min_length`` bytes must lie at the same offset from equal cores. A piece flagged in
    ``is_repeated`` counts as a repeat of itself.
    """
    data, bounds = arrays.flatten_binary(pieces)
    lengths = np.diff(bounds)
    piece, offset = arrays.ragged_indices(lengths - min_length + 1)
    left_bytes = np.where(
        offset > 0, data[bounds[piece] + offset - 1].astype(np.int16), DIVERSE
    )

    width = int(lengths.max())
    core = np.unique(cores, return_inverse=True)[1]
    candidates = np.flatnonzero(
        _can_begin_repeat((core * width + core_offsets)[piece] - offset, left_bytes)
    )
    duplicates = np.flatnonzero((offset == 0) & is_repeated[piece])
    is_duplicate = np.arange(len(candidates) + len(duplicates)) >= len(candidates)
    piece, offset, left_bytes = (
        arr[np.append(candidates, duplicates)] for arr in (piece, offset, left_bytes)
    )

    order, lcp = _build_suffix_array(data, lengths, piece, offset)
    lcp[lcp < min_length] = 0
    has_match = (lcp > 0) | (np.roll(lcp, 1) > 0)
    order, lcp = order[has_match], lcp[has_match]
    intervals = left_diverse_intervals(lcp.tolist(), left_bytes[order].tolist())
    length, start, end = np.fromiter(intervals, np.dtype((np.int64, 3))).T

    repeat, rank = arrays.ragged_indices(end - start)
    suffix = order[start[repeat] + rank]
    repeat = repeat[~is_duplicate[suffix]]
    suffix = suffix[~is_duplicate[suffix]]
    return RepeatMembers(repeat, length[repeat], piece[suffix], offset[suffix])


def left_diverse_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start and end of each LCP interval whose preceding bytes differ.

    ``lcp[i]`` is the prefix length that sorted suffix ``i`` shares with the next (0 for the last),
    and ``left_bytes[i]`` is the byte that precedes it.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (depth, left) in enumerate(zip(lcp, left_bytes)):
        start = rank
        while stack[-1][0] > depth:
            length, start, interval_left = stack.pop()
            if left != interval_left:
                left = DIVERSE
            if left == DIVERSE:
                yield length, start, rank + 1
        if stack[-1][0] < depth:
            stack.append([depth, start, left])
        elif stack[-1][2] != left:
            stack[-1][2] = DIVERSE


def _can_begin_repeat(position: np.ndarray, left_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that may be left-maximal.

    If all suffixes at the same offset from a core follow the same byte, none is left-maximal.
    """
    reference = np.empty(position.max() + 1, left_bytes.dtype)
    reference[position] = left_bytes
    is_diverse = np.zeros(len(reference), bool)
    is_diverse[
        position[(left_bytes != reference[position]) | (left_bytes == DIVERSE)]
    ] = True
    return is_diverse[position]


def _build_suffix_array(
    data: np.ndarray, lengths: np.ndarray, piece: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next."""
    width = int(lengths.max())
    padded = np.zeros((len(lengths), 2 * width), np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data
    windows = sliding_window_view(padded, width, axis=1)

    # Sort shorter suffixes first: padding makes them tie with ones that continue with zero bytes.
    suffix_lengths = lengths[piece] - offset
    order = np.argsort(suffix_lengths, kind="stable")
    sort_keys = windows[piece[order], offset[order]].view(f"S{width}").ravel()
    order = order[np.argsort(sort_keys, kind="stable")]
    del sort_keys

    suffixes = windows[piece[order], offset[order]]
    suffix_lengths = suffix_lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.append(
        np.minimum(lcp, np.minimum(suffix_lengths[1:], suffix_lengths[:-1])), 0
    )
