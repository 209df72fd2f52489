"""Document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer of a text's UTF-8 bytes is a closed syncmer if its first or last ``s``-byte substring (s-mer)
has the minimum hash of all its s-mers. Selection depends only on the k-mer, so a k-mer shared by
two texts is selected in both or neither. Consecutive syncmers are at most ``k - s`` bytes apart.

A fingerprint is the Base64-encoded sequence of these anchors, each stored as a four-byte k-mer hash
and a one-byte distance from the previous anchor. A text with no syncmer is hashed whole as a single
anchor, and null text is treated as empty. Fingerprinting and comparison are row-wise and need no
shuffle.

Short texts have too few k-mers to detect overlap, so their fingerprints include additional
dot-separated scales with progressively shorter k-mers. Two texts are compared at their finest
common scale. At that scale, a shared passage of at least three bytes that covers a third of the
longer text is guaranteed to contain a shared anchor.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tierwell.errors import InvalidArgumentError
from tierwell.llm import arrays

ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer scheme. Any shared passage of ``2 * k - s - 1`` bytes has a shared anchor."""

    k: int = 40
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise InvalidArgumentError(
                f"k must exceed s by 1 to 255, and s be positive: {self}"
            )

    @property
    def sure_bytes(self) -> int:
        """The minimum passage length, in bytes, guaranteed to contain an anchor."""
        return 2 * self.k - self.s - 1

    def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``ANCHOR_DTYPE`` records for all texts and per-text offsets into them."""
        data, offsets = arrays.flatten_binary(texts)
        last_smer_offset = self.k - self.s
        smer_hashes = (arrays.hash_ngrams(data, self.s) >> 32).astype(np.uint32)
        min_hashes = arrays.sliding_min(smer_hashes, last_smer_offset + 1)[
            :-last_smer_offset
        ]
        starts = np.flatnonzero(
            (smer_hashes[:-last_smer_offset] == min_hashes)
            | (smer_hashes[last_smer_offset:] == min_hashes)
        )
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        in_bounds = starts + self.k <= offsets[text_idx + 1]
        counts = np.bincount(text_idx[in_bounds], minlength=len(texts))

        no_syncmer_idx = np.flatnonzero(counts == 0)
        insert_idx = arrays.lengths_to_offsets(counts)[no_syncmer_idx]
        lengths = np.insert(
            np.full(in_bounds.sum(), self.k),
            insert_idx,
            np.diff(offsets)[no_syncmer_idx],
        )
        starts = np.insert(starts[in_bounds], insert_idx, offsets[no_syncmer_idx])
        anchor_offsets = arrays.lengths_to_offsets(np.maximum(counts, 1))
        deltas = np.diff(starts, prepend=0)
        deltas[anchor_offsets[:-1]] = starts[anchor_offsets[:-1]] - offsets[:-1]

        records = np.empty(len(starts), ANCHOR_DTYPE)
        records["hash"], records["step"] = (
            arrays.hash_spans(data, starts, lengths) >> 32,
            deltas,
        )
        return records, anchor_offsets


_FINER_SCALES = (Syncmers(16, 6), Syncmers(6, 3), Syncmers(3, 2))


def fingerprint(text: Column, scheme: Syncmers = Syncmers()) -> Column:
    """Compute the fingerprint of the full text. Equal texts have equal fingerprints."""
    scales = [
        scheme,
        *(scale for scale in _FINER_SCALES if scale.sure_bytes < scheme.sure_bytes),
    ]

    @arrow_udf("string")
    def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
        encoded = []
        for chunk in arrays.iter_slices(texts):
            encoded += _encode_fingerprints(chunk, *scales)
        return pa.array(encoded, pa.binary()).view(pa.string())

    return syncmer_fingerprint(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchors, from 0 to 1 (identical).

    Each pair matched by ``align_anchors`` counts as one shared anchor. The result is null if
    either fingerprint is null.
    """

    def compare(
        left_fingerprint: str | None, right_fingerprint: str | None
    ) -> float | None:
        if left_fingerprint is None or right_fingerprint is None:
            return None
        scale = min(left_fingerprint.count("."), right_fingerprint.count("."))
        left_anchors = decode_anchors(left_fingerprint, scale)
        right_anchors = decode_anchors(right_fingerprint, scale)
        num_shared = len(align_anchors(left_anchors, right_anchors))
        return num_shared / (len(left_anchors) + len(right_anchors) - num_shared)

    @arrow_udf("double")
    def syncmer_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(compare, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return syncmer_similarity(left, right)


def decode_anchors(encoded: str, scale: int = 0) -> np.ndarray:
    """Decode one scale of a fingerprint into ``ANCHOR_DTYPE`` records. Scale 0 is the coarsest."""
    return np.frombuffer(base64.b64decode(encoded.split(".")[scale]), ANCHOR_DTYPE)


def align_anchors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the (left, right) byte positions of anchors that match by hash and relative position.

    The n-th occurrence of a hash on one side is paired with its n-th occurrence on the other. A
    pair is kept if its shift is zero or equals another pair's, as when a whole passage has moved.
    """
    (left_hashes, left_positions), (right_hashes, right_positions) = _sort_by_hash(
        left
    ), _sort_by_hash(right)
    occurrence = np.arange(len(left_hashes)) - left_hashes.searchsorted(left_hashes)
    right_idx = right_hashes.searchsorted(left_hashes) + occurrence
    is_match = (right_idx < len(right_hashes)) & (
        right_hashes.take(right_idx, mode="clip") == left_hashes
    )
    pairs = np.array([left_positions[is_match], right_positions[right_idx[is_match]]]).T
    shifts = pairs[:, 1] - pairs[:, 0]
    sorted_shifts = np.sort(shifts)
    shift_counts = sorted_shifts.searchsorted(
        shifts, "right"
    ) - sorted_shifts.searchsorted(shifts)
    return pairs[(shifts == 0) | (shift_counts > 1)]


def _encode_fingerprints(
    texts: pa.Array, scheme: Syncmers, *finer_scales: Syncmers
) -> list[bytes]:
    """Base64-encode each text's anchors, recursively appending finer scales for short texts."""
    records, offsets = scheme.anchors(texts)
    encoded = [base64.b64encode(records[a:b].tobytes()) for a, b in pairwise(offsets)]
    short_text_idx = np.flatnonzero(
        np.diff(arrays.flatten_binary(texts)[1]) < 3 * scheme.sure_bytes
    )
    if finer_scales and len(short_text_idx):
        for index, suffix in zip(
            short_text_idx,
            _encode_fingerprints(texts.take(short_text_idx), *finer_scales),
        ):
            encoded[index] += b"." + suffix
    return encoded


def _sort_by_hash(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors' hashes and byte positions, sorted by hash and then by position."""
    sort_keys = (anchors["hash"].astype(np.int64) << 31) + anchors["step"].cumsum(
        dtype=np.int64
    )
    sort_keys.sort()
    return sort_keys >> 31, sort_keys & (2**31 - 1)
