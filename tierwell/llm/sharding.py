"""Split documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes below a set of candidate key boundaries (probes). If no probe is
close enough to a target split point, the interval around it is refined with new probes. The passes
read three numbers per document; the documents are shuffled only once, after finding the splitters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tierwell.errors import InvalidArgumentError
from tierwell.llm.columns import text_or_empty, unwrap_row
from tierwell.session import create_metadata_df
from tierwell.tables.scratch import scratch_folder, materialize_with_metric

ROW_OVERHEAD = 8

_PROBES_PER_PASS = 2**14
_TIE_BITS = 31


class Splitter(NamedTuple):
    """A key boundary with the exact row and byte counts below it.

    The key is a row's sort key followed by its tie-breaker bits, so a boundary can split rows
    that share a sort key.
    """

    key: int
    rows_below: int
    bytes_below: int


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps duplicate texts adjacent but distinct."""
    text_bits = shiftleft(xxhash64(text_or_empty()), 24)
    return text_bits.bitwiseOR(shiftrightunsigned(xxhash64("doc_id"), 40))


def shard(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.002
) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot``, the contiguous row index within the shard.

    Rows are sorted by a bigint ``key`` (default ``content_key``), with nulls treated as 0. A row's
    size is the UTF-8 byte length of its text (0 if null) plus ``ROW_OVERHEAD``. Each shard starts
    within ``tolerance`` times the mean shard size of its target offset, or as close as row
    boundaries allow. Ties are broken by a hash of id and text, so a hot key is spread across shards
    and tasks. Rows with the same key, id and text share a shard but get distinct slots.

    Each shard is sorted as several ranges, so all shuffle partitions are used even with few shards.
    """
    if n_shards < 1:
        raise InvalidArgumentError(f"there must be at least one shard, not {n_shards}")
    spark = docs.sparkSession
    key = content_key() if key is None else coalesce(key.cast("long"), lit(0))
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD
    tie_breaker = shiftrightunsigned(xxhash64("text", "doc_id"), 64 - _TIE_BITS).alias(
        "tie"
    )
    df = docs.select(
        key.alias("key"), tie_breaker, size.alias("size"), struct("*").alias("row")
    )
    ranges_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    splitters = find_splitters(
        df.select("key", "tie", "size"), n_shards * ranges_per_shard, tolerance
    )

    row_offsets = [splitter.rows_below for splitter in splitters]
    range_lookup = [
        (i, i // ranges_per_shard, offset - row_offsets[i - i % ranges_per_shard])
        for i, offset in enumerate(row_offsets)
    ]
    range_lookup = create_metadata_df(
        spark, range_lookup, "range int, shard int, first_slot long"
    )
    position = row_number().over(
        Window.partitionBy("range").orderBy("key", "tie", "row.doc_id")
    )
    ordered = (
        df.withColumn(
            "range", _range_index([splitter.key for splitter in splitters[1:]])
        )
        .repartitionById(len(splitters), "range")
        .join(broadcast(range_lookup), "range")
        .withColumn("slot", col("first_slot") + position - 1)
    )
    return unwrap_row(ordered, {name: col(name) for name in ("size", "shard", "slot")})


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key: Column | None = None
) -> None:
    """Write the result of ``shard`` to a new directory as Parquet, partitioned by shard."""
    ordered = shard(docs, n_shards, key).sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def find_splitters(sizes: DataFrame, n_ranges: int, tolerance: float) -> list[Splitter]:
    """Return the lower bounds of (``key``, ``tie``) ranges with nearly equal total ``size``."""
    summary = struct(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    with scratch_folder(sizes.sparkSession) as folder:
        sizes, (low, high, n_rows, n_bytes) = materialize_with_metric(
            sizes, summary, folder / "sizes"
        )
        if not n_rows:
            return [Splitter(0, 0, 0)] * n_ranges
        targets = np.arange(n_ranges) * (n_bytes / n_ranges)
        max_error = tolerance * n_bytes / n_ranges
        low, high = low << _TIE_BITS, (high + 1) << _TIE_BITS
        candidates = [Splitter(low, 0, 0), Splitter(high, n_rows, n_bytes)]
        while True:
            upper_idx = np.searchsorted(
                [probe.bytes_below for probe in candidates], targets, "right"
            )
            brackets = [(candidates[i - 1], candidates[i]) for i in upper_idx]
            nearest = [
                _nearest_probe(pair, target) for pair, target in zip(brackets, targets)
            ]
            to_refine = {
                (lower.key, upper.key)
                for (lower, upper), best, target in zip(brackets, nearest, targets)
                if abs(best.bytes_below - target) > max_error
                and _is_divisible(lower, upper)
            }
            if not to_refine:
                return nearest
            steps = max(2, _PROBES_PER_PASS // len(to_refine))
            probes = {
                a + (b - a) * step // steps
                for a, b in to_refine
                for step in range(1, steps)
            }
            candidates = sorted(
                set(_compute_histogram(sizes, sorted(probes))).union(*brackets)
            )


def _nearest_probe(probes: tuple[Splitter, Splitter], target: float) -> Splitter:
    return min(probes, key=lambda probe: abs(probe.bytes_below - target))


def _is_divisible(lower: Splitter, upper: Splitter) -> bool:
    return upper.key - lower.key > 1 and upper.rows_below - lower.rows_below > 1


def _range_index(boundaries: Sequence[int]) -> Column:
    """Return the number of sorted boundaries at or below each row's (``key``, ``tie``)."""
    reachable = [
        divmod(bound, 2**_TIE_BITS)
        for bound in boundaries
        if bound >> _TIE_BITS < 2**63
    ]
    split_keys, split_ties = np.array(reachable, np.int64).reshape(-1, 2).T.copy()
    # Replace each key with its rank among the boundaries so the tie-breaker fits in one bigint.
    packed_splits = (split_keys.searchsorted(split_keys) << _TIE_BITS) + split_ties

    @arrow_udf("int")
    def find_range(keys: pa.Array, ties: pa.Array) -> pa.Array:
        left, right = (
            split_keys.searchsorted(keys.to_numpy(), side) for side in ("left", "right")
        )
        packed_idx = packed_splits.searchsorted(
            (left << _TIE_BITS) + ties.to_numpy(), "right"
        )
        return pa.array(np.minimum(packed_idx, right), pa.int32())

    return find_range("key", "tie")


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[Splitter]:
    """Aggregate rows and bytes between probes and return the cumulative totals below each."""
    histogram = np.zeros((len(probes) + 1, 2), np.int64)
    range_totals = sizes.groupBy(_range_index(probes)).agg(count("*"), F.sum("size"))
    for range_idx, n_rows, n_bytes in range_totals.collect():
        histogram[range_idx] = n_rows, n_bytes
    return [
        Splitter(key, *sums)
        for key, sums in zip(probes, histogram.cumsum(axis=0).tolist())
    ]
