"""Hash-partition documents into blocks of a few megabytes for corpus-wide lookups.

A corpus has hundreds of words, shingles or anchors per document. Shuffling a row for each would
move many times the corpus size, and hot keys would cause skew. Instead, a block emits each of its
distinct keys once and receives the results in a second pass over the same shuffle. A document's
block is determined by its content, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tierwell.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    release_memory,
    find_run_offsets,
    combine_chunks,
)

BLOCK_BYTES = 4 * 2**20
PACK_SCHEMA = "block int, pack binary"

# A small corpus is still spread across cores, in blocks of at least this size.
_MIN_BLOCK_BYTES = 2**18

# Hashes are counted by bucket plus a suffix of this many bytes. There is one bucket per block, so
# the collision rate is about one in a million at any corpus size.
_HASH_SUFFIX_BYTES = 5
_HASH_SUFFIX_BITS = 8 * _HASH_SUFFIX_BYTES
_HASH_COUNTS_SCHEMA = "block int, bucket int, tails binary, counts binary"

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Rows stored as compressed Arrow IPC streams (packs), each labelled with its block id."""

    packs: DataFrame
    count: int

    @classmethod
    def deal(
        cls, df: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES
    ) -> Blocks:
        """Hash-partition rows with the columns ``key``, ``doc_id`` and ``text`` by key.

        Rows are deduplicated by key, keeping the lowest id and storing the row count in ``copies``.
        Deduplication starts before the shuffle, so duplicates cannot skew block sizes.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
            1,
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pack_rows(_deduplicate_by_key(pa.table(batch)).sort_by("block"))
            release_memory()

        block_id = pmod(xxhash64("key"), lit(num_blocks)).cast("int").alias("block")
        labelled_df = df.select(
            block_id, "key", "doc_id", "text", lit(1).alias("copies")
        )
        return cls(labelled_df.mapInArrow(pack_batches, PACK_SCHEMA), num_blocks)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each block."""
        return self.packs.groupBy("block").applyInArrow(
            lambda packs: _process_block(func, packs), schema
        )

    def join(
        self,
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` on ``block`` and apply ``func`` to each pair of groups."""
        cogrouped = self.packs.groupBy("block").cogroup(lookup_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda packs, lookup: _process_block(func, packs, lookup), schema
        )

    def map_with_counts(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``hash_fn`` over all blocks, then apply ``func`` per block.

        ``func`` also receives a function that maps the block's hashes to their corpus-wide counts.
        """
        num_buckets = self.count

        def count_block_hashes(rows: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                _to_bucketed_keys(hash_fn(rows), num_buckets), return_counts=True
            )
            offsets = find_run_offsets(keys >> _HASH_SUFFIX_BITS)
            block_ids = pa.repeat(rows["block"][0], len(offsets) - 1)
            return _encode_hash_counts(
                block_ids, keys, counts.astype(np.uint32), offsets
            )

        def merge_counts(partial_counts: pa.Table) -> pa.Table:
            keys, offsets = _decode_keys(partial_counts)
            codes, _ = pd.factorize(keys)
            totals = np.bincount(
                codes, flatten_binary(partial_counts["counts"], np.uint32)[0]
            )[codes]
            is_repeated = totals > 1
            filtered_offsets = lengths_to_offsets(is_repeated)[offsets]
            block_ids = partial_counts["block"].filter(np.diff(filtered_offsets) > 0)
            return _encode_hash_counts(
                block_ids,
                keys[is_repeated],
                totals[is_repeated],
                np.unique(filtered_offsets),
            )

        def apply_with_counts(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
            repeated_keys = pd.Index(_decode_keys(global_counts)[0])
            totals = np.append(
                flatten_binary(global_counts["counts"], np.float64)[0], 1
            ).astype(np.int64)
            return func(
                rows,
                lambda hashes: totals[
                    repeated_keys.get_indexer(_to_bucketed_keys(hashes, num_buckets))
                ],
            )

        counts_df = (
            self.map(count_block_hashes, _HASH_COUNTS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(merge_counts, _HASH_COUNTS_SCHEMA)
        )
        return self.join(counts_df, apply_with_counts, schema)


def pack_rows(rows: pa.Table) -> pa.RecordBatch:
    """Serialize each run of rows with the same ``block`` to a compressed Arrow IPC stream."""
    block_ids = rows["block"].to_numpy()
    offsets = find_run_offsets(block_ids)
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    packs = []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows[start:end])
        packs.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"block": block_ids[offsets[:-1]], "pack": pa.array(packs, pa.binary())}
    )


def unpack_rows(packs: pa.Table) -> pa.Table:
    """Deserialize one or more packs into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(pack.as_py(), options=options).read_all()
        for pack in packs["pack"]
    )


def _process_block(
    func: Callable[..., pa.Table], packs: pa.Table, *extra_tables: pa.Table
) -> pa.Table:
    result = func(_deduplicate_by_key(unpack_rows(packs)), *extra_tables)
    release_memory()
    return result


def _deduplicate_by_key(rows: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        rows, [("key", "ascending"), ("doc_id", "ascending")]
    ).to_numpy()
    group_starts = find_run_offsets(
        combine_chunks(rows["key"]).dictionary_encode().indices.to_numpy()[order]
    )[:-1]
    copies = np.zeros(len(rows), np.int64)
    copies[order[group_starts]] = np.add.reduceat(
        rows["copies"].to_numpy()[order], group_starts
    )
    rows = rows.drop_columns("copies").append_column("copies", [copies])
    return rows if copies.all() else rows.filter(copies > 0)


def _to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the bits above each hash's suffix with its bucket id."""
    bucket_ids = ((hashes >> 32) * num_buckets) >> 32
    return (bucket_ids << _HASH_SUFFIX_BITS) | (hashes & (2**_HASH_SUFFIX_BITS - 1))


def _encode_hash_counts(
    block_ids: pa.Array, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    suffixes = keys.view(np.uint8).reshape(-1, 8)[:, :_HASH_SUFFIX_BYTES].ravel()
    return pa.table(
        {
            "block": block_ids,
            "bucket": (keys[offsets[:-1]] >> _HASH_SUFFIX_BITS).astype(np.int32),
            "tails": to_binary_array(suffixes, offsets * _HASH_SUFFIX_BYTES),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _decode_keys(hash_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    suffixes, offsets = flatten_binary(hash_counts["tails"])
    offsets //= _HASH_SUFFIX_BYTES
    keys = np.zeros((offsets[-1], 8), np.uint8)
    keys[:, :_HASH_SUFFIX_BYTES] = suffixes.reshape(-1, _HASH_SUFFIX_BYTES)
    bucket_ids = np.repeat(
        hash_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return keys.view(np.uint64).ravel() | (bucket_ids << _HASH_SUFFIX_BITS), offsets
