"""Detect and remove repeated passages using partitioned suffix arrays.

Every window of ``min_length`` bytes has an anchor (minimizer): its substring with the lowest hash.
Equal windows have equal anchors, so a window whose anchor is unique in the corpus is not repeated,
and partitioning by anchor sends all occurrences of any other window to the same task. Consecutive
windows that share an anchor are shuffled together as a piece, equal pieces are deduplicated before
the shuffle, and each task builds an enhanced suffix array over its pieces. Hashes are used only
for partitioning; string equality is checked on the bytes.

Texts are treated as UTF-8 bytes, nulls as empty, and matches never cross documents. Locations are
ordered by document id, then by offset within the text. Null ids sort last, and the digest breaks
ties between different texts with the same id. Rows with equal id and text count as one document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierwell.errors import InvalidArgumentError
from tierwell.llm import arrays
from tierwell.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from tierwell.llm.columns import digest, let, text_or_empty, unwrap_row
from tierwell.llm.suffix_array import find_maximal_repeats
from tierwell.operators.joins import join_lookup
from tierwell.tables.scratch import materialize, materialize_with_metric

_MAX_DOC_ID = 2**63 - 1
_PIECES_PER_BATCH = 2**14

_LOCATION_TYPE = "struct<rank: bigint, key: binary, start: bigint>"
_PIECES_SCHEMA = (
    f"core bigint, lead bigint, piece binary, places array<{_LOCATION_TYPE}>"
)
_MEMBERS_SCHEMA = f"""
    piece_key binary, first {_LOCATION_TYPE}, group_id bigint, offset bigint, length bigint,
    is_whole boolean, leads boolean
"""
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in bytes, plus three sizes that do not affect which bytes match.

    An anchor with more than ``hot_anchor`` occurrences is partitioned by more of its context, up
    to whole windows, so a phrase shared by many documents cannot skew a single task.
    """

    min_length: int = 100
    hot_anchor: int = 1_000
    pieces_per_array: int = 8_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.min_length < 3:
            raise InvalidArgumentError(
                f"repeats must have at least 3 bytes, not {self.min_length}"
            )


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return all maximal repeat occurrences as ``group_id``, ``doc_id``, ``start``, ``length``.

    ``is_first`` marks a group's earliest occurrence. The suffix arrays find repeats that are
    maximal within their pieces; those that are contiguous at the same locations are merged here.
    If part of a passage has additional occurrences, that part forms its own group and the
    passage's other groups end near it. A text of at least ``min_length`` bytes that is duplicated
    across documents also forms a whole-text group. Together the groups cover every repeated byte.
    """
    texts, pieces, members = _search_repeats(docs, config)
    passages = _merge_adjacent_groups(materialize(_expand_occurrences(members, pieces)))
    occurrences = passages.unionByName(
        _duplicate_text_groups(texts, passages, config.min_length)
    )
    doc_keys = texts.select("key", "doc_id").distinct()
    return doc_keys.join(occurrences, "key").select(
        "group_id",
        "doc_id",
        "start",
        "length",
        (col("is_first") & (_doc_rank() == col("rank"))).alias("is_first"),
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove all but the first occurrence of every repeat, without dropping any rows.

    Adds or replaces ``removed``, the maximal byte ranges removed from the original text, and
    ``kept``, the remaining bytes. ``text`` is set to those bytes, minus any partial UTF-8
    characters left at the range boundaries. Null texts stay null.
    """
    texts, pieces, members = _search_repeats(docs, config)
    # A whole-piece group covers the piece's partial groups, so those only need its first location.
    partial = members.filter("NOT is_whole AND NOT leads").selectExpr(
        "first.key", "first.rank", "first.start + offset AS start", "length"
    )
    whole = _expand_occurrences(members.filter("is_whole"), pieces).filter(
        "NOT is_first"
    )
    spans = partial.union(whole.select(partial.columns)).selectExpr(
        "key", "rank", "struct(start, start + length AS end) AS span"
    )
    spans_by_key = (
        spans.unionByName(
            texts.select("key", _doc_rank().alias("rank")), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(F.min("rank").alias("first_rank"), collect_list("span").alias("spans"))
        .withColumn("spans", arrow_udf(_merge_spans, _SPANS_TYPE)("spans"))
    )
    df = docs.select(
        digest(text_or_empty()).alias("key"),
        _doc_rank().alias("rank"),
        struct("*").alias("row"),
    )
    text = text_or_empty("row.text")
    size = octet_length(text).cast("long")
    is_duplicate = (col("rank") > col("first_rank")) & (size >= config.min_length)
    full_span = array(struct(lit(0).cast("long").alias("start"), size.alias("end")))
    df = (
        join_lookup(df, spans_by_key, ["key"], is_small=False)
        .withColumn("spans", when(is_duplicate, full_span).otherwise(col("spans")))
        .withColumn("runs", _segments_outside_spans(text.cast("binary"), col("spans")))
    )
    valid_text = array_join(transform("runs", _trim_partial_utf8), "")
    return unwrap_row(
        df,
        {
            "text": when(F.size("spans") > 0, valid_text).otherwise(col("row.text")),
            "removed": col("spans"),
            "kept": array_join("runs", "").cast("binary"),
        },
    )


def _doc_rank() -> Column:
    return coalesce(col("doc_id"), lit(_MAX_DOC_ID))


def _search_repeats(
    docs: DataFrame, config: RepeatSearchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's text key, the pieces with their locations, and each piece's groups."""
    min_length = config.min_length
    hot_anchor = config.hot_anchor
    text = text_or_empty().cast("binary")
    keyed = docs.select("doc_id", digest(text).alias("key"), text.alias("text"))
    texts, n_bytes = materialize_with_metric(
        keyed.select("doc_id", "key", length("text").alias("bytes")), F.sum("bytes")
    )
    blocks = Blocks.deal(
        keyed.withColumn("doc_id", _doc_rank()), n_bytes or 0, config.block_bytes
    )
    pieces = blocks.map_with_counts(
        lambda block: _find_anchor_runs(block["text"], min_length)[0],
        lambda block, counts: _find_repeated_pieces(
            block, counts, min_length, hot_anchor
        ),
        _PIECES_SCHEMA,
    )
    pieces, n_pieces = materialize_with_metric(pieces, F.count("*"))
    n_arrays = max(1, math.ceil(n_pieces / config.pieces_per_array))
    members = (
        pieces.withColumn("array", pmod("core", lit(n_arrays)))
        .selectExpr(
            "array",
            "core",
            "lead",
            "piece",
            "places[0] AS first",
            "size(places) AS count",
        )
        .repartition("array")
        .groupBy("array", "core", "lead", "piece")
        .agg(F.min("first").alias("first"), F.sum("count").alias("count"))
        .withColumn("piece_key", digest(col("piece")))
        .groupBy("array")
        .applyInArrow(
            lambda table: _find_group_members(table, min_length), _MEMBERS_SCHEMA
        )
    )
    return texts, pieces, materialize(members)


def _expand_occurrences(members: DataFrame, pieces: DataFrame) -> DataFrame:
    """Explode group members into one row per location.

    A frequent piece joins with one row per block rather than per location, and adaptive query
    execution splits the remaining skew.
    """
    locations = pieces.select(digest(col("piece")).alias("piece_key"), "places")
    return (
        members.join(locations, "piece_key")
        .withColumn("place", explode("places"))
        .selectExpr(
            "group_id",
            "place.key",
            "place.rank",
            "place.start + offset AS start",
            "length",
            "leads AND place = first AS is_first",
        )
    )


def _merge_adjacent_groups(occurrences: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping groups whose occurrences have the same relative offsets."""
    first_occurrences = occurrences.filter("is_first").selectExpr(
        "group_id", "key AS head_key", "start AS head", "start + length AS end"
    )
    offsets_hash = bit_xor(xxhash64("key", col("start") - col("head"))).alias("shape")
    window = Window.partitionBy("head_key", "shape").orderBy("head", "group_id")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_groups = (
        join_lookup(occurrences, first_occurrences, ["group_id"])
        .groupBy(first_occurrences.columns)
        .agg(offsets_hash)
        .withColumn("opens", col("head") > max_prev_end)
        .withColumn("chain", count_if("opens").over(window))
        .groupBy("head_key", "shape", "chain")
        .agg(
            min_by("group_id", "head").alias("group_id"),
            (F.max("end") - F.min("head")).alias("length"),
        )
    )
    merged_groups = materialize(merged_groups.select("group_id", "length"))
    return join_lookup(occurrences.drop("length"), merged_groups, ["group_id"])


def _duplicate_text_groups(
    texts: DataFrame, passages: DataFrame, min_length: int
) -> DataFrame:
    """Build a group for each text duplicated across documents, as the search sees it only once.

    A text that occurs in full inside another already has a group. The ids are negative to avoid
    collisions with passage ids, and are materialized so that every consumer sees the same values.
    """
    existing_groups = passages.filter("start = 0").select("key", "length")
    duplicates = (
        texts.filter(col("bytes") >= min_length)
        .groupBy("key", col("bytes").cast("long").alias("length"))
        .agg(F.min(_doc_rank()).alias("rank"), F.max(_doc_rank()).alias("last_rank"))
        .filter("rank < last_rank")
        .join(existing_groups, ["key", "length"], "left_anti")
        .withColumn("group_id", -1 - monotonically_increasing_id())
    )
    return materialize(
        duplicates.selectExpr(
            "group_id", "key", "rank", "0L AS start", "length", "true AS is_first"
        )
    )


def _count_anchor_positions(min_length: int) -> int:
    """Return the number of anchor start positions in a window; anchors are about 1/3 as long."""
    return min_length - max(1, min_length // 3 - 1) + 1


def _find_anchor_runs(texts: pa.Array, min_length: int) -> list[np.ndarray]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's anchor hash, anchor position, first window and last window. Positions are
    offsets into the concatenated texts.
    """
    n_positions = _count_anchor_positions(min_length)
    runs = []
    offset = 0
    for batch in arrays.iter_slices(texts):
        data, bounds = arrays.flatten_binary(batch)
        hashes = arrays.hash_ngrams(data, min_length - n_positions + 1)
        sort_keys = (hashes >> 32 << 32) | np.arange(len(data), dtype=np.uint64)
        anchors = arrays.sliding_min(sort_keys, n_positions).astype(np.uint32)
        windows_end = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = anchors[1:] != anchors[:-1]
        is_split[bounds] = is_split[windows_end] = True
        splits = np.flatnonzero(is_split)
        is_valid = (
            splits[:-1] < windows_end[np.searchsorted(bounds, splits[:-1], "right") - 1]
        )
        first = splits[:-1][is_valid]
        last = splits[1:][is_valid] - 1
        anchor = anchors[first].astype(np.int64)
        runs.append(
            (
                arrays.mix64(hashes[anchor]),
                anchor + offset,
                first + offset,
                last + offset,
            )
        )
        offset += len(data)
    return [np.concatenate(column) for column in zip(*runs)]


def _find_repeated_pieces(
    block: pa.Table, counts: CountLookup, min_length: int, hot_anchor: int
) -> pa.Table:
    """Extract a block's pieces around anchors that occur more than once, with their locations.

    The possible offsets from a window's start to its anchor are split into buckets: one for a
    normal anchor, several narrower ones for a hot anchor. A piece spans the windows of one bucket,
    and its core is the bytes common to every window of that bucket.
    """
    block = block.sort_by([("doc_id", "ascending"), ("key", "ascending")])
    data, bounds = arrays.flatten_binary(block["text"])
    hashes, anchor, first, last = _find_anchor_runs(block["text"], min_length)
    n_positions = _count_anchor_positions(min_length)
    count = counts(hashes)
    width = np.clip(n_positions * hot_anchor // count, 1, n_positions)
    max_bucket = (anchor - first) // width
    min_bucket = (anchor - last) // width
    run, step = arrays.ragged_indices(
        np.where(count > 1, max_bucket - min_bucket + 1, 0)
    )

    bucket_last = anchor[run] - (max_bucket[run] - step) * width[run]
    bucket_first = bucket_last - width[run] + 1
    starts = np.maximum(bucket_first, first[run])
    lengths = np.minimum(bucket_last, last[run]) - starts + min_length
    core_lengths = min_length - width[run] + 1

    def deduplicate_pieces(batch: np.ndarray) -> pa.Table:
        pieces = arrays.extract_spans(
            data, starts[batch], lengths[batch]
        ).dictionary_encode()
        piece_ids = pieces.indices.to_numpy()
        by_piece = batch[np.argsort(piece_ids, kind="stable")]
        location_bounds = arrays.lengths_to_offsets(np.bincount(piece_ids))
        first_idx = by_piece[location_bounds[:-1]]
        doc_idx = np.searchsorted(bounds, starts[by_piece], "right") - 1
        locations = [
            arrays.combine_chunks(block[name]).take(doc_idx)
            for name in ("doc_id", "key")
        ]
        locations.append(pa.array(starts[by_piece] - bounds[doc_idx]))
        locations = pa.StructArray.from_arrays(locations, ["rank", "key", "start"])
        return pa.table(
            {
                "core": arrays.hash_spans(
                    data, bucket_last[first_idx], core_lengths[first_idx]
                ).view(np.int64),
                "lead": bucket_last[first_idx] - starts[first_idx],
                "piece": pieces.dictionary,
                "places": arrays.to_list_array(locations, location_bounds),
            }
        )

    batches = np.array_split(
        np.arange(len(starts)), len(starts) // _PIECES_PER_BATCH + 1
    )
    return pa.concat_tables(map(deduplicate_pieces, batches))


def _find_group_members(pieces: pa.Table, min_length: int) -> pa.Table:
    """Return one suffix array's maximal repeat members; ``leads`` marks each group's earliest."""
    sort_keys = [(f"first.{name}", "ascending") for name in ("rank", "key", "start")]
    pieces = pieces.take(pc.sort_indices(pieces.flatten(), sort_keys))
    core, core_offset, count = (
        pieces[name].to_numpy() for name in ("core", "lead", "count")
    )
    members = find_maximal_repeats(
        pieces["piece"], core, core_offset, count > 1, min_length
    )
    earliest = np.minimum.reduceat(
        members.piece, arrays.find_run_offsets(members.repeat)[:-1]
    )
    piece_lengths = pc.binary_length(pieces["piece"]).to_numpy()
    return pa.table(
        {
            "piece_key": pieces["piece_key"].take(members.piece),
            "first": pieces["first"].take(members.piece),
            "group_id": (pieces["array"][0].as_py() << 32) + members.repeat,
            "offset": members.offset,
            "length": members.length,
            "is_whole": members.length == piece_lengths[members.piece],
            "leads": members.piece == earliest[members.repeat],
        }
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each list of byte ranges and merge those that overlap or are adjacent."""
    row_prefix = pc.list_parent_indices(spans).to_numpy() << 32
    starts, ends = (
        np.sort(row_prefix + field.to_numpy()) for field in spans.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    ranges = pa.StructArray.from_arrays(
        [starts % 2**32, ends % 2**32], ["start", "end"]
    )
    return arrays.to_list_array(
        ranges, np.searchsorted(starts >> 32, np.arange(len(spans) + 1))
    )


def _segments_outside_spans(content: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as possibly invalid UTF-8 strings."""

    def extract_segments(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"].cast("array<int>"))
        ends = concat(spans["start"].cast("array<int>"), array(length(data)))
        return zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )

    return let(content, extract_segments)


def _trim_partial_utf8(run: Column) -> Column:
    trimmed = btrim(make_valid_utf8(run), lit("\N{REPLACEMENT CHARACTER}"))
    return when(is_valid_utf8(run), run).otherwise(trimmed)
