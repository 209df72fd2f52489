"""Byte-level BPE encoding via a table of the corpus's distinct words, and decoding via a join.

Texts are split into words only where the tokenizer itself always splits, so a text's token ids are
the concatenation of its words' ids. Only the table's entries are tokenized, once each.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
)
from tokenizers import Tokenizer

from tierwell.errors import InvalidArgumentError
from tierwell.llm import arrays
from tierwell.llm.blocks import Blocks
from tierwell.llm.columns import digest, document_key, text_or_empty

# Larger blocks mean fewer words are duplicated across blocks.
BLOCK_BYTES = 24 * 2**20
# At the default block size, a section is 1.5 TB of text.
SECTION_BLOCKS = 2**16

_BLOCK_VOCAB_SCHEMA = (
    "block int, word_lengths binary, words binary, id_counts binary, ids binary"
)

_SLICE_BYTES = 2**21
_ENCODE_BATCH_SIZE = 2**12
_COPY_BATCH_SIZE = 2**16

_WORD_START_BYTES = arrays.make_byte_class(b" \t\n\r.,;:!?")
_ASCII_LETTERS = arrays.make_byte_class(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKERS = arrays.make_byte_class([0x80, 0x81, 0x9A, 0xA0, 0xC2])


def encode(
    docs: DataFrame, tokenizer_path: str | os.PathLike, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching the tokenizers library on the full text.

    No special tokens are added, but those that appear literally in a text are encoded. Truncation
    and padding are disabled. Null or empty text yields an empty array, rows with a null ``doc_id``
    and duplicate rows are preserved, and other columns are ignored.

    Each block emits its distinct words once. The word table has one entry per word and section of
    ``SECTION_BLOCKS`` blocks, which bounds the entry size for even the most frequent word. The
    encoded entries are then joined back to their blocks, where each occurrence of a word is
    replaced with its token ids.
    """
    tokenizer_json = _load_tokenizer_json(tokenizer_path)
    text = text_or_empty()
    doc_id = col("doc_id").cast("long").alias("doc_id")
    key = document_key(col("doc_id"), digest(text))
    keyed_df = docs.select(
        key.alias("key"), doc_id, make_valid_utf8(text).alias("text")
    )
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    blocks = Blocks.deal(keyed_df, total_bytes or 0, block_bytes)
    section = expr(f"block DIV {SECTION_BLOCKS}")
    words_df = (
        blocks.map(_extract_distinct_words, "block int, word string")
        .repartition("word", section)
        .groupBy("word", section)
        .agg(collect_list("block").alias("blocks"))
        .select("word", "blocks")
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    vocab_df = words_df.mapInArrow(
        lambda batches: _group_vocab_by_block(
            _encode_words(batches, tokenizer_bc.value)
        ),
        _BLOCK_VOCAB_SCHEMA,
    )
    encoded_df = blocks.join(
        vocab_df, _assemble_token_ids, "doc_id long, copies long, ids array<int>"
    )
    # Restore duplicate rows with two explodes to avoid building one array as long as the copy count.
    batch_starts = sequence(lit(1), "copies", lit(_COPY_BATCH_SIZE))
    copy_indices = sequence(
        "first", least(col("first") + _COPY_BATCH_SIZE - 1, "copies")
    )
    exploded_df = encoded_df.withColumn("first", explode(batch_starts)).withColumn(
        "copy", explode(copy_indices)
    )
    return exploded_df.select("doc_id", "ids")


def decode(encoded_df: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``text`` column.

    Unknown and null ids are skipped, a row with no ids decodes to an empty string, and invalid
    UTF-8 bytes become replacement characters. The token table is only as large as the vocabulary,
    so it is broadcast and hash-joined to all ids in a batch at once, avoiding a Spark row per token.
    """
    token_table_bc = encoded_df.sparkSession.sparkContext.broadcast(
        build_token_table(tokenizer_path)
    )

    @arrow_udf("binary")
    def decode_token_ids(ids: pa.Array) -> pa.Array:
        token_table, decoded = token_table_bc.value, []
        for chunk in arrays.iter_slices(ids):
            data, offsets = arrays.flatten_binary(
                token_table["piece"].take(
                    pc.index_in(chunk.flatten(), token_table["id"])
                )
            )
            decoded.append(
                arrays.to_binary_array(
                    data, offsets[arrays.lengths_to_offsets(arrays.get_lengths(chunk))]
                )
            )
        arrays.release_memory()
        return pa.concat_arrays(decoded)

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_token_ids("ids").cast("string"))
    )


def build_token_table(tokenizer_path: str | os.PathLike) -> pa.RecordBatch:
    """Build a lookup table from each token ``id`` to its raw bytes (``piece``)."""
    config = json.loads(_load_tokenizer_json(tokenizer_path))
    # Vocabularies store visible Latin-1 bytes as is and remap the rest to code points from U+0100.
    remapped_bytes = [
        value for value in range(256) if not chr(value).isprintable() or value == 0x20
    ]
    byte_decoder = {0x100 + index: value for index, value in enumerate(remapped_bytes)}
    pieces = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token_text, token_id in config["model"]["vocab"].items():
        if token_id not in pieces:
            pieces[token_id] = token_text.translate(byte_decoder).encode("latin-1")
    return pa.record_batch(
        {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
    )


def _load_tokenizer_json(path: str | os.PathLike) -> str:
    """Read the tokenizer's JSON and validate that it can encode words independently."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_token_texts = pa.array(
        [token["content"] for token in added_tokens], pa.string()
    )
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(token["rstrip"] or token["single_word"] for token in added_tokens)
        or len(_pretokenize(added_token_texts)[0]) != len(added_tokens)
    ):
        raise InvalidArgumentError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets."""
    data, offsets = arrays.flatten_binary(texts)
    candidates = np.flatnonzero(arrays.in_byte_class(data[1:], _WORD_START_BYTES)) + 1
    prev_bytes = data[candidates - 1]
    after_letter = arrays.in_byte_class(prev_bytes, _ASCII_LETTERS)
    after_unicode_space = (prev_bytes > 0x7F) & arrays.in_byte_class(
        data[candidates - 2], _UNICODE_SPACE_MARKERS
    )
    starts_whitespace = (
        (data[candidates] <= 0x20) & (prev_bytes > 0x20) & ~after_unicode_space
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[candidates[after_letter | starts_whitespace]] = (
        True
    )
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, word_offsets).view(
        pa.string()
    ), np.searchsorted(word_offsets, offsets)


def _extract_distinct_words(rows: pa.Table) -> pa.Table:
    chunks = arrays.iter_slices(rows["text"], _SLICE_BYTES)
    words = pa.chunked_array(
        [_pretokenize(chunk)[0].unique() for chunk in chunks]
    ).unique()
    # Sorting the words reduces their shuffle size by a quarter.
    return pa.table(
        {"block": pa.repeat(rows["block"][0], len(words)), "word": words.sort()}
    )


def _encode_words(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``word`` in the distinct-word table and append an ``ids`` column."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in batches:
        encoded = []
        for words in arrays.iter_slices(batch["word"], _ENCODE_BATCH_SIZE):
            tokens = tokenizer.encode(
                words.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
            encoded.append(
                arrays.to_list_array(pa.array(tokens.ids, pa.int32()), offsets)
            )
        yield batch.append_column("ids", pa.concat_arrays(encoded))


def _group_vocab_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer encoded words and yield them serialized, grouped by the blocks that use them."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= _SLICE_BYTES:
            yield _serialize_vocab(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _serialize_vocab(pa.concat_batches(buffered))
    arrays.release_memory()


def _serialize_vocab(vocab: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize words and their token ids into one compressed row per block.

    Values are stored flat with their lengths, which compress better than offsets. Rows have no
    header because the number of words per row shrinks as the number of blocks grows.
    """
    block_ids = vocab["blocks"].flatten().to_numpy()
    order = np.argsort(block_ids, kind="stable")
    exploded = vocab.drop_columns("blocks").take(
        pc.list_parent_indices(vocab["blocks"]).take(order)
    )
    block_offsets = arrays.find_run_offsets(block_ids[order])
    word_data, word_offsets = arrays.flatten_binary(exploded["word"])
    ids = exploded["ids"].values.to_numpy()
    id_offsets = exploded["ids"].offsets.to_numpy()
    return pa.record_batch(
        {
            "block": block_ids[order][block_offsets[:-1]],
            "word_lengths": arrays.compress_items(
                np.diff(word_offsets).astype(np.int32), block_offsets
            ),
            "words": arrays.compress_items(word_data, word_offsets[block_offsets]),
            "id_counts": arrays.compress_items(np.diff(id_offsets), block_offsets),
            "ids": arrays.compress_items(ids, id_offsets[block_offsets]),
        }
    )


def _deserialize_vocab(answers: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return the words and their token ids from rows produced by ``_serialize_vocab``."""
    word_lengths, id_counts, ids = (
        arrays.decompress_items(answers[name], np.int32)
        for name in ("word_lengths", "id_counts", "ids")
    )
    words = arrays.to_binary_array(
        arrays.decompress_items(answers["words"]),
        arrays.lengths_to_offsets(word_lengths),
    )
    return words.view(pa.string()), arrays.to_list_array(
        ids, arrays.lengths_to_offsets(id_counts)
    )


def _assemble_token_ids(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Build each document's token ids by looking up its words in the block's vocabulary."""
    (vocab_words, vocab_ids), encoded = _deserialize_vocab(answers), []
    for chunk in arrays.iter_slices(rows["text"], _SLICE_BYTES):
        arrays.release_memory()
        words, text_offsets = _pretokenize(chunk)
        ids = vocab_ids.take(_lookup_word_indices(vocab_words, words))
        encoded.append(
            arrays.to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])
        )
    return rows.select(["doc_id", "copies"]).append_column(
        "ids", pa.chunked_array(encoded)
    )


def _lookup_word_indices(vocab_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocab_words``.

    The hash table is built on the distinct ``words``, which are the smaller side.
    """
    dict_encoded = words.dictionary_encode()
    matches = pc.index_in(vocab_words, dict_encoded.dictionary)
    vocab_indices = np.empty(len(dict_encoded.dictionary), np.int32)
    vocab_indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return vocab_indices[dict_encoded.indices.to_numpy()]
